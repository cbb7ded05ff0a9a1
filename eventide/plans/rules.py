"""Two-step action rules over the user action log, with versioned rules.

A user's actions are ordered by (ts, action_id). A pair of consecutive
actions matches when the rule version active at the second action's time
names exactly those two actions. Versions come from the rule table: each
is active from its ``valid_from`` until the next version starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, micros, utc_date
from eventide.operators import joins as jn
from eventide.operators.ordered import ordered_scan
from eventide.sources.tables import read_table

# Largest rule table that is broadcast; larger ones are joined by day.
RULE_BROADCAST_LIMIT = 100_000
ACTION_CHUNK_US = micros(1, "min")


def consecutive_actions(actions: DataFrame) -> DataFrame:
    """Each action with the same user's previous action (ts, action_id order)."""
    return ordered_scan(
        actions.select("action_id", "user_id", "action", "ts"), ["user_id"],
        [F.col("ts"), F.col("action_id")], bucket_id(F.col("ts"), ACTION_CHUNK_US),
        previous=["action", "action_id"])


def match_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    versions = jn.active_version(rules, "valid_from", "rule_id")
    joined = jn.as_of_rule_join(
        pairs.where(F.col("prev_action_id").isNotNull()), versions, "ts",
        [("prev_action", "action1"), ("action", "action2")], RULE_BROADCAST_LIMIT)
    return joined.select(
        F.col("e.user_id").alias("user_id"), F.col("r.rule_id").alias("rule_id"),
        F.col("e.prev_action_id").alias("first_action_id"),
        F.col("e.action_id").alias("second_action_id"), F.col("e.ts").alias("ts"))


def action_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose previous and current actions equal the active rule."""
    actions = read_table(spark, data_dir, "user_actions")
    rules = read_table(spark, data_dir, "action_rules")
    return match_rules(consecutive_actions(actions), rules)


ACTION_RULE_MATCHES_SQL = """
WITH a AS (
  SELECT user_id, action_id, action, ts,
         lag(action) OVER w AS prev_action, lag(action_id) OVER w AS prev_id,
         row_number() OVER w AS n
  FROM user_actions WINDOW w AS (PARTITION BY user_id ORDER BY ts, action_id)),
r AS (
  SELECT *, lead(valid_from) OVER (ORDER BY valid_from, rule_id) AS valid_to FROM action_rules)
SELECT a.user_id, r.rule_id, a.prev_id AS first_action_id, a.action_id AS second_action_id, a.ts
FROM a JOIN r ON a.ts >= r.valid_from AND (r.valid_to IS NULL OR a.ts < r.valid_to)
 AND r.action1 = a.prev_action AND r.action2 = a.action
WHERE a.n > 1
"""


def rule_matches_per_rule_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and distinct matched users per rule and UTC day."""
    m = action_rule_matches(spark, data_dir)
    return (m.groupBy("rule_id", utc_date(F.col("ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("matches"),
                  F.count_distinct("user_id").alias("users")))


RULE_MATCHES_PER_RULE_DAY_SQL = f"""
WITH m AS ({ACTION_RULE_MATCHES_SQL})
SELECT rule_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS matches,
       count(DISTINCT user_id) AS users
FROM m GROUP BY ALL
"""

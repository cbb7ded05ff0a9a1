"""Paths not covered elsewhere: the rule join beyond the broadcast limit,
word counts over text files, and the command line."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventide import cli
from eventide.operators import joins as jn
from eventide.plans import ranking, rules, words
from eventide.sources.tables import read_table
from helpers import sf_dir, spark_rows


def test_rule_join_without_broadcast_matches(spark):
    d = sf_dir("sf0.01")
    pairs = rules.consecutive_actions(read_table(spark, d, "user_actions"))
    versions = jn.active_version(read_table(spark, d, "action_rules"), "valid_from", "rule_id")
    by_day = jn.as_of_rule_join(pairs.where(F.col("prev_action_id").isNotNull()), versions,
                                "ts", [("prev_action", "action1"), ("action", "action2")], 0)
    got = by_day.select(F.col("e.user_id"), F.col("r.rule_id"), F.col("e.prev_action_id"),
                        F.col("e.action_id"), F.col("e.ts"))
    assert spark_rows(got) == spark_rows(rules.action_rule_matches(spark, d))


def test_word_count_over_text_files(spark):
    folder = tempfile.mkdtemp(prefix="eventide-text-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("hello world\nhello java\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("hello scala\n  \n")
    got = dict((r.word, r.cnt) for r in words.word_count_files(spark, folder).collect())
    assert got == {"hello": 3, "world": 1, "java": 1, "scala": 1}


def test_command_line_batch_run(spark):
    d = sf_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="eventide-cli-"), "top")
    cli.main(["run", "top_urls_sliding_window", "--input", d, "--output", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(
        ranking.top_urls_sliding_window(spark, d))


def test_text_stream_word_counts_after_restart(spark):
    from eventide.streaming import jobs
    work = tempfile.mkdtemp(prefix="eventide-textstream-")
    arriving = os.path.join(work, "in")
    os.makedirs(arriving)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    with open(os.path.join(arriving, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("hello world\nhello java\n")
    jobs.run_to_end(jobs.stream_text_word_counts(spark, arriving, out, ck))
    with open(os.path.join(arriving, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("hello scala\n")
    jobs.run_to_end(jobs.stream_text_word_counts(spark, arriving, out, ck))
    got = dict((r.word, r.cnt) for r in jobs.latest_counts(spark, out).collect())
    assert got == {"hello": 3, "world": 1, "java": 1, "scala": 1}

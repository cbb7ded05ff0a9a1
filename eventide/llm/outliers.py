"""Quality rules with a robust test for multivariate outliers.

Plain counts of a text are turned into a vector of rates. For each language
and source the minimum covariance determinant gives the centre and covariance
of the bulk of the texts: starting from medians, the half of the texts nearest
to the estimate gives the next estimate, which never has a larger determinant.
A site may thus hold four tenths of junk without the junk passing as usual.
Texts far from the centre by the Mahalanobis distance are rejected. All work is
done by built-in functions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
RUN = 5
RATES = 4
BULK = 0.5
TURNS = 3
# Makes the covariance of the inner half of a normal distribution in four
# dimensions that of the whole.
BULK_TO_WHOLE = 2.11
# Rates that hardly vary in a group may still differ this much (as variances).
LEAST_VARIANCE = (0.01, 0.04, 0.02, 0.1)
# A group's own estimate weighs as many texts as it has; that of all texts, so many.
PRIOR_TEXTS = 200
# Texts that rates are smoothed with, in words of a usual length.
SMOOTHING = 50
WORD_LENGTH = 5
# Sites whose estimates are sent to every executor, a few hundred bytes each.
MOST_SENT_SITES = 50_000
# Squared distance that one in a thousand normal vectors exceeds; clean texts stay
# far below it, as variances are widened and rates smoothed.
FARTHEST = 18.5


def once(value: Column, body) -> Column:
    """``body`` of a value that is worked out once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words in runs of RUN words that occur twice or more."""
    def covered(runs: Column) -> Column:
        same = F.filter(runs, lambda r, i: F.coalesce(r["run"] == F.get(runs, i - 1)["run"], F.lit(False))
                        | F.coalesce(r["run"] == F.get(runs, i + 1)["run"], F.lit(False)))
        return once(F.sort_array(F.transform(same, lambda r: r["at"])), lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(
                F.lit(RUN), F.coalesce(F.get(places, i + 1) - at, F.lit(RUN)))),
            F.lit(0), lambda total, new: total + new))

    def of_hashes(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - RUN),
            lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(RUN))))
        return once(runs, lambda held: F.when(
            F.size(F.array_distinct(held)) < F.size(held),
            once(F.sort_array(F.transform(held, lambda run, at: F.struct(run.alias("run"), at.alias("at")))),
                 covered)).otherwise(0))

    return F.when(F.size(words) >= RUN, once(
        F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0)


def text_counts(text: Column) -> Column:
    """The struct (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return once(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        once(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def rates() -> list[Column]:
    """Transformed statistics; short texts are drawn to usual values."""
    length = F.col("n_words") + SMOOTHING
    return [F.log((F.col("word_chars") + SMOOTHING * WORD_LENGTH) / length),
            F.log1p(10 * F.col("n_symbols") / length),
            F.log1p(10 * F.col("n_dup_lines") / length),
            F.log1p(10 * F.col("n_repeat_words") / length)]


def cholesky(groups: DataFrame) -> DataFrame:
    """Replace the covariances c_ij of each group by their lower triangular root l_ij."""
    for j in range(RATES):
        for i in range(j, RATES):
            rest = F.col(f"c_{i}{j}") - sum((F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(
                f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}{j}"))
    return groups.drop(*(f"c_{i}{j}" for i in range(RATES) for j in range(i + 1)))


def squared_distance() -> Column:
    """Mahalanobis distance of x_i from m_i under the root l_ij, by forward substitution."""
    steps: list[Column] = []
    for i in range(RATES):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum(
            (F.col(f"l_{i}{k}") * steps[k] for k in range(i)), F.lit(0.0))
        steps.append(rest / F.col(f"l_{i}{i}"))
    return sum((s * s for s in steps), F.lit(0.0))


def moments(rows: DataFrame, *by: str) -> DataFrame:
    """Number, means and covariances of the rates of each group."""
    pairs = [(i, j) for i in range(RATES) for j in range(i + 1)]
    return rows.groupBy(*by).agg(
        F.count("*").alias("n"), *(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(RATES)),
        *(F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}{j}") for i, j in pairs))


def pooled(groups: DataFrame, overall: DataFrame) -> DataFrame:
    """Draw the estimates of small groups towards that of all texts."""
    names = [c for c in overall.columns if c != "n"]
    whole = overall.first()
    share = F.col("n") / (F.col("n") + PRIOR_TEXTS)
    floor = {f"c_{i}{i}": v for i, v in enumerate(LEAST_VARIANCE)}
    scale = {c: BULK_TO_WHOLE if c[0] == "c" else 1.0 for c in names}
    return groups.select("site", *(
        (scale[c] * (share * F.col(c) + (1 - share) * F.lit(whole[c])) + floor.get(c, 0.0)).alias(c)
        for c in names))


def join_sites(rows: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    """Give rows what is known of their site. While the sites are few, rows
    stay where they are, so that a large site isn't gathered in one task."""
    few = sites.count() <= MOST_SENT_SITES
    return rows.join(F.broadcast(sites) if few else sites, "site", how)


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared robust distance of x_0 ... from the centre
    of the row's ``site``, to rows whose ``usual`` is true."""
    usual = rows.where("usual")
    if usual.isEmpty():
        return rows.withColumn("distance", F.lit(None).cast("double"))
    # First estimate: medians, and spreads from the quartiles.
    middle = usual.groupBy("site").agg(F.count("*").alias("n"), *(
        F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in range(RATES)))
    start = middle.select("site", *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(RATES)), *(
        (((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35) ** 2 + LEAST_VARIANCE[i] if i == j
         else F.lit(0.0)).alias(f"c_{i}{j}") for i in range(RATES) for j in range(i + 1)))
    estimate = cut_lineage(cholesky(start))
    for _ in range(TURNS):
        far = join_sites(usual, estimate).select(
            "site", *(f"x_{i}" for i in range(RATES)), squared_distance().alias("distance"))
        limit = cut_lineage(far.groupBy("site").agg(F.percentile_approx("distance", BULK).alias("limit")))
        bulk = join_sites(far, limit).where("distance <= limit")
        estimate = cut_lineage(cholesky(pooled(moments(bulk, "site"), moments(bulk))))
    return join_sites(rows, estimate, "left").withColumn("distance", squared_distance())


def apply_quality_rules(documents: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Count, test and judge every whole text.

    Needs doc_id, text and the columns ``by``, whose values, null included,
    make up the groups; other columns are ignored. A text fails the base rules
    with fewer than 10 words, or with more than a fifth of its words in
    repeated runs of five. Of the others, outliers are rejected. Null texts
    count as empty. Returns doc_id, the counts, base_failed, distance (squared,
    null if the base rules failed) and kept.
    """
    counted = documents.select("doc_id", F.struct(*by).alias("site"), text_counts(F.col("text")).alias("counts"))
    facts = counted.select("doc_id", "site", "counts.*").withColumn(
        "usual", ~((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    rows = cut_lineage(facts.select("*", *(x.alias(f"x_{i}") for i, x in enumerate(rates()))))
    return outlier_distances(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("usual")).alias("base_failed"), F.when(F.col("usual"), F.col("distance")).alias("distance"),
        (F.col("usual") & (F.col("distance") < FARTHEST)).alias("kept"))

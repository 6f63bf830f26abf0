"""Quality rules: fixed limits, then robust multivariate outliers, in DataFrame functions.

Each document gets a vector of transformed statistics. For every language and source the
centre and covariance of the clean bulk are estimated by minimum covariance determinant: from
medians as a start, the estimate is computed again and again from the three quarters of the
documents nearest to it, each step lowering the determinant. Documents whose Mahalanobis
distance from their group's bulk is beyond a chi-square limit are rejected.

The texts are read once. All steps work on a small table of statistics, and per group only
sums and sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.common import table
from sparkyard.session import job_dir

BLANK = r"[\x20\x09-\x0D]+"
CORE = 0.75            # share of a group that its estimate rests on
STEPS = 4              # concentration steps
TAIL = 1e-7            # share of a normal bulk that the distance limit would reject
LEAST_SPREAD = 0.35    # lower bound of each standard deviation, on the log scale
PRIOR_ROWS = 50        # weight of the whole corpus in a group's estimate
FEATURES = ("word_length", "symbols", "line_repeats", "word_repeats")
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds word, symbol and repetition counts of each text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda s: s.rlike(r"[^\x20\x09-\x0D]")
    lines = F.filter(F.split(text, "\n", -1), has_word)
    split = docs.withColumn("_words", F.filter(F.split(text, BLANK, -1), lambda w: w != "")) \
        .withColumn("_lines", lines)
    # Repeated windows stand next to each other once the windows are sorted by hash.
    window = lambda i: F.struct(F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
        i.alias("i"))
    many = F.size("_words") >= 3
    split = split.withColumn("_windows", F.when(many, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))), window))))
    twice = F.filter("_windows", lambda w, k: (w["h"] == F.get("_windows", k - 1)["h"])
                     | (w["h"] == F.get("_windows", k + 1)["h"]))
    split = split.withColumn("_starts", F.sort_array(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"),
                              i.alias("last")), lambda s: s["n"])
    return split.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def feature_columns() -> list[Column]:
    """The vector of a document: rates on a log scale, where clean groups are near normal."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(per_word("word_chars") + 0.1), F.log1p(20 * per_word("n_symbols")),
            F.log1p(10 * F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
            F.log1p(5 * per_word("n_repeat_words"))]


def chi_square_tail(x: float, degrees: int) -> float:
    """Share of a chi-square distribution with an even number of degrees above x."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_limit(tail: float, degrees: int) -> float:
    """The value that leaves ``tail`` above it, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, degrees) > tail else (low, middle)
    return high


def _factored(groups: DataFrame) -> DataFrame:
    """Adds the lower triangular factor of each group's covariance, written out by entry."""
    for i, j in _PAIRS:
        rest = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        value = F.sqrt(F.greatest(F.col(f"c{i}{i}") - rest, F.lit(LEAST_SPREAD ** 2 / 4))) \
            if i == j else (F.col(f"c{i}{j}") - rest) / F.col(f"l{j}{j}")
        groups = groups.withColumn(f"l{i}{j}", value)
    return groups


def squared_distance() -> Column:
    """Squared Mahalanobis distance of x0, x1, ... by forward substitution."""
    z: list[Column] = []
    for i in range(len(FEATURES)):
        rest = sum((F.col(f"l{i}{k}") * z[k] for k in range(i)), F.lit(0.0))
        z.append((F.col(f"x{i}") - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return sum((value * value for value in z), F.lit(0.0))


def _estimate(rows: DataFrame, keys: list[str], scale: float) -> DataFrame:
    """Mean and covariance per group, drawn towards the whole corpus for small groups."""
    sums = [F.sum(F.lit(1.0)).alias("n")] + \
        [F.sum(f"x{i}").alias(f"s{i}") for i in range(len(FEATURES))] + \
        [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in _PAIRS]
    groups = rows.groupBy(*keys).agg(*sums)
    names = [c for c in groups.columns if c not in (*keys, "n")]
    whole = groups.agg(*(F.sum(c).alias(f"a_{c}") for c in ("n", *names)))
    blend = lambda c: (F.col(c) + PRIOR_ROWS * F.col(f"a_{c}") / F.col("a_n")) \
        / (F.col("n") + PRIOR_ROWS)
    joined = groups.join(F.broadcast(whole))  # a single row
    means = joined.select("*", *(blend(f"s{i}").alias(f"m{i}") for i in range(len(FEATURES))))
    return _factored(means.select(*keys, *(f"m{i}" for i in range(len(FEATURES))), *(
        (scale * (blend(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}"))
         + (LEAST_SPREAD ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in _PAIRS)))


def robust_distances(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``distance``, from each group's robust centre, to rows with x0, x1, ..."""
    spark, size = vectors.sparkSession, len(FEATURES)

    def kept(groups: DataFrame) -> DataFrame:
        path = job_dir(spark, "group-estimates")
        groups.write.parquet(path)
        return spark.read.parquet(path)

    medians = vectors.groupBy(*keys).agg(*(
        F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(size)))
    start = medians.select("*", *((F.lit(1.0) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
                                  for i, j in _PAIRS))
    core_limit = chi_square_limit(1 - CORE, size)
    scale = CORE / (1 - chi_square_tail(core_limit, size + 2))
    groups = kept(start)
    for _ in range(STEPS):
        far = vectors.join(groups, keys).withColumn("distance", squared_distance())
        limits = kept(far.groupBy(*keys).agg(
            F.percentile_approx("distance", CORE, 1000).alias("limit")))
        near = far.join(limits, keys).where("distance <= limit")
        groups = kept(_estimate(near, keys, scale))
    return vectors.join(groups, keys).withColumn("distance", squared_distance()) \
        .select(*vectors.columns, "distance")


def judge_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for every document.

    A document fails the fixed limits with fewer than 50 words or with more than half of its
    words in repeated windows of three. Only the others shape the estimates and are judged by
    distance. Null languages and sources form groups of their own; all rows come back, with
    the columns of ``docs`` except the text.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "text-statistics")
    text_statistics(docs, text_col).drop(text_col) \
        .withColumn("base_failed", (F.col("n_words") < 50)
                    | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))) \
        .withColumns({f"x{i}": c for i, c in enumerate(feature_columns())}) \
        .withColumn("_lang", F.coalesce(F.col(lang_col), F.lit("\0"))) \
        .withColumn("_source", F.coalesce(F.col(source_col), F.lit("\0"))).write.parquet(path)
    rows = spark.read.parquet(path)
    judged = robust_distances(rows.where("NOT base_failed"), ["_lang", "_source"])
    limit = chi_square_limit(TAIL, len(FEATURES))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).withColumn(
        "kept", F.coalesce(F.col("distance") <= limit, F.lit(False))
    ).drop("_lang", "_source", *(f"x{i}" for i in range(len(FEATURES))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document, with the counts that it rests on."""
    judged = judge_documents(table(spark, root, "documents")
                             .select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "distance")

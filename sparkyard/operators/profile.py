"""Column profiles: missing values, summaries, modes, correlations, histograms and
feature-label dependence. Each profile is one or two aggregation passes; long forms are
built with ``explode`` of a struct array (no self-joins)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.operators.features import unpivot_fields
from sparkyard.operators.metrics import roc_auc
from sparkyard.operators.ordered import exact_quantiles
from sparkyard.operators.relational import bounded_broadcast


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """SQL NULLs per column (NaN, 'unknown' and empty text are values)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_{i}").cast("long").alias("nulls"))
        for i, c in enumerate(df.columns)])).alias("r")).select("r.*")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column's non-NULL values."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("u")
    ).select("u.*").filter(F.col("v").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    return basic.join(qs, "column_name").select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def category_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per column (ties: smallest value), its rows, and distinct values.

    ``min(struct(-rows, value))`` picks the winner as an aggregation, so it combines
    partially on the map side.
    """
    counts = unpivot_fields(df, columns).filter(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    best = counts.groupBy("field").agg(F.min(F.struct((-F.col("rows")).alias("neg"), F.col("value").alias("value"))).alias("b"),
                                       F.count(F.lit(1)).alias("distinct_values"))
    return best.select(F.col("field").alias("column_name"), F.col("b.value").alias("mode"),
                       (-F.col("b.neg")).alias("frequency"), "distinct_values")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair over pairwise non-NULL rows, ranked by |r|.

    Built from sample covariance and standard deviations in one pass; a constant column
    gives NULL instead of an error.
    """
    pairs = list(itertools.combinations(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.covar_samp(F.when(both, x), F.when(both, y)).alias(f"c{i}"),
                 F.stddev_samp(F.when(both, x)).alias(f"sa{i}"), F.stddev_samp(F.when(both, y)).alias(f"sb{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(i).alias("pair"), F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
        F.when((F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0), F.col(f"c{i}") / (F.col(f"sa{i}") * F.col(f"sb{i}"))).alias("corr"))
        for i, (a, b) in enumerate(pairs)]))
    out = wide.select(rows.alias("r")).select("r.*").withColumn("abs_corr", F.abs("corr"))
    w = Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("pair"))
    return out.withColumn("rank", F.row_number().over(w).cast("int")).drop("pair")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max; the maximum falls in the last bin; empty bins kept."""
    spark = df.sparkSession
    lo, hi = df.agg(F.min(column).cast("double"), F.max(column).cast("double")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, rows bigint")
    width = (hi - lo) / bins
    v = F.col(column).cast("double")
    b = F.lit(0) if width == 0 else F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = df.filter(v.isNotNull()).agg(*[F.count_if(b == k).alias(f"b{k}") for k in range(bins)])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(k).alias("bin"), F.lit(lo + k * width).alias("bin_lo"), F.lit(lo + (k + 1) * width).alias("bin_hi"),
        F.col(f"b{k}").cast("long").alias("rows")) for k in range(bins)])).alias("r")).select("r.*")


def mutual_information(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Mutual information in nats between each column and the label, from contingency counts.

    NULL counts as a value of its own.
    """
    n = df.count()
    long = unpivot_fields(df, columns, keep=[label])
    cells = long.groupBy("field", "value", label).agg(F.count(F.lit(1)).alias("nxy"))
    px = cells.groupBy(F.col("field").alias("_f"), F.col("value").alias("_v")).agg(F.sum("nxy").alias("nx"))
    py = df.groupBy(F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("ny"))
    j = cells.join(px, (F.col("field") == F.col("_f")) & F.col("value").eqNullSafe(F.col("_v")))
    j = j.join(bounded_broadcast(py), F.col(label).eqNullSafe(F.col("_y")))
    pxy, pxv, pyv = F.col("nxy") / n, F.col("nx") / n, F.col("ny") / n
    term = pxy * F.log(pxy / (pxv * pyv))
    return j.groupBy("field").agg(F.sum(term).alias("mi")).withColumnRenamed("field", "column_name")


def feature_auc(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """ROC AUC of each numeric column used as a score, and its orientation-free form."""
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("score")) for c in columns])).alias("u")
    ).select("_y", "u.*")
    auc = roc_auc(long, "_y", "score", by=["column_name"]).withColumnRenamed("auc", "auc_raw")
    return auc.withColumn("auc", F.greatest(F.col("auc_raw"), 1 - F.col("auc_raw")))


def rank_by(df: DataFrame, value: str, tie: str, name: str = "rank") -> DataFrame:
    """Number rows from 1 by ``value`` descending (NULLs last), ties by ``tie``. For small results."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(tie))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


"""Stored daily sketches: distinct counts and quantiles of any period without its rows.

A day's rows become one row of fixed-size sketches per group. A period's figures come from
merging the sketches of its days, so a report over years reads a few kilobytes a day. Distinct
counts are within about 2 % (HyperLogLog with 2^14 registers: standard error 0.8 %), the ranks
of quantiles within 0.5 % (KLL, k = 800). Sketches of overlapping periods may be merged again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_BITS = 14
QUANTILE_K = 800


def daily_sketches(rows: DataFrame, keys: Sequence[str], distinct: Mapping[str, Column],
                   quantiles: Mapping[str, Column]) -> DataFrame:
    """One row per ``keys`` (a day and its groups) with ``rows`` and a sketch per measure.

    ``distinct`` and ``quantiles`` name the measures. NULL counts in no sketch, NaN in no quantile.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), DISTINCT_BITS).alias(n) for n, c in distinct.items()],
        *[F.kll_sketch_agg_double(F.nanvl(c.cast("double"), F.lit(None)), QUANTILE_K).alias(n)
          for n, c in quantiles.items()])


def merge_sketches(sketches: DataFrame, keys: Sequence[str], distinct: Sequence[str],
                   quantiles: Mapping[str, Sequence[float]]) -> DataFrame:
    """Figures per ``keys`` from the stored sketches of all their days.

    Returns the keys, ``rows``, each distinct count under its name, and for every quantile
    measure an array with the values at the wanted fractions (NULL if the measure has no value).
    """
    merged = sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), *[F.hll_sketch_estimate(F.hll_union_agg(n)).alias(n) for n in distinct],
        *[F.kll_merge_agg_double(n).alias(n) for n in quantiles])
    values = [F.when(F.kll_sketch_get_n_double(n) > 0, F.kll_sketch_get_quantile_double(
        n, F.array(*[F.lit(float(q)) for q in qs]))).alias(n) for n, qs in quantiles.items()]
    return merged.select(*keys, "rows", *distinct, *values)

"""Order statistics without a single-task sort: running totals, exact quantiles, ranks.

A window ordered over a whole group puts that group in one task, which fails when one
key holds a large share of the rows. Here the (already aggregated) rows are range
partitioned on ``group + order`` and materialised once, so partition ids are stable;
each partition computes local running totals, and the totals of earlier partitions of
the same group are added as an offset. Every window then spans one partition only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.session import shared_dir


# Input that one range partition takes, by the planner's estimate.
PARTITION_BYTES = 512 * 1024 * 1024


def range_partitions(df: DataFrame) -> int:
    """Range partitions for ``df``: the session's shuffle partitions, or more if the input needs them.

    The planner multiplies the sizes of joined inputs, so their sum is an upper bound here.
    Inputs of unknown size count as empty.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sizes = [int(leaf.stats().sizeInBytes()) for leaf in (leaves.apply(i) for i in range(leaves.size()))]
    read = sum(size for size in sizes if size < 2**62)
    estimate = min(read, int(plan.stats().sizeInBytes()))
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(estimate / PARTITION_BYTES))


def _renamed_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with NULL matching NULL; the right side's key columns are dropped."""
    right = right.select(*[F.col(c).alias(f"_rk_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = e if cond is None else cond & e
    if cond is None:
        cond = F.lit(True)
    return left.join(right, cond, how).drop(*[f"_rk_{c}" for c in cols])


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str],
                   num_partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``values`` per group, in ``order``.

    Rows with equal order keys get distinct, arbitrary positions; callers aggregate to
    distinct order keys first when ties must share a total.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or range_partitions(df)
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in list(group) + list(order)])
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    joined = _renamed_join(ranged, offsets, ["_pid", *group])
    local = (Window.partitionBy("_pid", *group).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.select(*df.columns, *[
        (F.sum(v).over(local) + F.col(f"_o_{v}")).alias(f"{prefix}{v}") for v in values])
    return out


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q (n - 1)`` per group.

    Counts per distinct value are aggregated first (map-side), so the ranked table holds
    one row per distinct value, and a hot group spreads over many partitions.
    """
    names = list(names or [f"q{int(round(q * 100))}" for q in qs])
    if not group:
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, qs, names)
        return out.drop("_all")
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, group, [value], ["_c"])
    # The last running total is the group's size, so the source is not read a second time.
    sizes = cum.groupBy(*group).agg(F.max("cum__c").alias("_n"))
    j = _renamed_join(cum, sizes, list(group))
    aggs = []
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        start = F.col("cum__c") - F.col("_c")
        at_lo = (start <= lo) & (lo < F.col("cum__c"))
        at_hi = (start <= hi) & (hi < F.col("cum__c"))
        aggs += [F.max(F.when(at_lo, F.col(value))).alias(f"_lo_{name}"),
                 F.max(F.when(at_hi, F.col(value))).alias(f"_hi_{name}"),
                 F.max(pos - lo).alias(f"_fr_{name}")]
    picked = j.groupBy(*group).agg(F.max("_n").alias("n"), *aggs)
    return picked.select(*group, "n", *[
        (F.col(f"_lo_{n}").cast("double") + (F.col(f"_hi_{n}").cast("double") - F.col(f"_lo_{n}").cast("double"))
         * F.col(f"_fr_{n}")).alias(n) for n in names])


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """0-based position of every row under a total order, computed without one global task."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(with_one, [], order, ["_one"])
    return ranked.withColumn(name, F.col("cum__one") - 1).drop("_one", "cum__one")

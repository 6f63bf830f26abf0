"""Declarative data tests that return a result table instead of printing.

Every check yields rows ``(check, column, failures, status)``. Row-level checks
(not-null, accepted values, sign, scalar) share one aggregation pass; uniqueness and
relationships each need one shuffle of the tested key only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkyard.operators.relational import bounded_broadcast

RESULT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("column", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType()),
])


@dataclass
class Check:
    kind: str                      # not_null, unique, accepted_values, relationships, non_negative, positive
    column: str
    values: Sequence | None = None
    parent: DataFrame | None = None
    parent_key: str | None = None
    options: dict = field(default_factory=dict)


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(column: str) -> Check:
    return Check("unique", column)


def accepted_values(column: str, values: Sequence) -> Check:
    return Check("accepted_values", column, values=values)


def relationships(column: str, parent: DataFrame, parent_key: str) -> Check:
    return Check("relationships", column, parent=parent, parent_key=parent_key)


def non_negative(column: str) -> Check:
    return Check("non_negative", column)


def positive(column: str) -> Check:
    return Check("positive", column)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _row_level_failure(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    if check.kind == "positive":
        return F.count_if(c <= 0)
    raise ValueError(check.kind)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one result row per check."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_level = [c for c in checks if c.kind in ("not_null", "accepted_values", "non_negative", "positive")]
    if row_level:
        aggs = [_row_level_failure(c).alias(f"f{i}") for i, c in enumerate(row_level)]
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.kind).alias("check"), F.lit(c.column).alias("column"),
                     F.col(f"f{i}").cast("long").alias("failures"))
            for i, c in enumerate(row_level)]))
        parts.append(wide.select(stacked.alias("r")).select("r.*"))
    for c in checks:
        if c.kind == "unique":
            dup = (df.filter(F.col(c.column).isNotNull()).groupBy(c.column).count()
                   .filter(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures")))
            parts.append(dup.select(F.lit("unique").alias("check"), F.lit(c.column).alias("column"), "failures"))
        elif c.kind == "relationships":
            keys = c.parent.select(F.col(c.parent_key).alias("_pk")).distinct()
            missing = (df.select(c.column).filter(F.col(c.column).isNotNull())
                       .join(bounded_broadcast(keys),
                             F.col(c.column) == F.col("_pk"), "left_anti")
                       .agg(F.count(F.lit(1)).cast("long").alias("failures")))
            parts.append(missing.select(F.lit("relationships").alias("check"), F.lit(c.column).alias("column"), "failures"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("failures")))


def contract_check(df: DataFrame, declared: T.StructType) -> DataFrame:
    """One 'contract' row: declared columns missing from ``df`` or of another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    failures = sum(1 for f in declared.fields if actual.get(f.name) != f.dataType)
    spark = df.sparkSession
    return spark.createDataFrame([("contract", None, failures)],
                                 "check string, column string, failures bigint").withColumn(
        "status", _status(F.col("failures")))


def contract_differences(df: DataFrame, declared: T.StructType) -> list[tuple[str, str, str]]:
    """(column, expected type, actual type or 'missing') for every mismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in declared.fields:
        if f.name not in actual:
            out.append((f.name, f.dataType.simpleString(), "missing"))
        elif actual[f.name] != f.dataType:
            out.append((f.name, f.dataType.simpleString(), actual[f.name].simpleString()))
    return out


def check_scalar(df: DataFrame, expr: Column, expected, name: str = "scalar") -> DataFrame:
    """A custom scalar query over ``df`` must equal the expected value (NULL-safe)."""
    return df.agg(expr.alias("_v")).select(
        F.lit(name).alias("check"), F.lit(None).cast("string").alias("column"),
        F.when(F.col("_v").eqNullSafe(F.lit(expected)), 0).otherwise(1).cast("long").alias("failures"),
    ).withColumn("status", _status(F.col("failures")))


def freshness(df: DataFrame, ts_col: str, now, source: str, warn_hours: float = 24,
              error_hours: float = 48) -> DataFrame:
    """Newest value of ``ts_col`` against ``now``: 'pass', 'warn' or 'error' by age in hours."""
    now_lit = F.lit(now).cast("timestamp_ntz")
    agg = df.agg(F.max(ts_col).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_lit) / F.lit(3600e6)
    return agg.select(
        F.lit(source).alias("source"), "max_loaded_at", age.alias("age_hours"),
    ).withColumn("status", F.when(F.col("age_hours") <= warn_hours, "pass")
                 .when(F.col("age_hours") <= error_hours, "warn").otherwise("error"))


class DataTestError(RuntimeError):
    """Raised by jobs whose declared tests must pass before they publish a table."""


def assert_passing(results: DataFrame, what: str) -> None:
    """Raise when any check failed (the result table holds one row per check)."""
    failed = [r for r in results.collect() if r["status"] != "pass"]
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['failures']}" for r in failed)
        raise DataTestError(f"{what}: {detail}")

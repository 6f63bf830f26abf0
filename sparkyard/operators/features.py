"""Feature preparation and data splits.

Splits are deterministic functions of a seed and a stable row id, never of row order or
partitioning. Exact-size splits rank rows by a seeded hash with distributed running
totals, so no single task sorts the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.operators.ordered import global_positions

# Largest number of distinct values a field may have before dummy columns are refused.
DUMMY_VALUE_LIMIT = 10_000


def seeded_hash(seed: int, id_col: str) -> Column:
    """A reproducible pseudo-random key of the row id (xxhash64 with the seed mixed in)."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def exact_split(df: DataFrame, id_col: str, seed: int, fractions: Sequence[tuple[str, float]],
                rest: str) -> DataFrame:
    """Assign ``split``: each named part gets exactly ``floor(fraction * n)`` rows in seeded
    hash order; the remaining rows get ``rest``."""
    n = df.count()
    ranked = global_positions(df.withColumn("_h", seeded_hash(seed, id_col)), ["_h", id_col], "_pos")
    expr, start = None, 0
    for name, frac in fractions:
        size = int(frac * n)
        cond = (F.col("_pos") >= start) & (F.col("_pos") < start + size)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        start += size
    expr = F.lit(rest) if expr is None else expr.otherwise(F.lit(rest))
    return ranked.withColumn("split", expr).drop("_h", "_pos")


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """``fold`` 0..k-1 by position in seeded hash order, so fold sizes differ by at most one."""
    ranked = global_positions(df.withColumn("_h", seeded_hash(seed, id_col)), ["_h", id_col], "_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def hash_split(df: DataFrame, id_col: str, seed: int, fractions: Sequence[tuple[str, float]]) -> DataFrame:
    """Approximate-size split by a seeded uniform draw per id (no ranking pass)."""
    u = (F.abs(seeded_hash(seed, id_col)) % 1_000_000) / 1_000_000.0
    expr, acc = None, 0.0
    for name, frac in fractions[:-1]:
        acc += frac
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(fractions[-1][0])
    return df.withColumn("split", last if expr is None else expr.otherwise(last))


def temporal_split(df: DataFrame, date_col: str, train: float = 0.70, validation: float = 0.15) -> DataFrame:
    """Split by shares of the date span (not of the rows); both upper bounds inclusive."""
    lo, hi = df.agg(F.min(date_col), F.max(date_col)).first()
    span = (hi - lo).days
    start = dt.datetime.combine(lo, dt.time())
    train_end = start + dt.timedelta(days=train * span)
    val_end = train_end + dt.timedelta(days=validation * span)
    d = F.col(date_col).cast("timestamp_ntz")
    return df.withColumn("split", F.when(d <= F.lit(train_end), "train").when(d <= F.lit(val_end), "validation")
                         .otherwise("test"))


def impute_value(train: DataFrame, column: str, strategy: str = "mean"):
    """The fill value fitted on training rows: 'mean', 'zero' or 'mode'."""
    if strategy == "zero":
        return 0
    if strategy == "mean":
        return train.agg(F.avg(column)).first()[0]
    if strategy == "mode":
        return train.agg(F.mode(column, deterministic=True)).first()[0]
    raise ValueError(strategy)


def _field_map(fields) -> dict[str, str]:
    return dict(fields) if isinstance(fields, Mapping) else {f: f for f in fields}


def unpivot_fields(df: DataFrame, fields: Sequence[str] | Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., field, value)`` of several columns, values as text.

    ``fields`` lists columns, or maps a field label to the column holding its values.
    """
    fm = _field_map(fields)
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(c).cast("string").alias("value")) for f, c in fm.items()])).alias("_u")
    ).select(*keep, "_u.field", "_u.value")


def dummy_catalog(df: DataFrame, fields: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """One row per dummy ``field_value`` with the number of rows it marks (NULL gives none)."""
    long = unpivot_fields(df, fields).filter(F.col("value").isNotNull())
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat_ws("_", "field", "value").alias("dummy"), "field", "value", "rows")


def add_dummy_positions(df: DataFrame, catalog: DataFrame, fields: Sequence[str] | Mapping[str, str],
                        path: str) -> tuple[DataFrame, DataFrame]:
    """Add ``dummies``, the sorted positions of the row's dummies, for any number of values.

    Returns the rows and the catalogue with each dummy's ``position`` (from 0, by dummy, field
    and value), stored in ``path``. A row has one number per field that isn't NULL, where
    ``add_dummies`` has a column for every value.
    """
    global_positions(catalog, ["dummy", "field", "value"]).write.parquet(path)
    numbered = df.sparkSession.read.parquet(path)
    out, found = df, []
    for i, (name, column) in enumerate(_field_map(fields).items()):
        known = numbered.filter(F.col("field") == name).select(F.col("value").alias(f"_value{i}"), F.col("position").alias(f"_at{i}"))
        out = out.join(known, F.col(column).cast("string") == F.col(f"_value{i}"), "left")
        found.append(F.col(f"_at{i}"))
    return out.select(*df.columns, F.array_sort(F.array_compact(F.array(*found))).alias("dummies")), numbered


def add_dummies(df: DataFrame, catalog: DataFrame, fields: Sequence[str] | Mapping[str, str] | None = None,
                limit: int = DUMMY_VALUE_LIMIT) -> tuple[DataFrame, list[str]]:
    """Add one 0/1 column per catalogue entry; refuses vocabularies above ``limit``.

    ``add_dummy_positions`` takes vocabularies of any size.
    """
    fm = _field_map(fields) if fields is not None else {}
    if catalog.limit(limit + 1).count() > limit:
        raise ValueError(f"more than {limit} dummy values")
    entries = sorted((r["dummy"], r["field"], r["value"]) for r in catalog.select("dummy", "field", "value").collect())
    cols = [F.coalesce((F.col(fm.get(f, f)).cast("string") == F.lit(v)), F.lit(False)).cast("int").alias(d)
            for d, f, v in entries]
    return df.select("*", *cols), [d for d, _, _ in entries]


def dummy_label_correlation(df: DataFrame, fields: Sequence[str] | Mapping[str, str], label: str) -> DataFrame:
    """Pearson (phi) correlation of every dummy with a 0/1 label, from counts only.

    ``r = (n n_dy - n_d n_y) / sqrt(n_d (n - n_d) n_y (n - n_y))``; NULL when either side
    is constant. No dummy matrix is built.
    """
    total, positives = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col(label)), F.lit(0))).first()
    long = unpivot_fields(df, fields, keep=[label]).filter(F.col("value").isNotNull())
    j = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_nd"), F.sum(label).alias("_ndy"))
    n, ny = F.lit(float(total)), F.lit(float(positives))
    nd, ndy = F.col("_nd").cast("double"), F.col("_ndy").cast("double")
    den = nd * (n - nd) * ny * (n - ny)
    r = F.when(den > 0, (n * ndy - nd * ny) / F.sqrt(den))
    return j.select(F.concat_ws("_", "field", "value").alias("dummy"), r.alias("corr"))

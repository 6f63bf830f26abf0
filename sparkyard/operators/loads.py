"""Incremental loads on plain Parquet folders.

Parquet has no MERGE, so each load is a pure ``(target, batch) -> new target`` transform
followed by a write into a new version folder of the table; a path being read is never
overwritten. Readers always open the newest complete version.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a table folder, oldest first."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of the table, or None when it has none."""
    versions = table_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v{versions[-1]:06d}")


def commit(df: DataFrame, table: str, partition_by: Sequence[str] = (), n_files: int | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return a reader over it."""
    spark = df.sparkSession
    versions = table_versions(spark, table)
    path = f"{table}/v{(versions[-1] + 1 if versions else 1):06d}"
    out = df if n_files is None else df.repartition(n_files)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def insert_missing(target: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert-only merge: batch rows whose key the target lacks are appended.

    Repeats inside one batch are all inserted (the caller deduplicates first if it wants
    one row per key); re-loading a batch that is already in the target adds nothing.
    """
    if target is None:
        return batch
    new_rows = batch.join(target.select(*key).distinct(), list(key), "left_anti")
    return target.unionByName(new_rows.select(*target.columns), allowMissingColumns=False)


def upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in the batch, insert the rest; new columns are appended."""
    if target is None:
        return batch
    kept = target.join(batch.select(*key).distinct(), list(key), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def after_high_water(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Source rows strictly later than the target's maximum of ``column``.

    An empty or missing target passes every row. The mark is a single scalar read from
    the target's own table.
    """
    if target is None:
        return source
    mark = target.agg(F.max(column)).first()[0]
    if mark is None:
        return source
    # A literal bound, so the comparison is pushed into the source scan.
    return source.filter(F.col(column) > F.lit(mark))


def replace_interval(target: DataFrame | None, batch: DataFrame, column: str, start, end) -> DataFrame:
    """Delete target rows with ``start <= column < end`` and insert the batch rows of that window."""
    inside = (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
    fresh = batch.filter(inside)
    if target is None:
        return fresh
    return target.filter(~inside | F.col(column).isNull()).unionByName(fresh, allowMissingColumns=True)


def delete_insert(target: DataFrame | None, batch: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Delete every target row whose (non-unique) key occurs in the batch, then insert the batch."""
    if target is None:
        return batch
    names = []
    t, b = target, batch
    for i, k in enumerate(key):
        name = f"_dk{i}"
        expr = F.col(k) if isinstance(k, str) else k
        t, b = t.withColumn(name, expr), b.withColumn(name, expr)
        names.append(name)
    kept = t.join(b.select(*names).distinct(), names, "left_anti").drop(*names)
    return kept.unionByName(batch, allowMissingColumns=True)


def cursor_merge(target: DataFrame | None, batch: DataFrame, key: Sequence[str], cursor_col: str,
                 cursor, order_by: Sequence[Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load batch rows with ``cursor_col >= cursor`` and keep the latest version per key.

    ``order_by`` ranks versions of one key, newest first. Returns the new target, the
    rows this run kept, and a one-row frame holding the next cursor (the maximum of
    ``cursor_col`` over the kept rows, or the old cursor when none were kept).
    """
    changes = batch.filter(F.col(cursor_col) >= F.lit(cursor))
    combined = changes if target is None else target.unionByName(changes, allowMissingColumns=True)
    w = Window.partitionBy(*key).orderBy(*order_by)
    merged = combined.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    next_cursor = changes.agg(F.coalesce(F.max(cursor_col), F.lit(cursor).cast(batch.schema[cursor_col].dataType)).alias("cursor"))
    return merged, changes, next_cursor


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Publish ``df`` as a 'view' (lazy), a 'table' (a new full version) or by 'append'
    (the previous version plus the new rows, written as the next version)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if path is None:
        raise ValueError("a table needs a path")
    if kind == "table":
        return commit(df, path)
    if kind == "append":
        current = read_latest(df.sparkSession, path)
        return commit(df if current is None else current.unionByName(df, allowMissingColumns=True), path)
    raise ValueError(kind)

"""Tables that take increments without being rewritten.

A table is a list of Parquet files. Every load writes new files and commits a new list, so files
without a changed row stay as they are, and readers of an earlier list are not disturbed. Two
things tell which files a load touches: the range of the ordering column in each file, and an
index of key hashes (12 bytes or so a row) that names the file of every key. Only touched files
are read and written again.

No file is ever overwritten or removed; earlier lists stay readable until their owner clears them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkyard.operators.loads import commit, read_latest


class FileTable:
    """One table folder.

    ``order_by`` names the column by which rows are spread over files, so that a period lies in
    few of them. ``key`` (columns or expressions) is what ``upsert``, ``insert_missing`` and
    ``delete_insert`` match on; equal keys may repeat, and a null matches nothing.
    ``rows_per_file`` bounds a file's rows; by default Spark sizes files by bytes.
    """

    def __init__(self, spark: SparkSession, path: str, order_by: str,
                 key: Sequence[Column | str] = (), rows_per_file: int = 0):
        self.spark, self.path, self.order_by = spark, path, order_by
        self.rows_per_file = rows_per_file
        self.key = {f"_key{i}": F.col(k) if isinstance(k, str) else k for i, k in enumerate(key)}

    def read(self) -> DataFrame | None:
        """The table's rows, or None before its first load."""
        listed = self._listed()
        return None if listed is None else self._rows(self.files(), self._schema(listed))

    def files(self) -> DataFrame:
        """The live files: name, rows, and the lowest and highest value of the ordering column."""
        return self._listed().where("file IS NOT NULL").drop("schema")

    def append(self, batch: DataFrame) -> DataFrame:
        """Add all rows of the batch."""
        return self._swap(None, [self._write(batch)], batch.schema)

    def replace_interval(self, batch: DataFrame, start: Column, end: Column) -> DataFrame:
        """Put the batch's rows with ``start <= order_by < end`` in place of the table's own."""
        value = F.col(self.order_by)
        inside = (value >= start) & (value < end)
        fresh = self._write(batch.where(inside))
        if self._listed() is None:
            return self._swap(None, [fresh], batch.schema)
        touched = self.files().where((F.col("high") >= start) & (F.col("low") < end))
        kept = self._rows(touched).where(~inside | value.isNull())
        return self._swap(touched, [fresh, self._write(kept)], batch.schema)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Add the batch's rows in place of all rows with one of their keys; columns may be new."""
        fresh = self._write(batch)
        if self._listed() is None:
            return self._swap(None, [fresh], batch.schema)
        keys = self._rows(fresh, batch.schema).select(*self._keys()).distinct()
        touched = self._holding(keys)
        rows = self._rows(touched)
        kept = rows.withColumns(self.key).join(keys, [*self.key], "left_anti").select(rows.columns)
        return self._swap(touched, [fresh, self._write(kept)], batch.schema)

    #: Deleting by a key that many rows share, and then inserting, is the same exchange.
    delete_insert = upsert

    def insert_missing(self, batch: DataFrame) -> DataFrame:
        """Add the batch's rows whose key the table lacks; no file is written again."""
        if self._listed() is None:
            return self.append(batch)
        keyed = batch.withColumns(self.key)
        known = self._rows(self._holding(keyed.select(*self.key).distinct())).select(*self._keys())
        new = keyed.join(known.distinct(), [*self.key], "left_anti").select(batch.columns)
        return self._swap(None, [self._write(new)], batch.schema)

    def matching(self, batch: DataFrame) -> DataFrame | None:
        """The table's rows that have a key of the batch, or None before the first load."""
        if self._listed() is None:
            return None
        keys = batch.select(*self._keys()).distinct()
        rows = self._rows(self._holding(keys))
        return rows.withColumns(self.key).join(keys, [*self.key], "left_semi").select(rows.columns)

    def _keys(self) -> list[Column]:
        return [column.alias(name) for name, column in self.key.items()]

    def _listed(self) -> DataFrame | None:
        """The newest list: a row per file, and one without a file that holds the schema."""
        return read_latest(self.spark, f"{self.path}/commits")

    def _schema(self, listed: DataFrame) -> StructType:
        return StructType.fromJson(json.loads(listed.where("file IS NULL").first()["schema"]))

    def _rows(self, files: DataFrame, schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema(self._listed())
        names = [f"{self.path}/data/{row.file}" for row in files.select("file").collect()]
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*names)

    def _write(self, rows: DataFrame) -> DataFrame:
        """Write rows as new files, index their keys and describe the files."""
        load = uuid.uuid4().hex
        (rows.repartitionByRange(self.order_by).sortWithinPartitions(self.order_by)
         .write.option("maxRecordsPerFile", self.rows_per_file).parquet(f"{self.path}/data/{load}"))
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/data/{load}")
        file = F.concat(F.lit(f"{load}/"), F.col("_metadata.file_name")).alias("file")
        if self.key:
            (written.select(F.xxhash64(*self.key.values()).alias("key_hash"), file).distinct()
             .write.parquet(f"{self.path}/keys/{load}"))
        return written.select(file, F.col(self.order_by).alias("value")).groupBy("file").agg(
            F.count("*").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"))

    def _holding(self, keys: DataFrame) -> DataFrame:
        """The live files that hold one of the keys (or, very rarely, another of the same hash)."""
        files = self.files()
        loads = files.select(F.substring_index("file", "/", 1).alias("load")).distinct().collect()
        if not loads:
            return files
        index = self.spark.read.schema("key_hash long, file string").parquet(
            *(f"{self.path}/keys/{row.load}" for row in loads))
        hashes = keys.select(F.xxhash64(*keys.columns).alias("key_hash"))
        found = index.join(hashes, "key_hash", "left_semi").select("file").distinct()
        return files.join(found, "file", "left_semi")

    def _swap(self, removed: DataFrame | None, added: list[DataFrame],
              schema: StructType) -> DataFrame:
        """Commit a list without the removed files and with the added ones."""
        listed = self._listed()
        if listed is not None:
            known = self._schema(listed)
            schema = StructType([*known, *(f for f in schema if f.name not in known.names)])
            files = self.files()
            if removed is not None:
                files = files.join(removed, "file", "left_anti")
            added = [files, *added]
        header = self.spark.createDataFrame([(schema.json(),)], "schema string")
        for files in added:
            header = header.unionByName(files, allowMissingColumns=True)
        commit(header.coalesce(1), f"{self.path}/commits")
        return self.read()

"""Exact duplicates by a tree merge of sorted digest runs.

Every task that reads documents turns them into a run: one entry per different text, with its
digest, its number of copies and the best document among them. The runs then merge in rounds.
In a round, nodes whose numbers differ in one digit exchange entries: each keeps the digests that
start with its own digit at that place and sends the others to their node, where up to ``FAN_IN``
sorted runs are merged. After the last round every digest lies at one node.

A text with very many copies shrinks to one entry per node in each round, so no task ever meets
more than ``FAN_IN`` entries of it, however large its group is. Verdicts on repeated texts go
back to the runs and from there to the rows. Only digests and ids move between tasks, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.common import table
from sparkyard.session import job_dir

FAN_IN = 16
_TEXT = ["digest", "n_bytes"]  # texts are equal when both agree


def digest_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its id, its row number, the node that read it and its text's digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId()
        numbers = count(node << 33)
        for batch in batches:
            texts = [(value.as_py() or b"").lower() for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([next(numbers) for _ in texts], pa.int64()),
                 pa.array([node] * len(texts), pa.int64()),
                 pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                 pa.array(map(len, texts), pa.int64())],
                names=["doc_id", "row", "node", *_TEXT])

    # Lower-casing bytes changes the letters A to Z alone.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, row long, node long, digest binary, n_bytes long")


def digit(number: Column, place: int) -> Column:
    """A number's digit at a place, counted from the right, in base ``FAN_IN``."""
    return F.floor(number / F.lit(FAN_IN ** place)) % FAN_IN


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the runs of the same node: one entry per text, with the best document and all copies.

    Spark aggregates structs by sorting: each sender's entries leave in order of their digest, and
    the receiver merges them.
    """
    return runs.groupBy("node", *_TEXT).agg(F.max("best").alias("best"),
                                            F.sum("copies").alias("copies"))


def exchange_round(runs: DataFrame, place: int) -> DataFrame:
    """Send each entry to the node with the digest's digit at ``place``, and merge there."""
    start = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
    shift = (digit(start, place) - digit(F.col("node"), place)) * FAN_IN ** place
    return merge_runs(runs.withColumn("node", F.col("node") + shift))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """Say for every document which one of its equals stays.

    Texts are equal when they are identical after lower-casing A to Z. Of equal texts the row
    with the ``keep`` (``"largest"`` or ``"smallest"``) id stays; among repeated rows with that id,
    one stays. Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. A null text counts as empty. A null id stays only if all ids of its group
    are null. Other columns are not read; an empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    spark = docs.sparkSession
    path = job_dir(spark, "digests")
    digest_rows(docs, id_col, text_col).write.parquet(path)
    rows = spark.read.parquet(path)
    order = F.col("doc_id") if keep == "largest" else F.bitwise_not("doc_id")
    leaves = merge_runs(rows.select(
        "node", *_TEXT, F.struct(order.alias("order"), "row", "doc_id").alias("best"),
        F.lit(1).cast("long").alias("copies")))
    nodes = (rows.agg(F.max("node")).first()[0] or 0) + 1
    merged, place = exchange_round(leaves, 0), 1
    while FAN_IN ** place < nodes:
        merged, place = exchange_round(merged, place), place + 1
    repeated = merged.where("copies > 1").select(*_TEXT, "best", "copies")
    verdicts = leaves.select("node", *_TEXT).join(repeated, _TEXT)
    return rows.join(verdicts, ["node", *_TEXT], "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(table(spark, root, "documents"))

"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their trimmed, lower-cased form. The hashes are range
partitioned and sorted by hash, document and position. A key that very many documents hold
then simply spans several partitions instead of filling one. Each partition is streamed batch
by batch, looking for first occurrences of keys and documents. A key that lies inside a batch is
decided on the spot. A key that touches a batch's edge may go on elsewhere: its lines are passed
on as open, and the documents of those few keys, at most two per batch, are added up afterwards.
The sums are joined back batch by batch, so the lines of a frequent key never meet in one task.

The result is a compressed bitmap of kept lines per document. Texts are neither sorted nor
copied until the bitmaps are applied to them.
"""

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from sparkyard.llm.common import row_columns, table, whole_row
from sparkyard.session import job_dir

_BLANKS = b" \t\n\v\f\r"


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each whole document (``doc``) with its text and its identity.

    That is its id and a hash of its text, so full repeats are one.
    """
    text = F.col(text_col).cast("string")
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("_id"),
                       F.xxhash64(F.coalesce(text, F.lit(""))).alias("_hash"),
                       text.alias("text"), whole_row(docs).alias("doc"))


def line_hashes(keyed: DataFrame, min_words: int = 0) -> DataFrame:
    """One row per line that has characters: its hash, document, position and line count.

    Lines of fewer than ``min_words`` words are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, place, row, total = [], [], [], []
            for i, value in enumerate(batch.column(2)):
                lines = (value.as_py() or "").encode().lower().split(b"\n")
                for at, line in enumerate(lines):
                    line = line.strip(_BLANKS)
                    if line and (not min_words or len(line.split()) >= min_words):
                        digests.append(xxhash.xxh3_128_digest(line))
                        place.append(at)
                        row.append(i)
                        total.append(len(lines))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            taken = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(taken),
                 batch.column(1).take(taken), pa.array(place, pa.int32()),
                 pa.array(total, pa.int32())],
                names=["key", "key2", "_id", "_hash", "line", "n_lines"])

    return keyed.select("_id", "_hash", "text").mapInArrow(
        run, "key long, key2 long, _id long, _hash long, line int, n_lines int")


def stream_occurrences(min_docs: int):
    """Streams sorted line hashes and passes on the lines of common and of open keys.

    Adds ``new_doc`` (the line is its key's first in that document), ``first`` (the key's very
    first line, known for decided keys only), ``open`` and the number of the ``batch``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 33):
            if not batch.num_rows:
                continue
            keys, docs = (np.stack([batch.column(name).fill_null(-1).to_numpy() for name in names])
                          for names in (("key", "key2"), ("_id", "_hash")))
            new_key = np.ones(batch.num_rows, bool)
            new_key[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
            new_doc = new_key.copy()
            new_doc[1:] |= (docs[:, 1:] != docs[:, :-1]).any(0)
            edge = (*keys[:, 0], *docs[:, 0])
            new_doc[0] = edge != before
            before = (*keys[:, -1], *docs[:, -1])
            starts = np.flatnonzero(new_key)
            is_open = np.zeros(len(starts), bool)
            is_open[[0, -1]] = True
            common = np.add.reduceat(new_doc.astype(np.int64), starts) >= min_docs
            key_no = np.cumsum(new_key) - 1
            found = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(new_doc), pa.array(new_key), pa.array(is_open[key_no]),
                 pa.array(np.full(batch.num_rows, number))],
                names=[*batch.schema.names, "new_doc", "first", "open", "batch"])
            yield found.filter(pa.array((common | is_open)[key_no]))

    return run


@pandas_udf(BinaryType())
def keep_bitmap(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    """Compressed bits, one per line of a document, set for the lines that stay."""
    def pack(lines: np.ndarray, total: int) -> bytes:
        bits = np.ones(total, np.uint8)
        bits[lines] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return pd.Series(map(pack, dropped, n_lines), dtype=object)


def common_line_bitmaps(docs: DataFrame, min_docs: int, keep_first: bool = False,
                        id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 0, among: DataFrame | None = None) -> DataFrame:
    """Keep-bitmaps of the documents that hold lines found in at least ``min_docs`` documents.

    A document is identified by its id and the hash of its text, so an exact repeat of a row
    counts once and gets the same bitmap. With ``keep_first`` a common line stays where it
    occurs first, by document id and position. Documents without common lines have no row.
    ``among`` may list the only documents that count, by ``_id`` and ``_hash``.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "line-hashes")
    hashes = line_hashes(_with_key(docs, id_col, text_col), min_words)
    if among is not None:
        hashes = hashes.join(among, ["_id", "_hash"], "left_semi").select(hashes.columns)
    hashes.select("key", "key2", "_id", "_hash", "line", "n_lines").write.parquet(path)
    order = ["key", "key2", "_id", "_hash"]
    kinds = "key long, key2 long, _id long, _hash long, line int, n_lines int"
    streamed_path = job_dir(spark, "line-keys")
    (spark.read.parquet(path).repartitionByRange(*order).sortWithinPartitions(*order, "line")
     .mapInArrow(stream_occurrences(min_docs),
                 kinds + ", new_doc boolean, first boolean, open boolean, batch long")
     .write.parquet(streamed_path))
    seen = spark.read.parquet(streamed_path)
    place = F.struct("_id", "_hash", "line")
    parts = (seen.where("open").groupBy("key", "key2", "batch")
             .agg(F.sum(F.col("new_doc").cast("long")).alias("docs"), F.min(place).alias("place")))
    totals = (parts.groupBy("key", "key2")
              .agg(F.sum("docs").alias("docs"), F.min("place").alias("place"))
              .where(F.col("docs") >= min_docs))
    decided = parts.select("key", "key2", "batch").join(totals, ["key", "key2"])
    opened = (seen.where("open").drop("first").join(decided, ["key", "key2", "batch"])
              .withColumn("first", place == F.col("place")))
    columns = ["_id", "_hash", "line", "n_lines", "first"]
    common = seen.where("not open").select(columns).unionByName(opened.select(columns))
    if keep_first:
        common = common.where("not first")
    return (common.groupBy("_id", "_hash")
            .agg(F.collect_set("line").alias("lines"), F.max("n_lines").alias("n_lines"))
            .select("_id", "_hash", F.size("lines").cast("long").alias("n_dropped"),
                    keep_bitmap("lines", "n_lines").alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", among: DataFrame | None = None) -> DataFrame:
    """The documents with their dropped lines removed and ``n_dropped`` added.

    Other columns come back as they are, whatever their names; a column ``n_dropped`` of the
    documents' own stays in place of the count.

    Texts without common lines come back unchanged, null texts stay null.
    """
    @pandas_udf("string")
    def kept_lines(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        def cut(text: str | None, keep: bytes | None) -> str | None:
            if text is None or keep is None:
                return text
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
            return "\n".join(compress(text.split("\n"), bits))

        return pd.Series(map(cut, texts, keeps), dtype=object)

    identity = ["_id", "_hash"]
    marked = bitmaps.select(*identity, F.col("keep").alias("_keep"),
                            F.col("n_dropped").alias("_dropped"))
    keyed = _with_key(docs, id_col, text_col).drop("text")  # ``doc`` has it
    if among is None:
        kept = keyed.join(marked, identity, "left")
    else:  # texts move once, to meet both small tables
        kept = keyed.join(among.join(marked, identity, "left"), identity).dropDuplicates(identity)
    text = F.col(f"doc.`{text_col}`").cast("string")
    added = [] if "n_dropped" in docs.columns else [
        F.coalesce("_dropped", F.lit(0)).alias("n_dropped")]
    return kept.select(*row_columns(docs, "doc", **{text_col: kept_lines(text, "_keep")}), *added)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                      id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 0) -> DataFrame:
    """Documents without the lines that ``min_docs`` or more of them share.

    Lines are equal when they match after trimming white space and lower-casing A to Z; blank
    lines and lines of fewer than ``min_words`` words are never dropped. Columns stay as they
    are, ``n_dropped`` is added.
    """
    bitmaps = common_line_bitmaps(docs, min_docs, keep_first, id_col, text_col, min_words)
    return apply_bitmaps(docs, bitmaps, id_col, text_col)


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line count, lines dropped as common to ten documents, and kept text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    kept = drop_common_lines(docs.withColumn("n_lines", F.size(F.split(text, "\n", -1))))
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
                       .alias("kept_sha256"))

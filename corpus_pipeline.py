"""From raw documents to packed training sequences.

Toxic documents go, lines that many documents share stay only where they first occur, one
document of each near-duplicate group stays (and of long lines that two of them still share, the
first), secrets are masked, and the rest is packed. Each stage's result
is written as Parquet in the cluster's shared folder and read by the next one, so a lost executor
costs at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.common import table, whole_row
from sparkyard.llm.line_dedup import apply_bitmaps, common_line_bitmaps, drop_common_lines
from sparkyard.llm.near_dedup import kept_documents
from sparkyard.llm.packing import pack_for_training
from sparkyard.llm.secret_scan import mask_secrets
from sparkyard.llm.toxicity import flag_toxic
from sparkyard.session import job_dir


def text_length() -> Column:
    """Characters of the current text, for the documents' own count."""
    return F.length("text").cast("long")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity chain doesn't reject."""
    flagged = flag_toxic(docs.select("text", whole_row(docs).alias("doc")),
                         table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return flagged.where("NOT toxic").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nine others or more hold, except where they occur first."""
    kept = drop_common_lines(docs, keep_first=True)
    return kept.withColumn("n_chars", text_length()).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, without the long passages that two still share.

    Lines of 50 words or more stay only where they first occur. This follows the removal of near
    copies: before it, a copy would lose the lines that show what it is a copy of, and its changed
    lines would stay.
    """
    single = kept_documents(docs)
    bitmaps = common_line_bitmaps(docs, min_docs=2, keep_first=True, min_words=50, among=single)
    kept = apply_bitmaps(docs, bitmaps, among=single)
    return kept.withColumn("n_chars", text_length()).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return mask_secrets(docs).withColumn("n_chars", text_length())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences that the documents make up."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

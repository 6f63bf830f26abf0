"""A stored text index with early stopping: best-field BM25 from saved, bounded blocks.

The documents of a partition (such as a course) are dealt into blocks. One index row holds
the postings of a term in one field and block, each with its final BM25 weight, and the
highest of these weights. From these highest weights alone, whose column is small, a search
knows the best score that a block could give. It scores the most promising blocks first; the
score of the k-th hit found there rules out every block that cannot reach it, and only the
blocks left are read as well. The hits are those of a search over all postings.

That pays off for a few queries. With many, nearly every block is wanted by some of them, and
a row for each query and block would outgrow both. Then groups of blocks meet groups of queries,
and each task keeps only the best hits per query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sparkyard.functions.text import tokens
from sparkyard.operators.relational import top_k_per_group
from sparkyard.operators.retrieval import BM25_B, BM25_K1, block_count, deal_groups, field_terms, postings
from sparkyard.session import job_dir

# Mean number of documents in a block: smaller blocks have closer bounds, larger ones fewer rows.
BLOCK_DOCUMENTS = 8

# Most pairs of a query and a block for which the blocks are ranked one by one.
RANKED_PAIRS = 500_000


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_text_index(docs: DataFrame, id_col: str, fields: Sequence[str], path: str, partition_col: str,
                     block_documents: int = BLOCK_DOCUMENTS, k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Write the index of ``docs`` into ``path`` and return a reader over it.

    Document counts, document frequencies and mean lengths are those of all documents;
    ``partition_col`` only limits which documents compete for a query. Documents whose
    partition is NULL can't be found and are left out after the counting.
    """
    spark = docs.sparkSession
    found = postings(docs, id_col, fields, keep=[partition_col]).withColumnsRenamed(
        {id_col: "doc_id", partition_col: "part"})
    lengths = field_terms(docs, id_col, fields).groupBy("field").agg(
        F.count(F.lit(1)).alias("documents"), F.avg(F.size("terms")).alias("mean_length"))
    terms = found.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    sizes = docs.filter(F.col(partition_col).isNotNull()).groupBy(F.col(partition_col).alias("part")).agg(
        F.ceil(F.count(F.lit(1)) / block_documents).alias("blocks"))
    idf = F.log(1 + (F.col("documents") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("tf") * (k1 + 1) / (
        F.col("tf") + k1 * (1 - b + b * F.col("field_length") / F.col("mean_length")))
    # ``lengths`` has one row per indexed field.
    weighted = found.join(terms, ["field", "term"]).join(F.broadcast(lengths), "field").join(sizes, "part").select(
        "part", "field", "term", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", weight.alias("weight"))
    rows = weighted.groupBy("part", "field", "term", "block").agg(
        F.max("weight").alias("highest"), F.collect_list(F.struct("doc_id", "weight")).alias("postings"))
    rows.write.parquet(f"{path}/blocks")
    return read_text_index(spark, path)


def read_text_index(spark: SparkSession, path: str) -> DataFrame:
    """The index that ``build_text_index`` wrote into ``path``."""
    return spark.read.parquet(f"{path}/blocks")


def query_terms(queries: DataFrame) -> DataFrame:
    """The terms of each query and how often it repeats them."""
    return queries.select("query_id", "part", F.explode(tokens("text")).alias("term")).groupBy(
        "query_id", "part", "term").agg(F.count(F.lit(1)).alias("repeats"))


def _boost(boosts: Mapping[str, float]) -> Column:
    out = F.lit(1.0)
    for name, value in boosts.items():
        out = F.when(F.col("field") == name, F.lit(float(value))).otherwise(out)
    return out


def block_bounds(index: DataFrame, terms: DataFrame, boosts: Mapping[str, float]) -> DataFrame:
    """Per query and block, the best score that a document of the block could have."""
    per_field = terms.join(index.select("part", "field", "term", "block", "highest"), ["part", "term"]).groupBy(
        "query_id", "part", "block", "field").agg(F.sum(F.col("repeats") * F.col("highest")).alias("bound"))
    return per_field.groupBy("query_id", "part", "block").agg(F.max(F.col("bound") * _boost(boosts)).alias("bound"))


def ranked_blocks(index: DataFrame, terms: DataFrame, boosts: Mapping[str, float]) -> DataFrame:
    """The blocks of each query by falling bound, numbered in ``place`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("bound").desc(), "block")
    return block_bounds(index, terms, boosts).withColumn("place", F.row_number().over(order))


def score_blocks(index: DataFrame, terms: DataFrame, blocks: DataFrame, boosts: Mapping[str, float], k: int) -> DataFrame:
    """The k best documents of each query in the given blocks (``query_id, part, block``)."""
    wanted = terms.join(blocks.select("query_id", "part", "block"), ["query_id", "part"])
    entries = wanted.join(index, ["part", "term", "block"]).select(
        "query_id", "field", "repeats", F.explode("postings").alias("entry")).select(
        "query_id", "field", "entry.doc_id", (F.col("repeats") * F.col("entry.weight")).alias("weight"))
    per_field = entries.groupBy("query_id", "doc_id", "field").agg(F.sum("weight").alias("score"))
    scored = per_field.groupBy("query_id", "doc_id").agg(F.max(F.col("score") * _boost(boosts)).alias("score"))
    return top_k_per_group(scored.filter(F.col("score") > 0), ["query_id"],
                           [F.col("score").desc(), F.col("doc_id").asc()], k)


def remaining_blocks(bounds: DataFrame, first: DataFrame, k: int) -> DataFrame:
    """Blocks beyond the first k of a query that may still hold one of its k best documents.

    A block counts if its bound reaches the score of the k-th hit in ``first``; ties and
    rounding are in its favour. With fewer than k hits, the first k blocks were all there are.
    """
    reached = first.filter(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    return bounds.filter(F.col("place") > k).join(reached, "query_id").filter(
        F.col("bound") >= F.col("least") * (1 - 1e-9)).select("query_id", "part", "block")


def _best_documents(boosts: Mapping[str, float], k: int, schema: pa.Schema):
    """The k best documents for each query of a group, among those of a group of blocks."""
    def find(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        if not queries.num_rows or not blocks.num_rows:
            return schema.empty_table()
        lists = blocks["postings"].combine_chunks()
        entries = lists.flatten()
        ids = entries.field("doc_id").dictionary_encode(null_encoding="encode")
        order = pc.sort_indices(ids.dictionary, null_placement="at_start").to_numpy()
        documents = ids.dictionary.take(pa.array(order))  # ties go to the smaller id, so to the earlier place
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        fields = blocks["field"].combine_chunks().dictionary_encode()
        terms = blocks["term"].combine_chunks().dictionary_encode()
        sizes = lists.value_lengths().to_numpy()
        term = np.repeat(terms.indices.to_numpy(), sizes)
        by_term = np.argsort(term, kind="stable")
        # A cell is a document's score in one field.
        cell = (np.repeat(fields.indices.to_numpy(), sizes) * len(order) + place[ids.indices.to_numpy()])[by_term]
        weight = entries.field("weight").to_numpy()[by_term]
        ends = np.cumsum(np.bincount(term, minlength=len(terms.dictionary)))
        spans = dict(zip(terms.dictionary.to_pylist(), zip([0, *ends[:-1].tolist()], ends.tolist())))
        boost = np.array([[boosts.get(f, 1.0)] for f in fields.dictionary.to_pylist()])

        rows, hits, scores = [], [], []
        for row, asked in enumerate(queries["terms"].to_pylist()):
            found = [(spans[t["term"]], t["repeats"]) for t in asked if t["term"] in spans]
            if not found:
                continue
            total = np.bincount(np.concatenate([cell[a:b] for (a, b), _ in found]),
                                np.concatenate([weight[a:b] * n for (a, b), n in found]), boost.size * len(order))
            score = (total.reshape(boost.size, -1) * boost).max(axis=0)
            least = np.partition(score, -k)[-k] if len(score) > k else 0.0
            near = np.flatnonzero((score >= least) & (score > 0))
            near = near[np.argsort(-score[near], kind="stable")[:k]]
            rows.append(np.full(len(near), row))
            hits.append(near)
            scores.append(score[near])
        if not rows:
            return schema.empty_table()
        return pa.table([queries["query_id"].take(pa.array(np.concatenate(rows))),
                         documents.take(pa.array(np.concatenate(hits))), pa.array(np.concatenate(scores))],
                        schema=schema)
    return find


def search_in_groups(index: DataFrame, terms: DataFrame, boosts: Mapping[str, float], k: int) -> DataFrame:
    """The k best documents of each query by reading the whole index once per large group of queries."""
    asked = terms.groupBy("query_id", "part").agg(F.array_sort(F.collect_list(F.struct("term", "repeats"))).alias("terms"))
    asked_groups = asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / 65_536).cast("int").alias("query_groups"))
    block_groups = index.groupBy("part").agg(block_count(F.sum(F.size("postings")), 50_000, 1_000_000).alias("block_groups"))
    groups = asked_groups.join(block_groups, "part")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    q = asked.join(groups, "part").select(
        "part", F.pmod(F.xxhash64("query_id"), "query_groups").cast("int").alias("query_group"),
        every("block_groups").alias("block_group"), "query_id", "terms")
    b = index.join(groups, "part").select(
        "part", every("query_groups").alias("query_group"),
        F.pmod(F.xxhash64("block"), "block_groups").cast("int").alias("block_group"), "field", "term", "postings")
    doc_id = index.schema["postings"].dataType.elementType["doc_id"].dataType
    out = T.StructType([T.StructField("query_id", terms.schema["query_id"].dataType), T.StructField("doc_id", doc_id),
                        T.StructField("score", T.DoubleType())])
    key = ["part", "query_group", "block_group"]
    found = deal_groups(q, key).groupBy(*key).cogroup(deal_groups(b, key).groupBy(*key)).applyInArrow(
        _best_documents(boosts, k, to_arrow_schema(out)), out)
    return top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("doc_id").asc()], k)


def ranked_pairs(index: DataFrame, queries: DataFrame) -> int:
    """Pairs of a query and a block of its partition."""
    blocks = index.groupBy("part").agg((F.max("block") + 1).alias("blocks"))
    asked = queries.groupBy("part").agg(F.count(F.lit(1)).alias("queries"))
    return asked.join(blocks, "part").agg(F.sum(F.col("queries") * F.col("blocks"))).first()[0] or 0


def search_text_index(index: DataFrame, queries: DataFrame, boosts: Mapping[str, float], k: int = 5) -> DataFrame:
    """The k best documents per query: ``query_id, rank, doc_id, score``, ties to the smaller id.

    ``queries`` has ``query_id``, ``text`` and ``part``; only documents of that partition
    compete. A document scores its best field, multiplied by the field's boost.
    """
    terms = query_terms(queries)
    if ranked_pairs(index, queries) > RANKED_PAIRS:
        return search_in_groups(index, terms, boosts, k).select("query_id", "rank", "doc_id", "score")
    work = job_dir(queries.sparkSession, "text-search")
    bounds = _saved(ranked_blocks(index, terms, boosts), f"{work}/bounds")
    first = _saved(score_blocks(index, terms, bounds.filter(F.col("place") <= k), boosts, k), f"{work}/first")
    rest = score_blocks(index, terms, remaining_blocks(bounds, first, k), boosts, k)
    return top_k_per_group(first.drop("rank").unionByName(rest.drop("rank")), ["query_id"],
                           [F.col("score").desc(), F.col("doc_id").asc()], k).select("query_id", "rank", "doc_id", "score")

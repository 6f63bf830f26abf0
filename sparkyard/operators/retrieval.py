"""Batch retrieval: term statistics, best-field BM25, exact and approximate vector search,
hit rates, prompt assembly and answer scores.

Vector search never materialises all (query, document) pairs. Queries and documents are
cut into blocks per key (a constant for exact search, an LSH bucket for approximate
search); each (query block, document block) pair meets in one cogroup task, which
multiplies the two matrices with NumPy and emits only each query's local top k. A
final per-query top k merges the blocks. Block sizes bound the memory of every task
however large a key grows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkyard.functions.text import tokens
from sparkyard.functions.vectors import normalize
from sparkyard.operators.relational import top_k_per_group

BM25_K1 = 1.2
BM25_B = 0.75


# --- text -------------------------------------------------------------------------

def field_terms(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``(field, id, term, tf)`` for every term occurrence count, plus ``(field, id, length)``."""
    long = docs.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), tokens(f).alias("terms")) for f in fields])).alias("u")).select(
        id_col, "u.field", "u.terms").filter(F.col("terms").isNotNull())
    return long


def postings(docs: DataFrame, id_col: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (field, term, document): occurrences ``tf`` and the field's terms ``field_length``.

    The columns of ``keep`` are copied from the document.
    """
    long = docs.select(id_col, *keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), tokens(f).alias("terms")) for f in fields])).alias("u"))
    counted = long.select("u.field", id_col, *keep, F.size("u.terms").cast("long").alias("field_length"),
                          F.explode("u.terms").alias("term"))
    return counted.groupBy("field", "term", id_col, *keep, "field_length").agg(F.count(F.lit(1)).alias("tf"))


def term_statistics(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Per (field, term): document frequency and total count; per field (term NULL):
    documents with the field present and their total number of terms."""
    long = field_terms(docs, id_col, fields)
    postings = long.select(id_col, "field", F.explode("terms").alias("term")).groupBy("field", "term", id_col).agg(
        F.count(F.lit(1)).alias("tf"))
    per_term = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))
    per_field = long.groupBy("field").agg(F.count(F.lit(1)).alias("df"), F.sum(F.size("terms")).cast("long").alias("cf"))
    return per_term.unionByName(per_field.withColumn("term", F.lit(None).cast("string")))


def bm25_search(docs: DataFrame, queries: DataFrame, id_col: str, fields: Sequence[str], boosts: dict[str, float],
                k: int = 5, filter_col: str | None = None, k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Best-field BM25: each document scores the maximum boosted field score; top k per query.

    ``queries`` has ``query_id``, ``text`` and optionally ``filter_col``; with a filter,
    only documents whose value equals the query's compete, while corpus statistics
    (N, df, average length) stay those of the whole corpus. Only the queries' terms are
    joined against the postings.
    """
    long = field_terms(docs, id_col, fields).withColumn("len", F.size("terms"))
    stats = long.groupBy("field").agg(F.count(F.lit(1)).alias("N"), F.avg("len").alias("avg_len"))
    postings = long.select(id_col, "field", "len", F.explode("terms").alias("term")).groupBy(
        "field", "term", id_col, "len").agg(F.count(F.lit(1)).alias("tf"))
    dfs = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    keep = [filter_col] if filter_col else []
    doc_keys = docs.select(id_col, *keep)
    postings = postings.join(doc_keys, id_col).join(dfs, ["field", "term"]).join(F.broadcast(stats), "field")
    q = queries.select("query_id", *keep, F.explode(tokens("text")).alias("term")).groupBy(
        "query_id", *keep, "term").agg(F.count(F.lit(1)).alias("qtf"))
    idf = F.log(1 + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("tf")
    weight = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("len") / F.col("avg_len")))
    matched = q.join(postings, ["term", *keep], "inner")
    per_field = matched.groupBy("query_id", id_col, "field").agg(F.sum(F.col("qtf") * weight).alias("s"))
    boost = F.coalesce(F.element_at(F.create_map(*[x for f, v in boosts.items() for x in (F.lit(f), F.lit(float(v)))]),
                                    F.col("field")), F.lit(1.0)) if boosts else F.lit(1.0)
    scored = per_field.groupBy("query_id", id_col).agg(F.max(F.col("s") * boost).alias("score")).filter(F.col("score") > 0)
    return top_k_per_group(scored, ["query_id"], [F.col("score").desc(), F.col(id_col).asc()], k)


# --- vectors ----------------------------------------------------------------------

def block_count(size: Column, small: int, large: int, spread: int = 12) -> Column:
    """How many blocks to cut ``size`` rows into: small ones until there are ``spread``, then up to large ones.

    Every block is copied to all blocks that it meets, so many small ones would copy too much.
    """
    return F.greatest(F.least(F.ceil(size / small), F.lit(spread)), F.ceil(size / large)).cast("int")


def deal_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deal the groups of ``key`` over all cores, however little data they hold: scoring them takes long.

    Adaptive execution keeps a given number of partitions; else it would merge small ones.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *key)


# Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 22


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy().astype(np.float64, copy=False)
    return flat.reshape(len(vectors), -1)


def top_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores; equal scores go to the earlier column.

    The k-th highest maximum of disjoint sets of columns is a score that k columns reach, so
    only columns that reach it as well have to be sorted.
    """
    sets = scores.shape[1] // 32
    if sets > k:
        highest = np.fmax.reduce(scores[:, :32 * sets].reshape(len(scores), 32, sets), axis=1)
        highest[np.isnan(highest)] = -np.inf
        least = np.partition(highest, sets - k, axis=1)[:, sets - k, None]
        row, column = np.divmod(np.flatnonzero(~(scores < least)), scores.shape[1])
    else:
        row, column = (x.ravel() for x in np.indices(scores.shape))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    best = np.arange(len(row)) - first < k
    return row[best], column[best]


def _local_top_k(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("doc_id", pa.string()), ("score", pa.float64())])

    def fn(q: pa.Table, d: pa.Table) -> pa.Table:
        if not q.num_rows or not d.num_rows:
            return schema.empty_table()
        d = d.sort_by("doc_id")
        qm, dm = _matrix(q["qvec"]), _matrix(d["dvec"])
        step = max(1, SCORES_AT_ONCE // len(dm))
        rows, columns, values = [], [], []
        for start in range(0, len(qm), step):
            scores = qm[start:start + step] @ dm.T
            row, column = top_columns(scores, k)
            rows.append(row + start)
            columns.append(column)
            values.append(scores[row, column])
        return pa.table([q["query_id"].take(pa.array(np.concatenate(rows))),
                         d["doc_id"].take(pa.array(np.concatenate(columns))),
                         pa.array(np.concatenate(values))], schema=schema)
    return fn


def blocked_top_k(queries: DataFrame, docs: DataFrame, k: int, keys: Sequence[str] = (),
                  query_block: int = 2048, doc_block: int = 16384, large_query_block: int = 32768) -> DataFrame:
    """Top k documents by dot product per query, among documents sharing the query's key.

    ``queries``: ``query_id`` (long), ``qvec`` and the key columns; ``docs``: ``doc_id``
    (string), ``dvec`` and the key columns. Within a key, documents are hashed into
    ``ceil(nd / doc_block)`` blocks and queries into blocks of ``query_block`` up to
    ``large_query_block`` rows (always the large ones if there are keys, which spread the
    work already); each block pair is one cogroup. Ties go to the smaller doc_id.
    """
    keys = list(keys)
    spread = 1 if keys else 12
    if not keys:
        queries, docs = queries.withColumn("_key", F.lit(0)), docs.withColumn("_key", F.lit(0))
        keys = ["_key"]
    nq = queries.groupBy(*keys).agg(block_count(F.count(F.lit(1)), query_block, large_query_block, spread).alias("_qb_n"))
    nd = docs.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / doc_block).cast("int").alias("_db_n"))
    blocks = nq.join(nd, keys, "inner")
    q = queries.join(blocks, keys, "inner").select(
        *keys, "query_id", "qvec", F.pmod(F.xxhash64("query_id"), F.col("_qb_n")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_db_n") - 1)).alias("_db"))
    d = docs.join(blocks, keys, "inner").select(
        *keys, "doc_id", "dvec", F.pmod(F.xxhash64("doc_id"), F.col("_db_n")).cast("int").alias("_db"),
        F.explode(F.sequence(F.lit(0), F.col("_qb_n") - 1)).alias("_qb"))
    group = [*keys, "_qb", "_db"]
    local = deal_groups(q, group).groupBy(*group).cogroup(deal_groups(d, group).groupBy(*group)).applyInArrow(
        _local_top_k(k), "query_id long, doc_id string, score double")
    unique = local.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    return top_k_per_group(unique, ["query_id"], [F.col("score").desc(), F.col("doc_id").asc()], k)


def hyperplanes(dim: int, tables: int, bits: int, seed: int) -> np.ndarray:
    """Seeded random hyperplanes, shape (tables, bits, dim)."""
    return np.random.default_rng(seed).standard_normal((tables, bits, dim))


def simhash_buckets(vec: Column, planes: np.ndarray) -> Column:
    """Array of one bucket id per table: the sign pattern of the vector against the
    table's planes, computed as one matrix product per Arrow batch."""
    tables, bits, _ = planes.shape
    flat = planes.reshape(tables * bits, -1)
    weights = (1 << np.arange(bits)).astype(np.int64)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def codes(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype=object)
        m = np.vstack(v.to_numpy()).astype(np.float64)
        signs = (m @ flat.T >= 0).reshape(len(m), tables, bits)
        return pd.Series(list((signs * weights).sum(axis=2).astype(np.int32)))

    return F.transform(codes(vec), lambda c, t: F.struct(t.alias("lsh_table"), c.alias("lsh_bucket")))


def approximate_cosine_top_k(queries: DataFrame, docs: DataFrame, k: int, dim: int, tables: int = 24, bits: int = 4,
                             seed: int = 7) -> DataFrame:
    """Approximate cosine top k: candidates share a random-hyperplane bucket in at least one
    of ``tables`` tables (Charikar's SimHash); candidates are ranked by exact cosine.

    More tables raise recall, more bits shrink the candidate set.
    """
    planes = hyperplanes(dim, tables, bits, seed)
    qn = queries.select("query_id", normalize("qvec").alias("qvec"))
    dn = docs.select("doc_id", normalize("dvec").alias("dvec"))
    qb = qn.select("*", F.explode(simhash_buckets(F.col("qvec"), planes)).alias("b")).select("query_id", "qvec", "b.*")
    db = dn.select("*", F.explode(simhash_buckets(F.col("dvec"), planes)).alias("b")).select("doc_id", "dvec", "b.*")
    return blocked_top_k(qb, db, k, keys=["lsh_table", "lsh_bucket"])


def hit_rate(truth: DataFrame, results: DataFrame, query_col: str, truth_col: str, result_col: str) -> DataFrame:
    """Share of truth rows whose expected id is among their results (missing queries miss)."""
    hits = results.select(F.col(query_col).alias("_q"), F.col(result_col).alias("_r")).distinct()
    j = truth.join(hits, (F.col(query_col) == F.col("_q")) & (F.col(truth_col) == F.col("_r")), "left")
    per = j.groupBy(query_col).agg(F.max(F.col("_r").isNotNull().cast("int")).alias("hit"))
    return per.agg(F.count(F.lit(1)).alias("questions"), F.sum("hit").cast("long").alias("hits")).withColumn(
        "hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("questions")))


# --- answers ------------------------------------------------------------------------

def strip(c: Column) -> Column:
    """Remove leading and trailing white space (including newlines)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def lcs_length_udf():
    """Pandas UDF: longest common subsequence length of two token arrays (bit-parallel)."""
    @F.pandas_udf(T.IntegerType())
    def lcs(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            if x is None or y is None or len(x) == 0 or len(y) == 0:
                out.append(0)
                continue
            masks: dict[str, int] = {}
            for i, tok in enumerate(y):
                masks[tok] = masks.get(tok, 0) | (1 << i)
            full = (1 << len(y)) - 1
            v = full
            for tok in x:
                u = v & masks.get(tok, 0)
                v = ((v + u) | (v - u)) & full
            out.append(len(y) - bin(v).count("1"))
        return pd.Series(out, dtype="int32")
    return lcs


def prf(shared: Column, cand: Column, ref: Column) -> tuple[Column, Column, Column]:
    p = F.when(cand > 0, shared / cand).otherwise(F.lit(0.0))
    r = F.when(ref > 0, shared / ref).otherwise(F.lit(0.0))
    f = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return p, r, f

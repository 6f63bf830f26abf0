"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in half and each half is quantised by its own small codebook, so k centroids a
side give k * k cells. A query walks the centroid pairs in order of their summed nearness with
a heap and stops once the cells it has met hold a given share of all vectors. Entries of those
cells are then ranked by their exact inner product.

Codebooks are fitted on a bounded sample; every vector is indexed. The index is dealt out in
blocks of a cell row. A crowded cell row is spread over as many blocks as its size asks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.llm.common import table
from sparkyard.session import job_dir

CENTROIDS = 64          # per half
SAMPLE_ROWS = 20_000    # rows that the codebooks are fitted on
PROBED_SHARE = 0.5      # share of all vectors in the cells that a query visits
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def nearest_centroid(half: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The closest centroid of each row."""
    return np.argmax(half @ centroids.T - 0.5 * (centroids ** 2).sum(1), 1)


def fit_codebook(half: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids of one half by Lloyd's method, from a seeded start."""
    start = np.random.default_rng(7).permutation(len(half))[:count]
    centroids = half[start].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(half, centroids)
        size = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, half)
        centroids[size > 0] = total[size > 0] / size[size > 0, None]
    return centroids


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float
                  ) -> np.ndarray:
    """Marks the centroid pairs of highest summed score that hold ``wanted`` vectors.

    The heap holds the next pair of each left centroid met so far.
    """
    by_left, by_right = np.argsort(-left).tolist(), np.argsort(-right).tolist()
    left, right, size = left.tolist(), right.tolist(), sizes.tolist()
    marked = np.zeros(sizes.shape, bool)
    heap = [(-left[by_left[0]] - right[by_right[0]], 0, 0)]
    held = 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        marked[by_left[i], by_right[j]] = True
        held += size[by_left[i]][by_right[j]]
        if j + 1 < len(by_right):
            heapq.heappush(heap, (-left[by_left[i]] - right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_left):
            heapq.heappush(heap, (-left[by_left[i + 1]] - right[by_right[0]], i + 1, 0))
    return marked


def nearest_vectors(vectors: DataFrame, is_query: str, k: int, id_col: str = "vec_id",
                    vector_col: str = "embedding", share: float = PROBED_SHARE) -> DataFrame:
    """The ``k`` rows of largest inner product for each row that meets the SQL test ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by
    id. A row is never its own neighbour. Vectors that are null, all zero, of another length
    than most, or that hold null or non-finite components take no part, nor do null ids. Of
    rows that repeat an id, the one with the greatest vector counts.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists("vector", lambda v: v != 0)
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & sound)
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(sample.map(len).mode()[0])
    fitted = np.stack(sample[sample.map(len) == width].to_list())
    half = width // 2
    books = fit_codebook(fitted[:, :half], CENTROIDS), fit_codebook(fitted[:, half:], CENTROIDS)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                data = np.stack(frame["vector"].to_list())
                yield frame.assign(row=nearest_centroid(data[:, :half], books[0]),
                                   col=nearest_centroid(data[:, half:], books[1]))

    path = job_dir(spark, "vector-cells")
    rows.where(F.size("vector") == width).mapInPandas(
        place, "vec_id long, vector array<double>, row int, col int").write.parquet(path)
    index = spark.read.parquet(path)
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)  # at most CENTROIDS ** 2 rows
    for cell in index.groupBy("row", "col").count().collect():
        sizes[cell["row"], cell["col"]] = cell["count"]
    spread = np.maximum(1, -(-sizes.sum(1) // BLOCK_VECTORS))
    queries = index.where(F.expr(is_query.replace(id_col, "vec_id")))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = share * sizes.sum() + k
        for frame in frames:
            out = []
            for vec_id, vector in zip(frame["vec_id"], frame["vector"], strict=True):
                marked = visited_cells(books[0] @ vector[:half], books[1] @ vector[half:], sizes,
                                       wanted)
                out += [(vec_id, vector, int(row), part, marked[row].tobytes())
                        for row in np.flatnonzero(marked.any(1)) for part in range(spread[row])]
            yield pd.DataFrame(out, columns=["vec_id", "vector", "row", "part", "cells"])

    def number(count: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")

    probes = queries.select("vec_id", "vector").mapInPandas(
        probe, "vec_id long, vector array<double>, row int, part int, cells binary"
    ).withColumn("block", number(query_blocks, 1))
    parts = F.element_at(F.array(*map(F.lit, spread.tolist())), F.col("row") + 1)
    entries = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, asking = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        # einsum adds up each product in the same order, so equal vectors get equal scores.
        score = np.einsum("qd,vd->qv", np.stack(asked["vector"].to_list()),
                          np.stack(held["vector"].to_list()))
        visited = np.frombuffer(b"".join(asked["cells"]), bool).reshape(len(asked), -1)
        open_to = visited[:, held["col"].to_numpy()] & (ids != asking[:, None])
        best = np.argsort(np.where(open_to, -score, np.inf), axis=1, kind="stable")[:, :k]
        chosen = np.take_along_axis(open_to, best, 1)
        return pd.DataFrame({"query_id": np.repeat(asking, chosen.sum(1)),
                             "vec_id": ids[best][chosen],
                             "score": np.take_along_axis(score, best, 1)[chosen]})

    key = ["row", "part", "block"]
    found = probes.groupBy(key).cogroup(entries.groupBy(key)).applyInPandas(rank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)

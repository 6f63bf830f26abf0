"""Squared-error boosting of small regression trees, several learning rates at a time.

Features are cut into bins once. A level of a tree is then one pass over the rows, in which every
partition sums residuals per node, feature and bin with NumPy; only these sums, whose number does
not depend on the rows, reach the driver, which picks the splits. All rates share the passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.session import job_dir

BINS = 32
# Rounds after which residuals are saved; until then each pass applies the new trees again.
SAVED_ROUNDS = 5

# One (feature, bin) array pair per level: a row goes right if its bin is above its node's.
Tree = list[tuple[np.ndarray, np.ndarray]]


def place(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """The node that each row reaches below the levels of ``tree``."""
    rows = bins.shape[1]
    node, flat, row = np.zeros(rows, np.int64), bins.ravel(), np.arange(rows)
    for feature, cut in tree:
        node = 2 * node + (flat.take((feature * rows).take(node) + row) > cut.take(node))
    return node


def best_splits(count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin of each node's best split, and the mean of both its sides.

    ``count`` and ``total`` are indexed by node, feature and bin. A node that no split improves
    sends all rows left.
    """
    n, s = count.cumsum(axis=2), total.cumsum(axis=2)
    n_all, s_all = n[:, :1, -1:], s[:, :1, -1:]
    mean = lambda a, b: np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)
    gain = mean(s * s, n) + mean((s_all - s) ** 2, n_all - n) - mean(s_all * s_all, n_all)
    gain[(n == 0) | (n == n_all)] = 0
    nodes = np.arange(len(n))
    feature, cut = np.divmod(gain.reshape(len(n), -1).argmax(axis=1), n.shape[2])
    cut = np.where(gain[nodes, feature, cut] > 0, cut, n.shape[2] - 1)
    left_n, left_s = n[nodes, feature, cut], s[nodes, feature, cut]
    sides = mean(np.stack([left_s, s_all.ravel() - left_s], 1), np.stack([left_n, n_all.ravel() - left_n], 1))
    return feature, cut, sides.ravel()


def _binned(rows: DataFrame, label: str, rates: int) -> tuple[DataFrame, int]:
    """Blocks of rows with the same ``fit``: the bins of their features, and what is left of the label
    per rate, each as the bytes of one matrix. Reading a block again costs little more than a copy."""
    wide = rows.select("fit", F.col(label).cast("double").alias("label"), vector_to_array("features").alias("x"))
    size = len(wide.select("x").first()[0])
    shares = [i / BINS for i in range(1, BINS)]
    cuts = wide.where("fit").select(*[F.get("x", F.lit(i)).alias(f"x{i}") for i in range(size)]).approxQuantile(
        [f"x{i}" for i in range(size)], shares, 0.001)
    edges = [np.unique(c) for c in cuts]
    mean = wide.where("fit").agg(F.avg("label")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, size)
            bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)
            left = np.tile(batch.column("label").to_numpy() - mean, (rates, 1))
            fit = batch.column("fit").to_numpy(zero_copy_only=False)
            sides = [side for side in (True, False) if (fit == side).any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sides, pa.bool_()), pa.array([bins[:, fit == side].tobytes() for side in sides], pa.binary()),
                 pa.array([left[:, fit == side].tobytes() for side in sides], pa.binary())], names=["fit", "bins", "left"])

    n = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return wide.repartition(n).mapInArrow(run, "fit boolean, bins binary, left binary"), size


def boosting_curves(rows: DataFrame, label: str, etas: Sequence[float], rounds: int, depth: int = 6) -> list[list[float]]:
    """Validation RMSE after each round, per learning rate.

    ``rows`` has ``features``, the label and ``fit`` (true for training rows). The models start
    from the training mean; every tree fits what is left over and counts ``eta`` times.
    """
    spark, rates = rows.sparkSession, len(etas)

    def saved(df: DataFrame) -> DataFrame:
        path = job_dir(spark, "boosting-residuals")
        df.write.parquet(path)
        return spark.read.parquet(path)

    table, size = _binned(rows, label, rates)
    table = saved(table)

    def arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for bins, left in zip(batch.column("bins"), batch.column("left")):
            yield (np.frombuffer(bins.as_py(), np.uint8).reshape(size, -1),
                   np.frombuffer(left.as_py()).reshape(rates, -1).copy())

    def advance(bins: np.ndarray, left: np.ndarray, done: list) -> Iterator[np.ndarray]:
        for trees in done:
            for m, (tree, leaves) in enumerate(trees):
                left[m] -= etas[m] * leaves[place(bins, tree)]
            yield left

    def summed(df: DataFrame, cells: int, add: Callable) -> np.ndarray:
        """Sums of ``add(bins, left)``, two rows of ``cells`` numbers, over all blocks."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, cells))
            for batch in batches:
                for bins, left in arrays(batch):
                    total += add(bins, left)
            used = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], names=["cell", "n", "s"])

        parts = df.select("bins", "left").mapInArrow(run, "cell long, n double, s double").toArrow()
        cell = parts["cell"].to_numpy()
        return np.stack([np.bincount(cell, parts[c].to_numpy(), cells) for c in ("n", "s")])

    curves: list[list[float]] = [[] for _ in etas]
    while len(curves[0]) < rounds:
        done: list = []
        for _ in range(min(SAVED_ROUNDS, rounds - len(curves[0]))):
            trees: list[Tree] = [[] for _ in etas]
            for level in range(depth):
                shape = (rates, 2 ** level, size, BINS)

                def add(bins: np.ndarray, left: np.ndarray) -> np.ndarray:
                    for _ in advance(bins, left, done):
                        pass
                    total = np.zeros((2, *shape))
                    for m, tree in enumerate(trees):
                        node = place(bins, tree) * BINS
                        for f in range(size):
                            cell = node + bins[f]
                            total[0, m, :, f] = np.bincount(cell, minlength=2 ** level * BINS).reshape(-1, BINS)
                            total[1, m, :, f] = np.bincount(cell, left[m], 2 ** level * BINS).reshape(-1, BINS)
                    return total.reshape(2, -1)

                count, total = summed(table.where("fit"), int(np.prod(shape)), add).reshape(2, *shape)
                splits = [best_splits(count[m], total[m]) for m in range(rates)]
                for tree, (feature, cut, _) in zip(trees, splits):
                    tree.append((feature, cut))
            done.append([(tree, sides) for tree, (_, _, sides) in zip(trees, splits)])

        def squares(bins: np.ndarray, left: np.ndarray) -> np.ndarray:
            after = np.array([(now * now).sum(axis=1) for now in advance(bins, left, done)]).T.ravel()
            return np.stack([np.full(len(after), float(bins.shape[1])), after])

        n, s = summed(table.where("NOT fit"), rates * len(done), squares)
        for curve, errors in zip(curves, np.sqrt(s / n).reshape(rates, -1)):
            curve += errors.tolist()

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                now = []
                for bins, left in arrays(batch):
                    for _ in advance(bins, left, done):
                        pass
                    now.append(left.tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("fit"), batch.column("bins"), pa.array(now, pa.binary())],
                                                 names=["fit", "bins", "left"])

        if len(curves[0]) < rounds:
            table = saved(table.mapInArrow(apply, table.schema))
    return curves

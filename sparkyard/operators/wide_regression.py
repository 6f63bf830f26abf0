"""Least squares for fields with any number of distinct values.

The direct solver adds up a matrix with a row and a column per value. This one solves the same
equations by conjugate gradients: each step is one pass over the rows and moves two vectors,
one number per value each, so that a machine needs 8 bytes per value and not per pair of values.
The list of values is a table and never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.operators.ordered import global_positions
from sparkyard.session import job_dir


def conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], target: np.ndarray, scale: np.ndarray,
                        tolerance: float, steps: int) -> np.ndarray:
    """Solve ``A w = target`` for a symmetric ``A`` that is known by its products with vectors.

    ``scale`` holds what each residual is multiplied by (ones, or the inverse diagonal). With
    ones, the result is the smallest of all solutions. Raises ``ValueError`` if ``steps`` don't do.
    """
    w = np.zeros(len(target))
    left = target.astype(float)
    scaled = scale * left
    direction, size = scaled, left @ scaled
    goal = tolerance * np.linalg.norm(target)
    for _ in range(steps):
        if np.linalg.norm(left) <= goal:
            return w
        moved = product(direction)
        length = size / (direction @ moved)
        w = w + length * direction
        left = left - length * moved
        scaled = scale * left
        previous, size = size, left @ scaled
        direction = scaled + size / previous * direction
    if np.linalg.norm(left) <= goal:
        return w
    raise ValueError(f"no solution within {steps} steps")


def _column_sums(rows: DataFrame, size: int, weights: np.ndarray | None, squares: bool = False) -> np.ndarray:
    """Sum over the rows x of ``x * f``: f is ``x @ weights``, or the label without weights.

    With ``squares``, the sum of ``x * x`` instead. Each task adds up its rows before the shuffle.
    """
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, total = shared.value, np.zeros(size)
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.column(0).flatten().to_numpy()
            x = batch.column(1).flatten().to_numpy()
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            if squares:
                factor = x
            elif w is None:
                factor = np.repeat(batch.column(2).to_numpy(), lengths)
            else:  # every row has an intercept, so none is empty
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                factor = np.repeat(np.add.reduceat(w[at] * x, starts), lengths)
            total += np.bincount(at, x * factor, size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["at", "part"])

    sums = rows.mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).toArrow()
    shared.unpersist()
    out = np.zeros(size)
    out[sums["at"].to_numpy()] = sums["total"].to_numpy()
    return out


def _number(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def fit_wide(train: DataFrame, label: str, numeric: Sequence[str] = (), categorical: Sequence[str] = (),
             ridge: float = 0.0, tolerance: float = 1e-9, steps: int = 1000) -> DataFrame:
    """Fit ``label`` and return the weights as a stored table ``field, value, weight``.

    The intercept has the field NULL, a numeric column its name and the value NULL. NULL numbers
    count as 0, NULL categories have no weight, and rows without a label are left out. The
    penalty ``ridge`` covers all weights, the intercept too. Without one, the smallest of all
    best weights is found, which may take many steps when some values are rare.
    """
    spark, base = train.sparkSession, job_dir(train.sparkSession, "wide-regression")
    train = train.filter(F.col(label).isNotNull())
    first = 1 + len(numeric)
    values = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in categorical])).alias("u")
    ).select("u.*").filter(F.col("value").isNotNull()).distinct() if categorical else spark.createDataFrame(
        [], "field string, value string")
    global_positions(values, ["field", "value"], "at").select(
        "field", "value", (F.col("at") + first).alias("at")).write.parquet(f"{base}/values")
    values = spark.read.parquet(f"{base}/values")
    size = first + values.count()

    rows = train.select(F.col(label).cast("double").alias("label"), *[_number(c).alias(f"n{i}") for i, c in enumerate(numeric)],
                        *[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(categorical)])
    for i, c in enumerate(categorical):
        known = values.filter(F.col("field") == c).select(F.col("value").alias(f"c{i}"), F.col("at").alias(f"at{i}"))
        rows = rows.join(known, f"c{i}", "left")
    entries = [F.struct(F.lit(0).cast("long").alias("at"), F.lit(1.0).alias("x"))]
    entries += [F.struct(F.lit(i + 1).cast("long").alias("at"), F.col(f"n{i}").alias("x")) for i in range(len(numeric))]
    entries += [F.struct(F.col(f"at{i}").alias("at"), F.lit(1.0).alias("x")) for i in range(len(categorical))]
    present = F.filter(F.array(*entries), lambda e: e["at"].isNotNull())
    rows.select(present.alias("e"), "label").select("e.at", "e.x", "label").write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")

    scale = 1 / (_column_sums(rows, size, None, squares=True) + ridge) if ridge else np.ones(size)
    weights = conjugate_gradients(lambda w: _column_sums(rows, size, w) + ridge * w, _column_sums(rows, size, None),
                                  scale, tolerance, steps)
    solved = spark.createDataFrame(pa.table({"at": np.arange(size), "weight": weights}))
    names = spark.createDataFrame([(i, c, None) for i, c in enumerate([None, *numeric])], "at long, field string, value string")
    names.unionByName(values).join(solved, "at").select("field", "value", "weight").write.parquet(f"{base}/weights")
    return spark.read.parquet(f"{base}/weights")


def predict_wide(df: DataFrame, weights: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = (),
                 output: str = "prediction") -> DataFrame:
    """Add the prediction of ``fit_wide``'s weights; values without a weight add nothing."""
    plain = {r["field"]: r["weight"] for r in weights.filter(F.col("value").isNull()).collect()}
    total = F.lit(plain[None])
    for c in numeric:
        total = total + F.lit(plain[c]) * _number(c)
    out = df
    for i, c in enumerate(categorical):
        known = weights.filter((F.col("field") == c) & F.col("value").isNotNull()).select(
            F.col("value").alias(f"_value{i}"), F.col("weight").alias(f"_weight{i}"))
        out = out.join(known, F.col(c).cast("string") == F.col(f"_value{i}"), "left")
        total = total + F.coalesce(f"_weight{i}", F.lit(0.0))
    return out.select(*df.columns, total.alias(output))

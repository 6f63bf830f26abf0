"""The iterative fit agrees with the direct one, and takes more values than that accepts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkyard.operators.models import fit_least_squares
from sparkyard.operators.wide_regression import fit_wide, predict_wide


def _rows(spark):
    rng = np.random.default_rng(2)
    rows = [(float(rng.normal(20, 5)), float(rng.random()), str(rng.integers(6)), int(rng.integers(4))) for _ in range(300)]
    rows += [(9.0, None, "1", 2), (8.0, 0.5, None, 1), (7.0, 0.1, "rare", None)]
    return spark.createDataFrame(rows, "y double, x double, a string, b int")


@pytest.mark.parametrize("ridge", [0.0, 2.5])
def test_agrees_with_the_direct_fit(spark, ridge):
    rows = _rows(spark)
    direct = fit_least_squares(rows, "y", ["x"], ["a", "b"], [ridge])[0]
    want = dict(zip(direct.design.names, direct.weights))
    unlabelled = spark.createDataFrame([(None, 1.0, "other", 1)], rows.schema)
    table = fit_wide(rows.unionByName(unlabelled), "y", ["x"], ["a", "b"], ridge)
    got = {"intercept" if r.field is None else r.field if r.value is None else f"{r.field}={r.value}": r.weight
           for r in table.collect()}
    assert got == pytest.approx(want, abs=1e-5)
    new = spark.createDataFrame([(1, 0.5, "1", 2), (2, None, "unseen", None)], "id int, x double, a string, b int")
    scored = {r.id: r.prediction for r in predict_wide(new, table, ["x"], ["a", "b"]).collect()}
    assert scored == pytest.approx({1: want["intercept"] + 0.5 * want["x"] + want["a=1"] + want["b=2"],
                                    2: want["intercept"]}, abs=1e-5)


def test_more_values_than_the_direct_fit_accepts(spark):
    rows = spark.range(120_000).select((F.col("id") % 60_000).alias("v"), F.lit(3.0).alias("y"))
    table = fit_wide(rows, "y", categorical=["v"], ridge=1.0)
    assert table.count() == 60_001
    # By symmetry all values share one weight w: 3 w = 2 (3 - b) and (n + 1) b = n (3 - w).
    n = 120_000
    b = n / (n / 3 + 1)
    weights = {r.field: r.weight for r in table.groupBy("field").agg(F.avg("weight").alias("weight")).collect()}
    assert weights["v"] == pytest.approx(2 * (3 - weights[None]) / 3, abs=1e-6)
    assert weights[None] == pytest.approx(b, abs=1e-6)

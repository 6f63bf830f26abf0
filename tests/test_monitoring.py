"""Drift and missing values against a plain NumPy computation over the same rows."""

import datetime as dt

import numpy as np
import pytest

from sparkyard.operators import models as ML
from sparkyard.operators.drift import distribution_distances


def _area(a, b):
    grid = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    return float((np.abs(fa - fb)[:-1] * np.diff(grid)).sum())


def test_distances_over_several_partitions(spark):
    rng = np.random.default_rng(3)
    sides = {None: rng.normal(0, 1, 400).round(2), "x": rng.normal(1, 1, 300).round(2), "y": np.array([5.0])}
    rows = [("v", side, float(v)) for side, values in sides.items() for v in values]
    rows += [("v", "x", None), ("v", "x", float("nan")), ("only", "x", 1.0), ("w", None, 2.0), ("w", "x", 4.0)]
    df = spark.createDataFrame(rows, "column_name string, side string, value double")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.column_name, r.side): r.distance for r in distribution_distances(df, ["x", "y", "z"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got["v", "x"] == pytest.approx(_area(sides[None], sides["x"]))
    assert got["v", "y"] == pytest.approx(_area(sides[None], sides["y"]))
    assert got["w", "x"] == pytest.approx(2.0)
    assert got["v", "z"] is None and got["only", "x"] is None and got["w", "y"] is None


def test_smallest_weights_with_free_intercept():
    x = np.array([[1, 1, 0], [1, 1, 0], [1, 0, 1]], float)  # a constant and both values of one field
    y = np.array([10.0, 12.0, 21.0])
    assert ML.solve_free_intercept(x.T @ x, x.T @ y) == pytest.approx([16, -5, 5])

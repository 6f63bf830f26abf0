"""Model jobs on the sf0.01 tables: the laws their results must obey."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from sparkyard.operators import logistic as LR, models as ML
from sparkyard.plans import bank, stocks
from sparkyard.sources.tables import read_table


def test_subscription_logistic_reaches_the_optimum(spark, sf001):
    rows = bank.bank(spark, sf001)
    train = rows.filter(~bank.is_validation())
    design, w = bank.fit_subscription_model(train, 1.0)
    x = ML.nonzero_entries(train, design)
    best = LR.objective(x, bank.LABEL, w, 1.0)
    for eps in (1e-3, -1e-3):
        nudged = w.copy()
        nudged[0] += eps
        assert LR.objective(x, bank.LABEL, nudged, 1.0) >= best
    out = {r["feature"]: r["weight"] for r in bank.subscription_logistic(spark, sf001).collect()}
    assert "intercept" in out and 0 <= out["val_accuracy"] <= 1
    assert any(k.startswith("job=") for k in out)


def test_threshold_sweep_flags(spark, sf001):
    out = bank.threshold_sweep(spark, sf001).collect()
    assert len(out) == 101
    assert sum(r["crossing"] for r in out) == 1 and sum(r["best_f1"] for r in out) == 1


def test_cross_validation_laws(spark, sf001):
    out = {r["C"]: r for r in bank.logistic_cross_validation(spark, sf001).collect()}
    assert set(out) == {0.000001, 0.001, 1.0}
    for r in out.values():
        assert 0 <= r["mean_auc"] <= 1 and r["std_auc"] >= 0
    assert out[1.0]["mean_auc"] > 0.75


def test_tree_depth_auc(spark, sf001):
    out = {r["depth"]: r["auc"] for r in bank.subscription_tree_depths(spark, sf001).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6, 10, 15, 20}
    assert all(0 <= v <= 1 for v in out.values())
    assert all(out[d] > 0.6 for d in (2, 3, 4, 5, 6))


def test_root_split_is_the_best_gain(spark, sf001):
    out = bank.root_split_search(spark, sf001).collect()
    assert len(out) == 14 and sorted(r["rank"] for r in out) == list(range(1, 15))
    top = min(out, key=lambda r: r["rank"])
    assert top["gain"] == max(r["gain"] for r in out)


def test_one_tree_gives_the_predictions_of_every_depth(spark, workdir):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)).round(2)
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(600) < 0.2)).astype(int)
    rows = spark.createDataFrame([(Vectors.dense(a), int(b)) for a, b in zip(x, y)], ["features", "y"]).cache()
    deepest = ML.probability_tree("y", 8).fit(rows)
    leaves = {r["leaf"]: r["positive"] for r in ML.positive_by_depth(deepest, spark, f"{workdir}/tree").collect()}
    at = [r["leaf"] for r in deepest.setLeafCol("leaf").transform(rows).select("leaf").collect()]
    for depth in range(9):
        alone = [r["prediction"] >= 0.5 for r in ML.probability_tree("y", depth).fit(rows).transform(rows).select("prediction").collect()]
        assert [bool(leaves[leaf] >> depth & 1) for leaf in at] == alone


def test_depth_search_grows_one_tree(spark, sf001, monkeypatch):
    depths, tree = [], ML.probability_tree
    monkeypatch.setattr(ML, "probability_tree", lambda label, depth, **k: depths.append(depth) or tree(label, depth, **k))
    stocks.stock_tree_depth_search(spark, sf001, depths=range(1, 5))
    assert depths == [4]


def test_stock_models(spark, sf001):
    forest = sorted(stocks.stock_direction_forest(spark, sf001, trees=50).collect(), key=lambda r: r["threshold"])
    assert len(forest) == 31
    assert all(a["signals"] >= b["signals"] for a, b in zip(forest, forest[1:]))
    depths = stocks.stock_tree_depth_search(spark, sf001, depths=range(1, 6)).collect()
    assert sum(r["best"] for r in depths) == 1 and all(0 <= r["precision"] <= 1 for r in depths)
    unique = stocks.uniquely_correct_count(spark, sf001).collect()
    assert all(0 <= r["only_pred5_correct"] <= r["rows"] for r in unique)

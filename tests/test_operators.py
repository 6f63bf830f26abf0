"""Operator properties on small rows built here, checked against brute-force versions."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkyard.functions import scalars as S
from sparkyard.functions import vectors as V
from sparkyard.functions.text import ngrams, tokens
from sparkyard.operators import features as FE
from sparkyard.operators import loads, logistic as LR, models as ML, profile as P, quality as Q
from sparkyard.operators import retrieval as R
from sparkyard.operators import timeseries as TS
from sparkyard.operators.ordered import exact_quantiles, global_positions, running_totals
from sparkyard.operators.relational import dedupe, top_k


def linear_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_exact_quantiles_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", float(rng.randint(-5, 5))) for _ in range(7)] + [("one", 4.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.0, 0.5, 0.9, 0.97, 1.0], ["a", "b", "c", "d", "e"]).collect()}
    for g in ("hot", "cold", "one"):
        values = [v for k, v in rows if k == g and v is not None]
        for name, q in zip("abcde", [0.0, 0.5, 0.9, 0.97, 1.0]):
            assert got[g][name] == pytest.approx(linear_quantile(values, q))
        assert got[g]["n"] == len(values)


def test_running_totals_span_partitions(spark):
    df = spark.createDataFrame([(i % 2, i, 1) for i in range(200)], "g int, o int, v int")
    out = running_totals(df, ["g"], ["o"], ["v"], num_partitions=7).collect()
    for r in out:
        assert r["cum_v"] == r["o"] // 2 + 1


def test_global_positions_are_a_permutation(spark):
    df = spark.createDataFrame([(i, random.random()) for i in range(500)], "id int, k double")
    pos = [r["position"] for r in global_positions(df, ["k", "id"]).collect()]
    assert sorted(pos) == list(range(500))


def test_exact_split_sizes_and_determinism(spark):
    df = spark.createDataFrame([(i,) for i in range(1003)], "id long")
    a = FE.exact_split(df, "id", 42, [("validation", 0.2), ("test", 0.2)], "train")
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"validation": 200, "test": 200, "train": 603}
    again = FE.exact_split(df.repartition(3), "id", 42, [("validation", 0.2), ("test", 0.2)], "train")
    assert sorted(a.collect()) == sorted(again.collect())
    other = FE.exact_split(df, "id", 7, [("validation", 0.2), ("test", 0.2)], "train")
    assert sorted(a.collect()) != sorted(other.collect())


def test_folds_differ_by_at_most_one(spark):
    df = spark.createDataFrame([(i,) for i in range(103)], "id long")
    sizes = [r["count"] for r in FE.assign_folds(df, "id", 5, 1).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_least_squares_is_minimum_norm(spark):
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(300):
        a, b = rng.integers(0, 6), rng.integers(0, 4)
        rows.append((str(a), str(b), float(a * 1.5 - b + rng.normal())))
    df = spark.createDataFrame(rows, "pu string, do string, y double")
    model = ML.fit_least_squares(df, "y", categorical=["pu", "do"])[0]
    names = model.design.names
    X = np.zeros((len(rows), len(names)))
    for i, (a, b, _) in enumerate(rows):
        X[i, 0] = 1
        X[i, names.index(f"pu={a}")] = 1
        X[i, names.index(f"do={b}")] = 1
    y = np.array([r[2] for r in rows])
    np.testing.assert_allclose(model.weights, np.linalg.pinv(X) @ y, atol=1e-8)
    unseen = spark.createDataFrame([("99", "1", 0.0)], "pu string, do string, y double")
    pred = model.predict(unseen).first()["prediction"]
    assert pred == pytest.approx(model.weights[0] + model.weights[names.index("do=1")])


def test_ridge_penalises_the_intercept(spark):
    rows = [(float(x), 2.0 + 3.0 * x) for x in range(10)]
    df = spark.createDataFrame(rows, "x double, y double")
    m = ML.fit_least_squares(df, "y", numeric=["x"], ridges=[5.0])[0]
    X = np.array([[1.0, x] for x, _ in rows])
    y = np.array([r[1] for r in rows])
    np.testing.assert_allclose(m.weights, np.linalg.inv(X.T @ X + 5.0 * np.eye(2)) @ X.T @ y, atol=1e-9)


def _numpy_logistic(X, y, C):
    w = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X @ w)))
        g = w + C * X.T @ (p - y)
        H = np.eye(len(w)) + C * X.T @ (X * (p * (1 - p))[:, None])
        w = w - np.linalg.solve(H, g)
    return w


def test_grouped_newton_logistic_matches_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(float(rng.normal()), str(rng.integers(0, 3)), int(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "x double, c string, y int")
    design = ML.LinearDesign(["x"], ML.fit_vocabulary(df, ["c"]))
    x = ML.nonzero_entries(df, design)
    groups = [-2, 0, 1, 1, 1]
    specs = [LR.LogisticSpec(0, 1.0), LR.LogisticSpec(1, 0.01), LR.LogisticSpec(2, 1.0, excluded_group=0)]
    w = LR.fit_logistic_models(x, len(design.names), "y", specs, groups)
    X = np.array([[1.0, r[0]] + [1.0 if r[1] == v else 0.0 for v in design.categorical["c"]] for r in rows])
    y = np.array([r[2] for r in rows], dtype=float)
    np.testing.assert_allclose(w[0], _numpy_logistic(X, y, 1.0), atol=1e-8)
    np.testing.assert_allclose(w[1], _numpy_logistic(X, y, 0.01), atol=1e-8)
    reduced = _numpy_logistic(np.delete(X, 1, axis=1), y, 1.0)
    np.testing.assert_allclose(np.delete(w[2], 1), reduced, atol=1e-8)
    assert w[2][1] == 0


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    q = rng.normal(size=(37, 8))
    d = rng.normal(size=(90, 8))
    d[5] = d[6]  # a tie, broken by doc id
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(q)], "query_id long, qvec array<double>")
    ddf = spark.createDataFrame([(f"d{i:03d}", [float(x) for x in v]) for i, v in enumerate(d)], "doc_id string, dvec array<double>")
    got = R.blocked_top_k(qdf, ddf, 5, query_block=8, doc_block=20).collect()
    scores = q @ d.T
    for r in got:
        order = sorted(range(90), key=lambda j: (-scores[r["query_id"], j], f"d{j:03d}"))[:5]
        assert r["doc_id"] == f"d{order[r['rank'] - 1]:03d}"
        assert r["score"] == pytest.approx(scores[r["query_id"], order[r["rank"] - 1]])
    assert len(got) == 37 * 5


def test_approximate_search_recall(spark):
    rng = np.random.default_rng(4)
    d = rng.normal(size=(300, 16))
    q = d[:60] + 0.3 * rng.normal(size=(60, 16))
    qdf = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(q)], "query_id long, qvec array<double>")
    ddf = spark.createDataFrame([(f"d{i:03d}", [float(x) for x in v]) for i, v in enumerate(d)], "doc_id string, dvec array<double>")
    got = R.approximate_cosine_top_k(qdf, ddf, 5, 16).collect()
    dn = d / np.linalg.norm(d, axis=1, keepdims=True)
    qn = q / np.linalg.norm(q, axis=1, keepdims=True)
    s = qn @ dn.T
    truth = {i: {f"d{j:03d}" for j in np.argsort(-s[i])[:5]} for i in range(60)}
    found = {}
    for r in got:
        found.setdefault(r["query_id"], set()).add(r["doc_id"])
        j = int(r["doc_id"][1:])
        assert r["score"] == pytest.approx(s[r["query_id"], j], abs=1e-6)
    recall = np.mean([len(found.get(i, set()) & truth[i]) / 5 for i in range(60)])
    assert recall >= 0.9


def test_lcs_and_rouge_against_dynamic_programming(spark):
    def lcs(a, b):
        t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                t[i + 1][j + 1] = t[i][j] + 1 if x == y else max(t[i][j + 1], t[i + 1][j])
        return t[-1][-1]
    rng = random.Random(9)
    pairs = [([rng.choice("abcde") for _ in range(rng.randint(0, 12))], [rng.choice("abcde") for _ in range(rng.randint(0, 12))])
             for _ in range(200)]
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    got = [r[0] for r in df.select(R.lcs_length_udf()("a", "b")).collect()]
    assert got == [lcs(a, b) for a, b in pairs]


def test_tokens_and_ngrams(spark):
    # made-up text with mixed case, accents, digits and punctuation
    df = spark.createDataFrame([("Hello, Wörld! 42 times\r\nover",), ("",), (None,)], "t string")
    rows = df.select(tokens("t").alias("k"), ngrams(tokens("t"), 2).alias("b")).collect()
    assert rows[0]["k"] == ["hello", "wörld", "42", "times", "over"]
    assert rows[0]["b"] == ["hello wörld", "wörld 42", "42 times", "times over"]
    assert rows[1]["k"] == [] and rows[1]["b"] == []
    assert rows[2]["k"] is None


def test_scalar_parsers(spark):
    df = spark.createDataFrame([("$4.00 - $6.00", "12.50%", "Jun 5, 2023"), ("$10.00", "-", "06/05/2023"),
                                ("-", "junk", "not a date"), (None, None, None)], "r string, p string, d string")
    rows = df.select(S.range_midpoint("r").alias("m"), S.parse_number("p", percent=True).alias("p"),
                     S.parse_date("d").alias("d")).collect()
    assert [r["m"] for r in rows] == [5.0, 10.0, None, None]
    assert rows[0]["p"] == pytest.approx(0.125) and rows[1]["p"] is None and rows[2]["p"] is None
    assert rows[0]["d"] == dt.date(2023, 6, 5) and rows[1]["d"] == dt.date(2023, 6, 5) and rows[2]["d"] is None


def test_epoch_nanos_and_minute_boundaries(spark):
    ns = 1_704_067_259_999_999_999
    df = spark.createDataFrame([(ns,)], "n long").select(S.from_epoch_nanos("n").alias("t"))
    assert df.first()["t"] == dt.datetime(2024, 1, 1, 0, 0, 59, 999999)
    t = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 59), dt.datetime(2024, 1, 1, 0, 1, 1))],
                              "a timestamp_ntz, b timestamp_ntz")
    assert t.select(S.minute_boundaries("a", "b")).first()[0] == 1
    assert t.select(S.minute_boundaries("b", "a")).first()[0] == -1


def test_dedupe_keeps_null_keys_as_a_group(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), (1, 2), (1, 2)], "k int, o int")
    out = sorted(dedupe(df, ["k"], [F.col("o")]).collect(), key=lambda r: (r["k"] is None, r["k"]))
    assert [(r["k"], r["o"]) for r in out] == [(1, 2), (None, 1)]


def test_top_k_ties_and_short_inputs(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1)], "z string, v int")
    out = top_k(df, [F.col("v").desc(), F.col("z")], 5).collect()
    assert [(r["rank"], r["z"]) for r in out] == [(1, "a"), (2, "b"), (3, "c")]


def test_loads_are_idempotent(spark, workdir):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k int, v string")
    once = loads.insert_missing(target, batch, ["k"])
    twice = loads.insert_missing(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "b"), (3, "c"), (3, "c")]
    up = loads.upsert(target, batch.dropDuplicates(), ["k"])
    assert sorted(map(tuple, loads.upsert(up, batch.dropDuplicates(), ["k"]).collect())) == sorted(map(tuple, up.collect()))
    ts = spark.createDataFrame([(dt.datetime(2024, 1, d), d) for d in range(1, 6)], "t timestamp_ntz, v int")
    new = spark.createDataFrame([(dt.datetime(2024, 1, 2), 20), (dt.datetime(2024, 1, 9), 90)], "t timestamp_ntz, v int")
    rep = loads.replace_interval(ts, new, "t", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 4))
    assert sorted(r["v"] for r in rep.collect()) == [1, 4, 5, 20]
    d1 = loads.delete_insert(target, batch, ["k"])
    assert sorted(map(tuple, loads.delete_insert(d1, batch, ["k"]).collect())) == sorted(map(tuple, d1.collect()))
    table = f"{workdir}/t"
    loads.commit(target, table)
    loads.commit(batch, table)
    assert loads.table_versions(spark, table) == [1, 2]
    assert loads.read_latest(spark, table).count() == 3


def test_cursor_merge_keeps_latest_versions(spark):
    rows = [("a", dt.datetime(2024, 1, 1), 1), ("a", dt.datetime(2024, 1, 3), 2), ("b", dt.datetime(2023, 1, 1), 3)]
    batch = spark.createDataFrame(rows, "id string, t timestamp_ntz, r int")
    merged, kept, cursor = loads.cursor_merge(None, batch, ["id"], "t", dt.datetime(2023, 6, 1),
                                              [F.col("t").desc(), F.col("r").desc()])
    assert [(r["id"], r["r"]) for r in merged.collect()] == [("a", 2)]
    assert cursor.first()[0] == dt.datetime(2024, 1, 3)
    merged2, _, cursor2 = loads.cursor_merge(merged, batch, ["id"], "t", cursor.first()[0],
                                             [F.col("t").desc(), F.col("r").desc()])
    assert sorted(merged2.collect()) == sorted(merged.collect()) and cursor2.first()[0] == dt.datetime(2024, 1, 3)


def test_quality_checks_find_planted_failures(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    df = spark.createDataFrame([(1, "Green", 5), (1, "Blue", -1), (None, None, 0), (3, "Yellow", 2)],
                               "k int, s string, n int")
    res = {(r["check"], r["column"]): r["failures"] for r in Q.run_checks(df, [
        Q.not_null("k"), Q.unique("k"), Q.accepted_values("s", ["Green", "Yellow"]),
        Q.relationships("k", parent, "id"), Q.non_negative("n")]).collect()}
    assert res == {("not_null", "k"): 1, ("unique", "k"): 2, ("accepted_values", "s"): 1,
                   ("relationships", "k"): 1, ("non_negative", "n"): 1}


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0,), (10,), (5,), (None,)], "b long")
    bins = {r["bin"]: r["rows"] for r in P.histogram(df, "b", 20).collect()}
    assert len(bins) == 20 and bins[0] == 1 and bins[10] == 1 and bins[19] == 1
    const = spark.createDataFrame([(3,), (3,)], "b long")
    assert P.histogram(const, "b", 20).filter("bin = 0").first()["rows"] == 2


def test_correlation_of_a_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): r["corr"] for r in P.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert out[("a", "c")] is None and out[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6])[0, 1])


def test_vector_math(spark):
    df = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0]), ([0.0, 0.0], [1.0, 0.0])], "a array<float>, b array<float>")
    rows = df.select(V.dot("a", "b").alias("d"), V.cosine("a", "b").alias("c")).collect()
    assert rows[0]["d"] == 24.0 and rows[0]["c"] == pytest.approx(0.96) and rows[1]["c"] is None


def test_indicators_match_a_step_by_step_version(spark):
    rng = np.random.default_rng(8)
    prices = (100 + rng.normal(0, 1, 60).cumsum()).round(2).tolist()
    start = dt.date(2024, 1, 1)
    rows = [(name, start + dt.timedelta(i), c, c + 2.0, c - 1.0)
            for name, series in (("A", prices), ("FLAT", [0.1] * 40), ("NEW", [5.0, 6.0])) for i, c in enumerate(series)]
    bars = spark.createDataFrame(rows, "ticker string, day date, close double, high double, low double")
    got = {(r["ticker"], (r["day"] - start).days): r for r in TS.indicators(bars, "ticker", "day").collect()}
    assert len(got) == 102

    def exponential(values, n):
        mean = sum(values[:n]) / n
        for v in values[n:]:
            mean += 2 / (n + 1) * (v - mean)
        return mean

    gains = [max(b - a, 0) for a, b in zip(prices, prices[1:])]
    losses = [max(a - b, 0) for a, b in zip(prices, prices[1:])]
    up, down = sum(gains[:14]) / 14, sum(losses[:14]) / 14
    for g, l in zip(gains[14:], losses[14:]):
        up, down = (13 * up + g) / 14, (13 * down + l) / 14
    lines = [exponential(prices[:i], 12) - exponential(prices[:i], 26) for i in range(26, 61)]
    last = got["A", 59]
    assert last["sma10"] == pytest.approx(sum(prices[-10:]) / 10)
    assert last["growing_moving_average"] == int(sum(prices[-10:]) / 10 > sum(prices[-20:]) / 20)
    assert last["high_minus_low_relative"] == pytest.approx(3 / prices[-1])
    assert last["volatility"] == pytest.approx(np.std(prices[-30:], ddof=1) * 252 ** 0.5)
    assert last["rsi"] == pytest.approx(100 * up / (up + down))
    assert last["macd"] == pytest.approx(lines[-1])
    assert last["macdsignal"] == pytest.approx(exponential(lines, 9))
    assert last["macdhist"] == pytest.approx(lines[-1] - exponential(lines, 9))
    first = {name: next(i for i in range(60) if got["A", i][name] is not None) for name in last.asDict()}
    assert [first[c] for c in ("sma10", "sma20", "growing_moving_average", "volatility", "rsi", "macd", "macdsignal")] == [
        9, 19, 19, 29, 14, 25, 33]
    assert (got["FLAT", 39]["growing_moving_average"], got["FLAT", 39]["rsi"]) == (0, 0.0)
    assert got["NEW", 1]["sma10"] is None and got["NEW", 1]["high_minus_low_relative"] == 0.5

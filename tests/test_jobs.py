"""Job-level checks against plain-Python versions computed from the same tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkyard.plans import blocks, demand, faq, stocks, trips
from sparkyard.sources import api_pages
from sparkyard.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")


def _rouge(cand, ref):
    c, r = WORD.findall(cand.lower()), WORD.findall(ref.lower())

    def prf(shared, nc, nr):
        p = shared / nc if nc else 0.0
        q = shared / nr if nr else 0.0
        return p, q, (2 * p * q / (p + q) if p + q else 0.0)
    out = {}
    for n in (1, 2):
        cg = {" ".join(c[i:i + n]) for i in range(len(c) - n + 1)}
        rg = {" ".join(r[i:i + n]) for i in range(len(r) - n + 1)}
        out[n] = prf(len(cg & rg), len(cg), len(rg))
    t = [[0] * (len(r) + 1) for _ in range(len(c) + 1)]
    for i, a in enumerate(c):
        for j, b in enumerate(r):
            t[i + 1][j + 1] = t[i][j] + 1 if a == b else max(t[i][j + 1], t[i + 1][j])
    out["l"] = prf(t[-1][-1], len(c), len(r))
    return out


def test_rouge_matches_python(spark, sf001):
    got = {r["question_id"]: r for r in faq.rouge_scores(spark, sf001).collect()}
    rows = read_table(spark, sf001, "faq_answers").filter(F.col("answer_llm").isNotNull()).collect()
    assert len(got) == len(rows)
    for row in rows:
        want = _rouge(row["answer_llm"], row["answer_orig"])
        g = got[row["question_id"]]
        assert g["r1_p"] == pytest.approx(want[1][0]) and g["r1_r"] == pytest.approx(want[1][1])
        assert g["r1_f"] == pytest.approx(want[1][2]) and g["r2_f"] == pytest.approx(want[2][2])
        assert g["rl_f"] == pytest.approx(want["l"][2])


def test_approximate_search_recall_on_faq_vectors(spark, sf001):
    approx = faq.faq_approx_vector_search(spark, sf001).collect()
    q = {r["question_id"]: np.array(r["question_vector"], dtype=float) for r in
         read_table(spark, sf001, "faq_answers").filter("question_vector IS NOT NULL").collect()}
    d = {r["doc_id"]: np.array(r["vector"], dtype=float) for r in
         read_table(spark, sf001, "faq_vectors").filter("vector IS NOT NULL").collect()}
    ids = sorted(d)
    D = np.array([d[i] / np.linalg.norm(d[i]) for i in ids])
    found = {}
    for r in approx:
        found.setdefault(r["question_id"], set()).add(r["doc_id"])
        v = q[r["question_id"]]
        assert r["score"] == pytest.approx(float(v @ d[r["doc_id"]] / np.linalg.norm(v) / np.linalg.norm(d[r["doc_id"]])), abs=1e-6)
    recalls = []
    for qid, v in q.items():
        s = D @ (v / np.linalg.norm(v))
        truth = {ids[j] for j in np.argsort(-s)[:5]}
        recalls.append(len(found.get(qid, set()) & truth) / 5)
    assert np.mean(recalls) >= 0.9


def test_routing_fails_after_writing(spark, workdir):
    # made-up landed responses: one page, one not-found, one server error
    pages = spark.createDataFrame([(1, 200), (2, 404), (3, 500), (4, 429)], "response_id long, status_code int")
    routed = {r["response_id"]: (r["action"], r["reason"]) for r in api_pages.route_responses(pages).collect()}
    assert routed == {1: ("keep", None), 2: ("ignore", "status 404"), 3: ("error", "status 500"), 4: ("error", "status 429")}


def test_invalid_bodies_are_detected(spark):
    # made-up bodies: a valid page, a cut-off page and an HTML error page
    df = spark.createDataFrame([('{"results": []}',), ('{"results": [',), ("<html>500</html>",)], "body string")
    assert [r[0] for r in df.select(api_pages.is_json_object(F.col("body"))).collect()] == [True, False, False]


def test_cursor_merge_rerun_is_a_no_op(spark, sf001):
    runs = blocks.cursor_runs(spark, sf001)
    final = runs[-1][1]
    cursor = runs[-1][3]
    from sparkyard.operators import loads
    merged, _, nxt = loads.cursor_merge(final, blocks.block_records(spark, sf001), ["block_id"], "last_edited_time",
                                        cursor, blocks.version_order())
    cols = ["block_id", "parent_id", "last_edited_time", "content"]
    assert sorted(merged.select(*cols).collect()) == sorted(final.select(*cols).collect())
    assert nxt.first()[0] == cursor


def test_interval_report_rerun_keeps_raw_rows_and_report(spark, sf001, workdir):
    first = sorted(trips.interval_trip_report(spark, sf001, base=workdir).collect(), key=str)
    raw = spark.read.parquet(f"{workdir}/ingestion_trips").count()
    files = set(spark.read.parquet(f"{workdir}/ingestion_trips").inputFiles())
    again = sorted(trips.interval_trip_report(spark, sf001, base=workdir).collect(), key=str)
    assert [r[:4] for r in again] == [r[:4] for r in first]
    both = spark.read.parquet(f"{workdir}/ingestion_trips")
    assert both.count() == 2 * raw and files < set(both.inputFiles())


def test_period_ingest_appends_whole_months(spark, sf001):
    got = {(r["taxi_type"], r["month"]): (r["count"], r["runs"]) for r in trips.trip_period_ingest(spark, sf001)
           .groupBy("taxi_type", F.month("pickup_datetime").alias("month"))
           .agg(F.count("*").alias("count"), F.count_distinct("extracted_at").alias("runs")).collect()}
    yellow, green = (read_table(spark, sf001, f"{s}_trips") for s in ("yellow", "green"))
    n = [trips.yellow_between(yellow, f"2024-0{m}-01 00:00:00", f"2024-0{m + 1}-01 00:00:00").count() for m in (1, 2, 3)]
    g = [trips.green_between(green, f"2024-0{m}-01 00:00:00", f"2024-0{m + 1}-01 00:00:00").count() for m in (1, 2)]
    assert got == {("yellow", 1): (n[0], 1), ("yellow", 2): (2 * n[1], 2), ("yellow", 3): (n[2], 1),
                   ("green", 1): (g[0], 1), ("green", 2): (g[1], 1)}


def test_snake_case():
    names = ["VendorID", "RatecodeID", "PULocationID", "Airport_fee", "store_and_fwd_flag"]
    assert [trips.snake_case(n) for n in names] == [
        "vendor_id", "ratecode_id", "pu_location_id", "airport_fee", "store_and_fwd_flag"]


def test_stock_model_table_is_finite_and_whole(spark, sf001, odd):
    for root in (sf001, odd):
        got = stocks.stock_model_table(spark, root).toPandas()
        assert len(got) == stocks.stock_growth_features(spark, root).count()
        assert np.isfinite(got.drop(columns=["ticker", "trade_date", "split"]).to_numpy(dtype=float)).all()
        assert (got[stocks.STRONG_LABEL] <= got[stocks.LABEL]).all() and got["ln_volume"].max() > 0


def test_token_usage_with_a_callers_tokenizer(spark, sf001):
    default = {r["course"]: r for r in faq.token_usage(spark, sf001).collect()}
    by_chars = {r["course"]: r for r in faq.token_usage(spark, sf001, tokenizer=list).collect()}
    for course, r in by_chars.items():
        assert r["prompt_tokens"] == r["prompt_chars"]
        assert r["completion_tokens"] == r["completion_chars"]
        assert default[course]["prompt_tokens"] <= r["prompt_tokens"]


def test_evaluation_report_adds_up(spark, sf001):
    report = faq.rag_evaluation_report(spark, sf001).collect()
    answers = read_table(spark, sf001, "faq_answers")
    assert sum(r["questions"] for r in report) == answers.count()
    assert sum(r["answered"] for r in report) == answers.filter("answer_llm IS NOT NULL").count()
    for rate, total in (("text_hit_rate", faq.text_search_hit_rate), ("vector_hit_rate", faq.vector_hit_rate)):
        hits = sum(r[rate] * r["questions"] for r in report)
        assert abs(hits - total(spark, sf001).first()["hits"]) < 1e-6
    cosines = answers.select(F.lower("course").alias("course"), "question_id").join(
        faq.answer_cosine_similarity(spark, sf001), "question_id").toPandas().groupby("course")["cosine"].quantile(0.75)
    rouge = answers.select(F.lower("course").alias("course"), "question_id").join(
        faq.rouge_scores(spark, sf001), "question_id").toPandas().groupby("course")["r2_f"].mean()
    for r in report:
        assert abs(r["cosine_p75"] - cosines[r["course"]]) < 1e-9
        assert abs(r["rouge_2_f"] - rouge[r["course"]]) < 1e-9


def test_demand_forecast_beats_plain_means(spark, sf001):
    """Per hour it beats the usual hourly total, per zone any one number for all zones."""
    march = demand.trip_demand_forecast(spark, sf001).toPandas()
    past = demand.hourly_pickups(spark, sf001, demand.LEARN_FROM, demand.FORECAST_FROM).agg(F.sum("trips")).first()[0]
    assert (march.predicted_trips >= 0).all() and march.actual_trips.sum() > 1000

    def error(truth, forecast):
        return float(np.sqrt(((truth - forecast) ** 2).mean()))
    hours = march.groupby("hour_start")[["actual_trips", "predicted_trips"]].sum()
    assert error(hours.actual_trips, hours.predicted_trips) < error(hours.actual_trips, past / (60 * 24))
    zones = march.groupby("location_id")[["actual_trips", "predicted_trips"]].sum()
    assert error(zones.actual_trips, zones.predicted_trips) < zones.actual_trips.std(ddof=0)

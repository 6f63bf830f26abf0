"""Error responses end the strict job in failure, never the routing table."""

import pytest

from sparkyard.plans import blocks

COLUMNS = "response_id long, status_code int, body string, fetched_at string, parent_id string, request_url string"


def _pages(monkeypatch, spark, statuses):
    rows = [(i, s, "{}", "2024-07-01T00:00:00Z", "p", "u") for i, s in enumerate(statuses)]
    monkeypatch.setattr(blocks, "read_table", lambda *_: spark.createDataFrame(rows, COLUMNS))


def test_errors_stand_in_the_table_and_in_the_status(spark, monkeypatch):
    _pages(monkeypatch, spark, [200, 404, 429, 500])
    actions = {r["response_id"]: r["action"] for r in blocks.api_response_routing(spark, "").collect()}
    assert actions == {0: "keep", 1: "ignore", 2: "error", 3: "error"}
    assert [tuple(r) for r in blocks.route_api_responses(spark, "")[1].collect()] == [("failed", 2)]
    with pytest.raises(blocks.ResponseRoutingError):
        blocks.require_api_responses(spark, "")


def test_a_run_without_errors_succeeds(spark, monkeypatch):
    _pages(monkeypatch, spark, [200, 404])
    assert blocks.route_api_responses(spark, "")[1].first()["status"] == "succeeded"
    assert blocks.require_api_responses(spark, "").count() == 2

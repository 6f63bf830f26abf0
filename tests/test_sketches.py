"""Figures from stored daily sketches against exact ones over the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkyard.operators.file_table import FileTable
from sparkyard.operators.sketches import daily_sketches, merge_sketches
from sparkyard.plans import trips


def test_days_merge_to_the_figures_of_all_rows(spark):
    rows = spark.range(60_000).select(
        F.lit("a").alias("g"), (F.col("id") % 7).alias("day"), (F.col("id") % 20_000).alias("user"),
        F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("v"))
    empty = spark.createDataFrame([("b", 1, None, None), ("b", 2, None, float("nan"))], rows.schema)
    days = daily_sketches(rows.unionByName(empty), ["g", "day"], {"users": F.col("user")}, {"v": F.col("v")})
    got = {r.g: r for r in merge_sketches(days, ["g"], ["users"], {"v": [0.1, 0.5, 0.99]}).collect()}
    assert got["a"].rows == 60_000
    assert got["a"].users == pytest.approx(20_000, rel=0.03)
    assert got["a"].v == pytest.approx([6_000, 30_000, 59_400], abs=600)  # a rank error of 1 %
    assert (got["b"].rows, got["b"].users, got["b"].v) == (2, 0, None)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trip_report_is_close_to_exact_figures(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = {r.period: r for r in trips.trip_sketch_report(spark, root).collect() if r.service_type == "Yellow"}
    yellow = trips.yellow_between(trips.read_table(spark, root, "yellow_trips"), "2024-01-01 00:00:00", "2024-04-01 00:00:00")
    exact = yellow.agg(F.count("*").alias("trips"), F.count_distinct("PULocationID").alias("zones"),
                       F.count_distinct("PULocationID", "DOLocationID").alias("pairs")).first()
    quarter = got["2024-Q1"]
    assert quarter.trips == exact.trips == sum(r.trips for p, r in got.items() if "Q" not in p)
    assert quarter.zones == pytest.approx(exact.zones, rel=0.03, abs=1)
    assert quarter.zone_pairs == pytest.approx(exact.pairs, rel=0.03, abs=1)
    fares = yellow.filter(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
    for name, q in (("p50", 0.50), ("p90", 0.90), ("p97", 0.97)):
        below, reached = fares.agg(F.avg((F.col("fare_amount") < quarter[name]).cast("double")),
                                   F.avg((F.col("fare_amount") <= quarter[name]).cast("double"))).first()
        assert below - 0.01 <= q <= reached + 0.01


def test_loading_a_month_again_replaces_its_days(spark, sf001, workdir):
    table = FileTable(spark, f"{workdir}/days", "day")
    for start, end in (("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01"), ("2024-02-01", "2024-03-01")):
        days = trips.load_trip_sketches(table, spark, sf001, start, end)
    assert days.count() == days.select("service_type", "day").distinct().count()
    assert days.agg(F.max("day")).first()[0] <= dt.date(2024, 2, 29)

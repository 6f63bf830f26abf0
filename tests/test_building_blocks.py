"""Small building blocks: SQL over views, file stamping, materialisation, column
selection, slices, shares, record mapping and the first-worsening step."""

import datetime as dt

from pyspark.sql import functions as F

from sparkyard.operators import loads, relational as RL, timeseries as TS
from sparkyard.sources import tables


def test_sql_and_select(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "id int, name string, x_val double")
    out = tables.sql(spark, {"t": df}, "SELECT id FROM t WHERE id > :lo", {"lo": 1}).collect()
    assert [r.id for r in out] == [2]
    assert RL.select_columns(df, prefix="x_").columns == ["x_val"]
    assert RL.select_columns(df, dtype="int").columns == ["id"]
    assert RL.select_columns(df, exclude=["name"]).columns == ["id", "x_val"]


def test_slices_and_shares(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, d), float(d)) for d in (1, 2, 3)] + [(None, None)],
                               "t timestamp_ntz, v double")
    assert RL.time_slice(df, "t", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)).count() == 1
    assert RL.trim_outliers(df, "v", 1, 2).count() == 2
    assert RL.share_where(df, F.col("v") > 1).first()["share"] == 0.5


def test_map_records_may_drop_rows(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    out = RL.map_records(df, lambda b: b[b["n"] % 2 == 1].assign(sq=lambda x: x["n"] ** 2), "n long, sq long")
    assert sorted((r.n, r.sq) for r in out.collect()) == [(1, 1), (3, 9)]


def test_first_worsening(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 4.0), ("a", 3, 4.5), ("a", 4, 3.0), ("b", 1, 2.0), ("b", 2, 1.0)],
                               "k string, step int, err double")
    out = {r.k: r.step for r in TS.first_worsening(df, "k", "step", "err").collect()}
    assert out == {"a": 2, "b": 2}

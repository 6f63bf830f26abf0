"""Dummies as positions, for fields with more values than a table can have columns."""

from pyspark.sql import functions as F

from sparkyard.operators import features as FE
from sparkyard.operators.ordered import range_partitions


def test_positions_mark_the_same_dummies_as_columns(spark, workdir):
    rows = spark.createDataFrame([(1, "x", 5), (2, "y", None), (3, None, None), (4, "x", 6), (4, "x", 6)], "id int, a string, b int")
    fields = {"A": "a", "B": "b"}
    catalog = FE.dummy_catalog(rows, fields)
    wide, names = FE.add_dummies(rows, catalog, fields)
    sparse, numbered = FE.add_dummy_positions(rows, catalog, fields, f"{workdir}/positions")
    dummy = {r.position: r.dummy for r in numbered.collect()}
    assert [dummy[i] for i in range(len(dummy))] == names
    want = sorted((r.id, [n for n in names if r[n]]) for r in wide.collect())
    assert sorted((r.id, [dummy[i] for i in r.dummies]) for r in sparse.collect()) == want


def test_more_values_than_columns(spark, workdir):
    rows = spark.range(30_000).select("id", (F.col("id") % 15_000).alias("v"))
    sparse, numbered = FE.add_dummy_positions(rows, FE.dummy_catalog(rows, ["v"]), ["v"], f"{workdir}/positions")
    assert numbered.count() == 15_000
    assert sparse.select(F.size("dummies").alias("n"), F.col("dummies")[0].alias("at")).agg(
        F.min("n"), F.max("n"), F.count_distinct("at")).first()[:] == (1, 1, 15_000)


def test_range_partitions_follow_the_input(spark):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_partitions(spark.range(1000).toDF("a")) == few
    assert range_partitions(spark.range(2**34).toDF("a")) == 256  # 128 GB of numbers
    assert range_partitions(spark.range(2**20).crossJoin(spark.range(2**20).toDF("b"))) == few

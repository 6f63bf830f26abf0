"""Increments that touch few files, against the same loads done on whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkyard.operators import loads
from sparkyard.operators.file_table import FileTable

FIELDS = "k long, day date, v string"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def files_of(table):
    return {r.file: r.rows for r in table.files().collect()}


@pytest.fixture()
def base(spark):
    rows = [(i, day(i // 10), f"old {i}") for i in range(300)] + [(None, day(3), "no key"), (7, None, "no day")]
    return spark.createDataFrame(rows, FIELDS)


@pytest.fixture()
def table(spark, workdir, base):
    made = FileTable(spark, f"{workdir}/t", "day", ["k"], rows_per_file=20)
    made.append(base)
    return made


def test_interval_leaves_other_files(spark, base, table):
    before = files_of(table)
    batch = spark.createDataFrame([(i, day(i), "new") for i in range(40)], FIELDS)
    start, end = (F.lit(day(n)) for n in (10, 13))
    got = table.replace_interval(batch, start, end)
    assert rows_of(got) == rows_of(loads.replace_interval(base, batch, "day", day(10), day(13)))
    assert len(before) > 10 and len(before.keys() - files_of(table).keys()) <= 3


def test_upsert_rewrites_only_files_with_its_keys(spark, base, table):
    before = files_of(table)
    batch = spark.createDataFrame([(41, day(4), "new", 1), (None, day(5), "new", 2), (999, day(90), "new", 3)],
                                  FIELDS + ", extra int")
    got = table.upsert(batch)
    assert rows_of(got) == rows_of(loads.upsert(base, batch, ["k"]))
    assert len(before.keys() - files_of(table).keys()) == 1
    assert rows_of(table.upsert(batch.where("k IS NOT NULL"))) == rows_of(got)


def test_insert_missing_rewrites_nothing(spark, base, table):
    before = files_of(table)
    batch = spark.createDataFrame([(i, day(0), "new") for i in (5, 299, 300, 300, None)], FIELDS)
    assert rows_of(table.insert_missing(batch)) == rows_of(loads.insert_missing(base, batch, ["k"]))
    assert before.items() <= files_of(table).items()


def test_delete_insert_by_an_expression(spark, workdir, base):
    table = FileTable(spark, f"{workdir}/t", "day", [F.month("day"), F.col("k") % 2], rows_per_file=20)
    table.append(base)
    batch = spark.createDataFrame([(1, day(2), "new"), (3, day(2), "new")], FIELDS)
    key = [F.month("day"), F.col("k") % 2]
    assert rows_of(table.delete_insert(batch)) == rows_of(loads.delete_insert(base, batch, key))


def test_first_loads_and_empty_batches(spark, workdir, base):
    for name in ("upsert", "insert_missing", "delete_insert", "append"):
        table = FileTable(spark, f"{workdir}/{name}", "day", ["k"])
        assert table.read() is None
        assert getattr(table, name)(base.limit(0)).count() == 0
        assert rows_of(getattr(table, name)(base)) == rows_of(base)
        assert rows_of(getattr(table, name)(base.limit(0))) == rows_of(base)

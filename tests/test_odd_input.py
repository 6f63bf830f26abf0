"""Small hand-computed cases for input that is flat, missing, wide or differently spelled."""

import math

from pyspark.sql import functions as F

from sparkyard.operators.profile import mutual_information
from sparkyard.operators.retrieval import strip
from sparkyard.operators.timeseries import cci, period_growth
from sparkyard.plans.faq import token_count
from sparkyard.plans.trips import normalize_columns
from sparkyard.sources.html import extract_first_table, rows_as_records


def test_flat_prices_have_no_cci(spark):
    rows = spark.createDataFrame([("a", i, 1.1, 1.1, 1.1) for i in range(20)],
                                 "k string, d int, high double, low double, close double")
    values = {r["cci"] for r in cci(rows, "k", "d").collect()}
    assert values == {None, 0.0}


def test_null_is_a_value_in_mutual_information(spark):
    rows = spark.createDataFrame([(None, "yes"), (None, "yes"), ("x", "no"), ("x", "no")], "c string, y string")
    assert math.isclose(mutual_information(rows, ["c"], "y").first()["mi"], math.log(2))


def test_unicode_white_space_and_letters(spark):
    row = spark.createDataFrame([("\u2003W\u00f6rld na\u00efve\u00a0",)], "t string").select(
        strip(F.col("t")).alias("t"), token_count(F.col("t")).alias("n")).first()
    assert tuple(row) == ("W\u00f6rld na\u00efve", 2)


def test_zero_price_gives_no_growth(spark):
    rows = spark.createDataFrame([("a", 1, 0.0), ("a", 2, 5.0)], "k string, d int, p double")
    assert period_growth(rows, "k", "d", "p").first()["growth"] is None


def test_columns_that_differ_by_case_are_merged(spark):
    rows = spark.createDataFrame([(None, 2.0), (1.0, 3.0)], "Airport_fee double, airport_fee double")
    assert [r[0] for r in normalize_columns(rows, {}).collect()] == [2.0, 1.0]


def test_first_table_with_spans_and_repeated_names(spark):
    """A made-up page: cells over several rows and columns, equal names, a wide row and a nested table."""
    page = """<p>x</p><TABLE><tr><th>id<th colspan=2> price </th><th rowspan="2">end</th></tr>
        <tr><td rowspan=2>1 &amp; 2</td><td>a</td><td>b  c</td></tr>
        <tr><td colspan="2">wide<table><tr><td>!</td></tr></table></td><td>z</td><td>more</td></tr></table>
        <table><tr><td>second</td></tr></table>"""
    pages = spark.createDataFrame([(1, page), (2, "no table"), (3, None)], "page int, html string")
    rows = rows_as_records(extract_first_table(pages, "html", ["page"]), ["page"]).orderBy("row_index").collect()
    assert [r["record"] for r in rows] == [
        {"id": "1 & 2", "price": "a", "price_2": "b  c", "end": "end"},
        {"id": "1 & 2", "price": "wide!", "price_2": "wide!", "end": "z", "column_5": "more"}]

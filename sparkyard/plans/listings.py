"""Offering-calendar listings: typed parsing of scraped rows, the Friday offering value,
and table extraction from landed calendar pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions import scalars as S
from sparkyard.sources.html import extract_first_table, rows_as_records
from sparkyard.sources.tables import read_table

DATE_FORMATS = ["MMM d, yyyy", "MM/dd/yyyy"]


def parse_listings(raw: DataFrame) -> DataFrame:
    """Typed offering rows: dates, weekday (Monday = 0), midpoint price, shares, prices, return."""
    filing = S.parse_date("filing_date", DATE_FORMATS)
    shares = F.regexp_replace(F.trim(F.col("shares_offered")), ",", "").try_cast("long")
    return raw.select(
        "symbol", "company_name", filing.alias("filing_date"), S.weekday(filing).alias("weekday"),
        S.range_midpoint("price_range").alias("mid_price"), shares.alias("shares_offered"),
        S.parse_date("ipo_date", DATE_FORMATS).alias("ipo_date"), S.parse_number("ipo_price").alias("ipo_price"),
        S.parse_number("current_price").alias("current_price"),
        S.parse_number("return_pct", percent=True).alias("return_ratio"))


def ipo_listing_parse(spark: SparkSession, root: str) -> DataFrame:
    """Scraped offering rows as typed columns (repeats kept)."""
    return parse_listings(read_table(spark, root, "ipo_filings"))


def offering_value(listings: DataFrame, year: int, weekday: int) -> DataFrame:
    rows = listings.filter((F.year("filing_date") == year) & (F.col("weekday") == weekday))
    valued = F.col("shares_offered").isNotNull() & F.col("mid_price").isNotNull()
    return rows.agg(F.count(F.lit(1)).alias("filings"), F.count_if(valued).alias("valued"),
                    F.sum(F.when(valued, F.col("shares_offered") * F.col("mid_price"))).alias("total_value")).withColumn(
        "total_millions", F.col("total_value") / 1e6)


def friday_offering_value(spark: SparkSession, root: str) -> DataFrame:
    """Total shares-times-midpoint value of 2023 offerings filed on a Friday."""
    return offering_value(ipo_listing_parse(spark, root), 2023, 4)


LISTING_TEXTS = ["symbol", "filing_date", "company_name", "exchange", "price_range", "shares_offered", "ipo_date",
                 "ipo_price", "current_price", "return_pct"]


def calendar_rows(pages: DataFrame, html_col: str = "html", day_col: str = "scrape_date") -> DataFrame:
    """Offering rows of the first table of every landed calendar page, as text; empty cells are NULL."""
    records = rows_as_records(extract_first_table(pages, html_col, [day_col]), [day_col])
    return records.select(day_col, *(F.nullif(F.col("record")[name], F.lit("")).alias(name) for name in LISTING_TEXTS))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

_PARSED = """
WITH p AS (
  SELECT symbol, company_name,
         coalesce(try_strptime(trim(filing_date), '%b %-d, %Y'), try_strptime(trim(filing_date), '%m/%d/%Y'))::DATE AS filing_date,
         price_range, shares_offered, ipo_date, ipo_price, current_price, return_pct
  FROM ipo_filings
), q AS (
  SELECT *, string_split_regex(trim(price_range), '\\s+-\\s+') AS parts FROM p
)
SELECT symbol, company_name, filing_date, CAST(isodow(filing_date) - 1 AS INT) AS weekday,
       CASE WHEN len(parts) BETWEEN 1 AND 2 AND list_bool_and(list_transform(parts, lambda x: TRY_CAST(regexp_replace(x, '[$,%\\s]', '', 'g') AS DOUBLE) IS NOT NULL))
            THEN list_avg(list_transform(parts, lambda x: TRY_CAST(regexp_replace(x, '[$,%\\s]', '', 'g') AS DOUBLE))) END AS mid_price,
       TRY_CAST(replace(trim(shares_offered), ',', '') AS BIGINT) AS shares_offered,
       coalesce(try_strptime(trim(ipo_date), '%b %-d, %Y'), try_strptime(trim(ipo_date), '%m/%d/%Y'))::DATE AS ipo_date,
       TRY_CAST(regexp_replace(trim(ipo_price), '[$,%\\s]', '', 'g') AS DOUBLE) AS ipo_price,
       TRY_CAST(regexp_replace(trim(current_price), '[$,%\\s]', '', 'g') AS DOUBLE) AS current_price,
       TRY_CAST(regexp_replace(trim(return_pct), '[$,%\\s]', '', 'g') AS DOUBLE) / 100 AS return_ratio
FROM q
"""

IPO_LISTING_PARSE_SQL = _PARSED

FRIDAY_OFFERING_VALUE_SQL = f"""
WITH l AS ({_PARSED}), f AS (SELECT * FROM l WHERE year(filing_date) = 2023 AND weekday = 4)
SELECT count(*) AS filings, count(*) FILTER (WHERE shares_offered IS NOT NULL AND mid_price IS NOT NULL) AS valued,
       sum(shares_offered * mid_price) AS total_value, sum(shares_offered * mid_price) / 1e6 AS total_millions FROM f
"""

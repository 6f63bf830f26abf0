"""Landed Parquet tables and their declared schemas.

Raw inputs are read with an explicit schema so that a file with a drifted type fails
at the scan instead of deep inside a job, and so that no schema inference pass runs
over a large folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


YELLOW_TRIPS = _schema(
    ("VendorID", _L), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L), ("trip_distance", _D), ("RatecodeID", _L),
    ("store_and_fwd_flag", _S), ("PULocationID", _L), ("DOLocationID", _L),
    ("payment_type", _L), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D), ("Airport_fee", _D),
)

GREEN_TRIPS = _schema(
    ("VendorID", _L), ("lpep_pickup_datetime", _L), ("lpep_dropoff_datetime", _L),
    ("store_and_fwd_flag", _S), ("RatecodeID", _L), ("PULocationID", _L),
    ("DOLocationID", _L), ("passenger_count", _L), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _L), ("trip_type", _L),
    ("congestion_surcharge", _D),
)

TAXI_ZONES = _schema(("LocationID", _L), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

PAYMENT_TYPES = _schema(("payment_type", _L), ("description", _S))

RIDE_MESSAGES = _schema(
    ("msg_offset", _L), ("msg_partition", _I), ("msg_key", _S), ("payload", _S),
    ("produced_at", T.TimestampNTZType()),
)

PRICE_BARS = _schema(
    ("ticker", _S), ("trade_date", T.DateType()), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("adj_close", _D), ("dividends", _D), ("volume", _D), ("ticker_type", _S),
)

IPO_FILINGS = _schema(
    ("symbol", _S), ("scraped_at", _TS), ("filing_date", _S), ("company_name", _S),
    ("exchange", _S), ("price_range", _S), ("shares_offered", _S), ("ipo_date", _S),
    ("ipo_price", _S), ("current_price", _S), ("return_pct", _S),
)

FAQ_ENTRY = T.StructType([
    T.StructField("doc_id", _S), T.StructField("section", _S),
    T.StructField("question", _S), T.StructField("text", _S),
])

FAQ_COURSES = _schema(
    ("record_id", _L), ("course", _S), ("fetched_at", _TS),
    ("documents", T.ArrayType(FAQ_ENTRY)),
)

FAQ_VECTORS = _schema(("doc_id", _S), ("vector", T.ArrayType(T.FloatType())))

FAQ_ANSWERS = _schema(
    ("question_id", _L), ("course", _S), ("document", _S), ("question", _S),
    ("answer_orig", _S), ("answer_llm", _S),
    ("question_vector", T.ArrayType(T.FloatType())),
    ("orig_vector", T.ArrayType(T.FloatType())),
    ("llm_vector", T.ArrayType(T.FloatType())),
)

BLOCK_PAGES = _schema(
    ("response_id", _L), ("parent_id", _S), ("request_url", _S), ("status_code", _I),
    ("fetched_at", _TS), ("body", _S),
)

BANK_MARKETING = _schema(
    ("contact_id", _L), ("age", _I), ("job", _S), ("marital", _S), ("education", _S),
    ("has_default", _S), ("balance", _L), ("housing", _S), ("loan", _S), ("contact", _S),
    ("day", _I), ("month", _S), ("duration", _I), ("campaign", _I), ("pdays", _I),
    ("previous", _I), ("poutcome", _S), ("y", _S),
)

SCHEMAS = {
    "yellow_trips": YELLOW_TRIPS, "green_trips": GREEN_TRIPS, "taxi_zones": TAXI_ZONES,
    "payment_types": PAYMENT_TYPES, "ride_messages": RIDE_MESSAGES, "price_bars": PRICE_BARS,
    "ipo_filings": IPO_FILINGS, "faq_courses": FAQ_COURSES, "faq_vectors": FAQ_VECTORS,
    "faq_answers": FAQ_ANSWERS, "block_pages": BLOCK_PAGES, "bank_marketing": BANK_MARKETING,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one landed table; known tables are read with their declared schema."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one file, a folder or several globs as one table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def sql(spark: SparkSession, views: dict[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run SQL over frames registered as temporary views (named parameters via ``args``)."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)

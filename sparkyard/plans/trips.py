"""Trip analytics over the raw yellow and green tables: counts, extremes, quantiles,
freshness, durations, partitioned writes and window-replacing loads.

Filters on time compare the raw column against literals (for green, epoch
nanoseconds), so they are pushed into the Parquet scan and prune row groups.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkyard.functions import scalars as S
from sparkyard.operators import quality
from sparkyard.operators.file_table import FileTable
from sparkyard.operators.ordered import exact_quantiles, range_partitions
from sparkyard.operators.relational import bounded_broadcast, dedupe, top_k
from sparkyard.operators.sketches import daily_sketches, merge_sketches
from sparkyard.session import job_dir
from sparkyard.sources.tables import read_table


def epoch_nanos(ts: str) -> int:
    """Epoch nanoseconds of a UTC wall-clock time such as '2024-02-01 00:00:00'."""
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000_000


def ntz(ts: str):
    return F.lit(ts).cast("timestamp_ntz")


def green_between(green: DataFrame, start: str, end: str) -> DataFrame:
    """Green rows with pickup in [start, end), filtered on the raw nanosecond column."""
    c = F.col("lpep_pickup_datetime")
    return green.filter((c >= F.lit(epoch_nanos(start))) & (c < F.lit(epoch_nanos(end))))


def yellow_between(yellow: DataFrame, start: str, end: str) -> DataFrame:
    c = F.col("tpep_pickup_datetime")
    return yellow.filter((c >= ntz(start)) & (c < ntz(end)))


def yellow_duration_minutes() -> F.Column:
    return S.elapsed("tpep_pickup_datetime", "tpep_dropoff_datetime", "minute")


# Distance bands in miles: (label, lower bound exclusive, upper bound inclusive).
DISTANCE_BANDS = [("up_to_1", None, 1), ("1_to_3", 1, 3), ("3_to_7", 3, 7), ("7_to_10", 7, 10), ("over_10", 10, None)]


def band_counts(df: DataFrame, column: str, bands=DISTANCE_BANDS) -> DataFrame:
    """Rows per band in one aggregation pass; every band is present, empty ones as 0."""
    d = F.col(column)
    aggs = []
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d > lo)
        if hi is not None:
            cond = cond & (d <= hi)
        aggs.append(F.count_if(cond).alias(label))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("band"), F.col(label).cast("long").alias("trips")) for label, _, _ in bands
    ])).alias("b")).select("b.*")


def short_trip_count(spark: SparkSession, root: str) -> DataFrame:
    """February 2024 green trips per distance band."""
    green = green_between(read_table(spark, root, "green_trips"), "2024-02-01 00:00:00", "2024-03-01 00:00:00")
    return band_counts(green, "trip_distance")


def longest_trip_day(spark: SparkSession, root: str) -> DataFrame:
    """Pickup day of the longest green trip under 100 miles (ties: earliest day)."""
    green = read_table(spark, root, "green_trips").filter(F.col("trip_distance") < 100)
    per_day = green.groupBy(F.to_date(S.from_epoch_nanos("lpep_pickup_datetime")).alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_distance"))
    return per_day.orderBy(F.col("max_distance").desc(), F.col("pickup_date").asc()).limit(1)


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Length in hours of the longest yellow trip."""
    yellow = read_table(spark, root, "yellow_trips")
    return yellow.agg(F.max(S.elapsed("tpep_pickup_datetime", "tpep_dropoff_datetime", "hour")).alias("longest_trip_hours"))


def top_pickup_zone_day(spark: SparkSession, root: str, day: str = "2024-02-18") -> DataFrame:
    """Green pickup zone with the largest summed total_amount on one day, with its name."""
    start = dt.date.fromisoformat(day)
    green = green_between(read_table(spark, root, "green_trips"), f"{start} 00:00:00",
                          f"{start + dt.timedelta(days=1)} 00:00:00").filter(F.col("PULocationID").isNotNull())
    per_zone = green.groupBy(F.col("PULocationID").alias("location_id")).agg(F.sum("total_amount").alias("total_amount"))
    best = per_zone.orderBy(F.col("total_amount").desc(), F.col("location_id").asc()).limit(1)
    zones = read_table(spark, root, "taxi_zones").select(F.col("LocationID"), F.col("Zone").alias("zone"))
    return best.join(bounded_broadcast(zones), best.location_id == zones.LocationID, "left").select(
        "location_id", "zone", "total_amount")


def largest_tip_dropoff_zone(spark: SparkSession, root: str, zone_id: int = 75) -> DataFrame:
    """For February 2024 green pickups in the zone named like ``zone_id``, the drop-off
    zone of the trip with the largest tip (ties: smallest drop-off id)."""
    zones = read_table(spark, root, "taxi_zones")
    name = zones.filter(F.col("LocationID") == zone_id).select(F.col("Zone").alias("_name"))
    ids = zones.join(F.broadcast(name), F.col("Zone") == F.col("_name"), "left_semi").select(F.col("LocationID").alias("_pu"))
    green = green_between(read_table(spark, root, "green_trips"), "2024-02-01 00:00:00", "2024-03-01 00:00:00")
    picked = green.join(bounded_broadcast(ids), F.col("PULocationID") == F.col("_pu"), "left_semi")
    best = picked.orderBy(F.col("tip_amount").desc(), F.col("DOLocationID").asc()).limit(1).select(
        F.col("DOLocationID").alias("dropoff_location_id"), "tip_amount")
    names = zones.select(F.col("LocationID").alias("_id"), F.col("Zone").alias("dropoff_zone"))
    return best.join(bounded_broadcast(names), F.col("dropoff_location_id") == F.col("_id"), "left").select(
        "dropoff_location_id", "dropoff_zone", "tip_amount")


def rarest_pickup_zones(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k least frequent pickup zone names of yellow trips (ids sharing a name merge)."""
    per_id = read_table(spark, root, "yellow_trips").groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    zones = read_table(spark, root, "taxi_zones").select("LocationID", F.col("Zone").alias("zone"))
    per_zone = per_id.join(bounded_broadcast(zones), per_id.PULocationID == zones.LocationID, "inner").groupBy(
        "zone").agg(F.sum("n").alias("trips"))
    return top_k(per_zone, [F.col("trips").asc(), F.col("zone").asc()], k).select("rank", "zone", "trips")


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips whose fare is exactly zero."""
    return read_table(spark, root, "yellow_trips").agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def _pickups_by_service(spark: SparkSession, root: str, with_dropoff: bool = False) -> DataFrame:
    cols = ["PULocationID"] + (["DOLocationID"] if with_dropoff else [])
    yellow = read_table(spark, root, "yellow_trips").select(F.lit("Yellow").alias("service_type"), *cols)
    green = read_table(spark, root, "green_trips").select(F.lit("Green").alias("service_type"), *cols)
    return yellow.unionByName(green)


def distinct_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL pickup zone ids per service."""
    return _pickups_by_service(spark, root).groupBy("service_type").agg(
        F.count_distinct("PULocationID").alias("zones"))


def approx_distinct_pickup_zones(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct pickup zones and (pickup, drop-off) pairs per service.

    Each estimate is a fixed-size sketch merged across partitions, so the cost does not
    grow with the number of distinct values.
    """
    pair = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                  F.struct("PULocationID", "DOLocationID"))
    return _pickups_by_service(spark, root, with_dropoff=True).groupBy("service_type").agg(
        F.approx_count_distinct("PULocationID", rsd).alias("zones"),
        F.approx_count_distinct(pair, rsd).alias("zone_pairs"))


def _paid_fares(spark: SparkSession, root: str) -> DataFrame:
    start, end = "2024-01-01 00:00:00", "2024-04-01 00:00:00"
    cols = ["fare_amount", "trip_distance", "payment_type"]
    yellow = yellow_between(read_table(spark, root, "yellow_trips"), start, end).select(
        F.lit("Yellow").alias("service_type"), F.col("tpep_pickup_datetime").alias("ts"), *cols)
    green = green_between(read_table(spark, root, "green_trips"), start, end).select(
        F.lit("Green").alias("service_type"), S.from_epoch_nanos("lpep_pickup_datetime").alias("ts"), *cols)
    trips = yellow.unionByName(green).filter(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & F.col("payment_type").isin(1, 2))
    return trips.withColumn("month", F.trunc(F.to_date("ts"), "month"))


def fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 90th, 95th and 97th fare percentiles per service and month of valid paid trips."""
    q = exact_quantiles(_paid_fares(spark, root), ["service_type", "month"], "fare_amount",
                        [0.90, 0.95, 0.97], ["p90", "p95", "p97"])
    return q.select("service_type", "month", "p90", "p95", "p97")


def approx_fare_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Fare percentiles from mergeable sketches (rank error about 1 / accuracy)."""
    qs = F.percentile_approx("fare_amount", [0.50, 0.90, 0.95, 0.97], accuracy)
    return _paid_fares(spark, root).groupBy("service_type", "month").agg(qs.alias("_q")).select(
        "service_type", "month", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p95", "p97"])])


FARE_FRACTIONS = [0.50, 0.90, 0.95, 0.97]


def load_trip_sketches(table: FileTable, spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Put the sketches of the days from ``start`` to before ``end`` in place of those stored."""
    cols = ["PULocationID", "DOLocationID", "fare_amount"]
    bounds = f"{start} 00:00:00", f"{end} 00:00:00"
    yellow = yellow_between(read_table(spark, root, "yellow_trips"), *bounds).select(
        F.lit("Yellow").alias("service_type"), F.to_date("tpep_pickup_datetime").alias("day"), *cols)
    green = green_between(read_table(spark, root, "green_trips"), *bounds).select(
        F.lit("Green").alias("service_type"), F.to_date(S.from_epoch_nanos("lpep_pickup_datetime")).alias("day"), *cols)
    pair = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                  F.struct("PULocationID", "DOLocationID"))
    days = daily_sketches(yellow.unionByName(green), ["service_type", "day"],
                          {"zones": F.col("PULocationID"), "zone_pairs": pair}, {"fares": F.col("fare_amount")})
    return table.replace_interval(days, F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def trip_sketch_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct zones, zone pairs and fare percentiles per service, for every month of
    the first quarter of 2024 and the whole quarter, from stored daily sketches.

    Each month is loaded once; no trip is read again for the quarter.
    """
    table = FileTable(spark, f"{job_dir(spark, 'trip_sketches')}/days", "day")
    for start, end in (("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01"), ("2024-03-01", "2024-04-01")):
        days = load_trip_sketches(table, spark, root, start, end)
    quarter = F.concat(F.year("day"), F.lit("-Q"), F.quarter("day"))
    periods = days.withColumn("period", F.explode(F.array(F.date_format("day", "yyyy-MM"), quarter)))
    report = merge_sketches(periods, ["service_type", "period"], ["zones", "zone_pairs"], {"fares": FARE_FRACTIONS})
    return report.select("service_type", "period", F.col("rows").alias("trips"), "zones", "zone_pairs",
                         *[F.get("fares", F.lit(i)).alias(f"p{round(100 * q)}") for i, q in enumerate(FARE_FRACTIONS)])


def pickup_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per pickup date, stray dates included."""
    return read_table(spark, root, "yellow_trips").groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))


def duration_outlier_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of January 2024 yellow trips with a duration of 1 to 60 minutes."""
    jan = yellow_between(read_table(spark, root, "yellow_trips"), "2024-01-01 00:00:00", "2024-02-01 00:00:00")
    d = yellow_duration_minutes()
    return jan.agg(F.count(F.lit(1)).alias("rows"), F.count_if(d.between(1, 60)).alias("kept")).withColumn(
        "share", F.try_divide(F.col("kept"), F.col("rows")).cast("double"))


def trip_duration_spread(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of January 2024 yellow durations in minutes."""
    jan = yellow_between(read_table(spark, root, "yellow_trips"), "2024-01-01 00:00:00", "2024-02-01 00:00:00")
    d = yellow_duration_minutes()
    return jan.agg(F.avg(d).alias("mean_duration"), F.stddev_samp(d).alias("std_duration"))


def daily_fare_median_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Median fare and trip count per day of March 2024 green trips (a monitoring metric)."""
    march = green_between(read_table(spark, root, "green_trips"), "2024-03-01 00:00:00", "2024-04-01 00:00:00")
    days = march.withColumn("day", F.to_date(S.from_epoch_nanos("lpep_pickup_datetime")))
    med = exact_quantiles(days, ["day"], "fare_amount", [0.5], ["median_fare"])
    return med.select("day", F.col("n").alias("trips"), "median_fare")


def trip_source_freshness(spark: SparkSession, root: str, now: str = "2024-04-02 00:00:00") -> DataFrame:
    """Newest pickup of each raw source against ``now``: pass up to 24 h, warn up to 48 h."""
    yellow = read_table(spark, root, "yellow_trips").select(F.col("tpep_pickup_datetime").alias("ts"))
    green = read_table(spark, root, "green_trips").select(S.from_epoch_nanos("lpep_pickup_datetime").alias("ts"))
    return quality.freshness(yellow, "ts", now, "yellow_trips").unionByName(
        quality.freshness(green, "ts", now, "green_trips"))


YELLOW_OUT = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
              "fare_amount", "total_amount"]


def staged_trip_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    """Replace staged yellow trips sharing (zone, pickup date) with an incoming batch."""
    yellow = read_table(spark, root, "yellow_trips").select(*YELLOW_OUT)
    target = yellow.filter(F.col("tpep_pickup_datetime") < ntz("2024-02-15 00:00:00"))
    batch = yellow.filter((F.col("PULocationID") == 132) & (F.col("tpep_pickup_datetime") >= ntz("2024-02-01 00:00:00")))
    key = [F.col("PULocationID"), F.to_date("tpep_pickup_datetime")]
    table = FileTable(spark, f"{job_dir(spark, 'staged_trips')}/trips", "tpep_pickup_datetime", key)
    table.append(target)
    return table.delete_insert(batch)


def write_by_dropoff_date(yellow: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write trips partitioned by drop-off date and clustered by vendor within each file.

    Range partitioning on (date, vendor) splits a busy day over several tasks while each
    file still covers a contiguous vendor range, so row-group statistics prune well.
    """
    n = partitions or range_partitions(yellow)
    out = yellow.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    (out.repartitionByRange(n, "dropoff_date", "VendorID")
        .sortWithinPartitions("dropoff_date", "VendorID")
        .write.mode("errorifexists").partitionBy("dropoff_date").parquet(path))


def trip_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write yellow trips by drop-off date, then count per vendor over 2024-03-01..15.

    The date predicate is on the partition column, so only those folders are listed
    and read.
    """
    path = f"{job_dir(spark, 'yellow_by_dropoff')}/trips"
    write_by_dropoff_date(read_table(spark, root, "yellow_trips"), path)
    table = spark.read.parquet(path)
    window = table.filter(F.col("dropoff_date").between(F.lit("2024-03-01").cast("date"), F.lit("2024-03-15").cast("date")))
    return window.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"))


# --- window-replacing ingestion, staging and report ---------------------------------

def snake_case(name: str) -> str:
    """``PULocationID`` becomes ``pu_location_id``."""
    return re.sub(r"(?<=[a-z\d])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


def normalize_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Lower-case snake names, then explicit renames; colliding names merge to the first
    non-NULL value."""
    groups: dict[str, list[str]] = {}
    places = [f"_{i}" for i in range(len(df.columns))]  # names that differ by case only would clash
    for place, c in zip(places, df.columns, strict=True):
        name = snake_case(c)
        groups.setdefault(renames.get(name, name), []).append(place)
    return df.toDF(*places).select(*[(F.coalesce(*[F.col(c) for c in cs]) if len(cs) > 1 else F.col(cs[0])).alias(t)
                                     for t, cs in groups.items()])


# Layout of the ingestion table, which holds the trips of both services.
INGESTION_SCHEMA = """
taxi_type string, extracted_at timestamp_ntz, vendor_id bigint, pickup_datetime timestamp_ntz,
dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, ratecode_id bigint,
store_and_fwd_flag string, pu_location_id bigint, do_location_id bigint, payment_type bigint, fare_amount double,
extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double,
total_amount double, trip_type bigint, congestion_surcharge double, airport_fee double
"""


def ingest_service(raw: DataFrame, taxi_type: str, extracted_at: dt.datetime) -> DataFrame:
    """Raw trips of one service in the ingestion table's layout; columns it lacks are NULL."""
    prefix = "tpep" if taxi_type == "yellow" else "lpep"
    df = normalize_columns(raw, {f"{prefix}_pickup_datetime": "pickup_datetime",
                                 f"{prefix}_dropoff_datetime": "dropoff_datetime"})
    if taxi_type == "green":
        df = df.withColumns({c: S.from_epoch_nanos(c) for c in ("pickup_datetime", "dropoff_datetime")})
    df = df.withColumns({"taxi_type": F.lit(taxi_type), "extracted_at": F.lit(extracted_at)})
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in T.StructType.fromDDL(INGESTION_SCHEMA)])


def read_services(spark: SparkSession, root: str, start: str, end: str,
                  services: Sequence[str] = ("yellow", "green")) -> DataFrame:
    """Trips of the services picked up in [start, end), stamped with one extraction time.

    The range is compared with the raw columns, so it reaches the scans.
    """
    between = {"yellow": yellow_between, "green": green_between}
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = [ingest_service(between[s](read_table(spark, root, f"{s}_trips"), start, end), s, now) for s in services]
    return reduce(DataFrame.unionByName, parts)


def append_trips(trips: DataFrame, table: str) -> DataFrame:
    """Add trips to the ingestion table as new files; files of earlier runs stay as they are."""
    trips.write.mode("append").parquet(table)
    return trips.sparkSession.read.parquet(table)


def whole_months(first: str, last: str) -> tuple[str, str]:
    """Start and exclusive end of the months from the first date's through the last date's."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    after = dt.date(b.year + b.month // 12, b.month % 12 + 1, 1)
    return f"{a.replace(day=1)} 00:00:00", f"{after} 00:00:00"


def trip_period_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion table after two runs: both services over mid-winter, then yellow trips again up to March."""
    table = f"{job_dir(spark, 'trip_ingestion')}/trips"
    append_trips(read_services(spark, root, *whole_months("2024-01-15", "2024-02-10")), table)
    return append_trips(read_services(spark, root, *whole_months("2024-02-20", "2024-03-05"), ["yellow"]), table)


def stage_window(ingested: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Trips picked up in [start, end), each once, with the name of their payment type."""
    rows = ingested.filter((F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end)))
    unique_rows = dedupe(
        rows, ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount"],
        [F.col("taxi_type").desc(), F.col("payment_type").asc_nulls_last(), F.col("extracted_at").desc()])
    names = payments.select(F.col("payment_type").alias("_code"), F.col("description").alias("payment_type_name"))
    return unique_rows.join(bounded_broadcast(names), F.col("payment_type") == F.col("_code"), "left").drop("_code")


def daily_report(staged: DataFrame) -> DataFrame:
    return staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                          F.col("payment_type_name").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare"),
        F.avg("fare_amount").alias("avg_fare"))


def daily_payment_report(spark: SparkSession, root: str, start: str = "2024-01-01 00:00:00",
                         end: str = "2024-04-01 00:00:00") -> DataFrame:
    """Trips, total and mean fare per pickup day, service and payment name, straight from the raw trips."""
    trips = read_services(spark, root, start, end)
    return daily_report(stage_window(trips, read_table(spark, root, "payment_types"), start, end))


def interval_trip_report(spark: SparkSession, root: str, start: str = "2024-02-01 00:00:00",
                         end: str = "2024-03-01 00:00:00", base: str | None = None) -> DataFrame:
    """Append the raw trips of [start, end), then rebuild staging and the daily report for that window only.

    ``base`` is the folder of the job's tables. A second run over it adds raw rows and leaves the
    same report; without it the job starts in a new folder.
    """
    base = base or job_dir(spark, "interval_trips")
    ingested = append_trips(read_services(spark, root, start, end), f"{base}/ingestion_trips")
    staged_new = stage_window(ingested, read_table(spark, root, "payment_types"), start, end)
    staging = FileTable(spark, f"{base}/staging_trips", "pickup_datetime").replace_interval(
        staged_new, ntz(start), ntz(end))
    checks = quality.run_checks(staging, [quality.not_null("pickup_datetime")])
    checks = checks.unionByName(quality.check_scalar(staging, F.count(F.lit(1)) > 0, True, "row_count_positive"))
    quality.assert_passing(checks, "staging_trips")
    window_report = daily_report(staging.filter((F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end))))
    d0, d1 = F.lit(start[:10]).cast("date"), F.lit(end[:10]).cast("date")
    report = FileTable(spark, f"{base}/trips_report", "trip_date").replace_interval(window_report, d0, d1)
    quality.assert_passing(quality.run_checks(report, [quality.non_negative("trip_count")]), "trips_report")
    return report.filter((F.col("trip_date") >= d0) & (F.col("trip_date") < d1))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

_GREEN_TS = "make_timestamp(lpep_pickup_datetime // 1000)"

SHORT_TRIP_COUNT_SQL = f"""
WITH g AS (SELECT trip_distance d FROM green_trips
           WHERE {_GREEN_TS} >= TIMESTAMP '2024-02-01' AND {_GREEN_TS} < TIMESTAMP '2024-03-01'),
bands(band, lo, hi) AS (VALUES ('up_to_1', NULL, 1), ('1_to_3', 1, 3), ('3_to_7', 3, 7), ('7_to_10', 7, 10), ('over_10', 10, NULL))
SELECT band, (SELECT count(*) FROM g WHERE (lo IS NULL OR d > lo) AND (hi IS NULL OR d <= hi)) AS trips FROM bands
"""

LONGEST_TRIP_DAY_SQL = f"""
SELECT CAST({_GREEN_TS} AS DATE) AS pickup_date, max(trip_distance) AS max_distance
FROM green_trips WHERE trip_distance < 100 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600e6 AS longest_trip_hours FROM yellow_trips
"""

TOP_PICKUP_ZONE_DAY_SQL = f"""
WITH s AS (SELECT PULocationID AS location_id, sum(total_amount) AS total_amount FROM green_trips
           WHERE CAST({_GREEN_TS} AS DATE) = DATE '2024-02-18' AND PULocationID IS NOT NULL GROUP BY 1
           ORDER BY 2 DESC, 1 LIMIT 1)
SELECT s.location_id, z.Zone AS zone, s.total_amount FROM s LEFT JOIN taxi_zones z ON s.location_id = z.LocationID
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = f"""
WITH ids AS (SELECT LocationID FROM taxi_zones WHERE Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 75)),
t AS (SELECT DOLocationID AS dropoff_location_id, tip_amount FROM green_trips
      WHERE PULocationID IN (SELECT LocationID FROM ids)
        AND {_GREEN_TS} >= TIMESTAMP '2024-02-01' AND {_GREEN_TS} < TIMESTAMP '2024-03-01'
      ORDER BY tip_amount DESC, DOLocationID LIMIT 1)
SELECT t.dropoff_location_id, z.Zone AS dropoff_zone, t.tip_amount FROM t LEFT JOIN taxi_zones z ON t.dropoff_location_id = z.LocationID
"""

RAREST_PICKUP_ZONES_SQL = """
WITH c AS (SELECT z.Zone AS zone, count(*) AS trips FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips, zone) AS INT) AS rank, zone, trips FROM c ORDER BY trips, zone LIMIT 5
"""

ZERO_FARE_COUNT_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS trips FROM yellow_trips"

DISTINCT_PICKUP_ZONES_SQL = """
SELECT 'Yellow' AS service_type, count(DISTINCT PULocationID) AS zones FROM yellow_trips
UNION ALL SELECT 'Green', count(DISTINCT PULocationID) FROM green_trips
"""

_PAID = f"""
WITH t AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS ts, fare_amount, trip_distance, payment_type FROM yellow_trips
  UNION ALL SELECT 'Green', {_GREEN_TS}, fare_amount, trip_distance, payment_type FROM green_trips
), p AS (
  SELECT service_type, CAST(date_trunc('month', ts) AS DATE) AS month, fare_amount FROM t
  WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type IN (1, 2)
    AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01'
)
"""

FARE_QUANTILES_SQL = _PAID + """
SELECT service_type, month, quantile_cont(fare_amount, 0.90) AS p90, quantile_cont(fare_amount, 0.95) AS p95,
       quantile_cont(fare_amount, 0.97) AS p97
FROM p GROUP BY 1, 2
"""

PICKUP_DAY_COUNTS_SQL = "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM yellow_trips GROUP BY 1"

_JAN = """
WITH j AS (SELECT (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS d FROM yellow_trips
           WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01')
"""

DURATION_OUTLIER_SHARE_SQL = _JAN + """
SELECT count(*) AS rows, count(*) FILTER (WHERE d BETWEEN 1 AND 60) AS kept,
       count(*) FILTER (WHERE d BETWEEN 1 AND 60) / count(*) AS share FROM j
"""

TRIP_DURATION_SPREAD_SQL = _JAN + "SELECT avg(d) AS mean_duration, stddev_samp(d) AS std_duration FROM j"

DAILY_FARE_MEDIAN_MONITOR_SQL = f"""
SELECT CAST({_GREEN_TS} AS DATE) AS day, count(*) AS trips, quantile_cont(fare_amount, 0.5) AS median_fare
FROM green_trips WHERE {_GREEN_TS} >= TIMESTAMP '2024-03-01' AND {_GREEN_TS} < TIMESTAMP '2024-04-01' GROUP BY 1
"""

TRIP_SOURCE_FRESHNESS_SQL = f"""
WITH m AS (SELECT 'yellow_trips' AS source, max(tpep_pickup_datetime) AS max_loaded_at FROM yellow_trips
           UNION ALL SELECT 'green_trips', max({_GREEN_TS}) FROM green_trips),
a AS (SELECT source, max_loaded_at, (epoch_us(TIMESTAMP '2024-04-02') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours FROM m)
SELECT *, CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status FROM a
"""

STAGED_TRIP_DELETE_INSERT_SQL = """
WITH y AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, total_amount
           FROM yellow_trips),
t AS (SELECT * FROM y WHERE tpep_pickup_datetime < TIMESTAMP '2024-02-15'),
b AS (SELECT * FROM y WHERE PULocationID = 132 AND tpep_pickup_datetime >= TIMESTAMP '2024-02-01')
SELECT * FROM t WHERE (PULocationID, CAST(tpep_pickup_datetime AS DATE)) NOT IN
      (SELECT (PULocationID, CAST(tpep_pickup_datetime AS DATE)) FROM b)
UNION ALL SELECT * FROM b
"""

TRIP_PARTITIONED_WRITE_SQL = """
SELECT VendorID, count(*) AS trips FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15' GROUP BY 1
"""


def _daily_report_sql(start: str, end: str) -> str:
    return f"""
WITH i AS (
  SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pu,
         DOLocationID AS do_, fare_amount, CAST(payment_type AS INT) AS payment_type, 'yellow' AS taxi_type FROM yellow_trips
  UNION ALL
  SELECT {_GREEN_TS}, make_timestamp(lpep_dropoff_datetime // 1000), PULocationID, DOLocationID,
         fare_amount, CAST(payment_type AS INT), 'green' FROM green_trips
), s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pu, do_, fare_amount
                                 ORDER BY taxi_type DESC, payment_type NULLS LAST) AS rn
    FROM i WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}') WHERE rn = 1
)
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, p.description AS payment_type, count(*) AS trip_count,
       sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM s LEFT JOIN payment_types p ON s.payment_type = p.payment_type GROUP BY 1, 2, 3
"""


INTERVAL_TRIP_REPORT_SQL = _daily_report_sql("2024-02-01", "2024-03-01")

DAILY_PAYMENT_REPORT_SQL = _daily_report_sql("2024-01-01", "2024-04-01")

"""Hourly demand for cabs per zone: what to expect in a month from the two months before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions import scalars as S
from sparkyard.plans.trips import green_between, ntz, yellow_between
from sparkyard.sources.tables import read_table

LEARN_FROM, FORECAST_FROM, FORECAST_TO = "2024-01-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"
# The city's usual week counts for as much in a zone as this many weeks of the zone's own record.
CITY_WEEKS = 8


def hour_of_week(time: str) -> Column:
    """0 on Monday at midnight to 167 on Sunday evening."""
    return F.weekday(time) * 24 + F.hour(time)


def hours_between(start: str, end: str) -> Column:
    hour = F.expr("INTERVAL 1 HOUR")
    return F.explode(F.sequence(ntz(start), ntz(end) - hour, hour)).alias("hour_start")


def hourly_pickups(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Raw trips of both services per pickup zone and clock hour; hours without trips are missing."""
    yellow = yellow_between(read_table(spark, root, "yellow_trips"), start, end).select(
        F.col("PULocationID").alias("location_id"), F.col("tpep_pickup_datetime").alias("pickup"))
    green = green_between(read_table(spark, root, "green_trips"), start, end).select(
        F.col("PULocationID").alias("location_id"), S.from_epoch_nanos("lpep_pickup_datetime").alias("pickup"))
    return yellow.unionByName(green).groupBy(
        "location_id", F.date_trunc("hour", "pickup").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"))


def usual_week(zones: DataFrame, pickups: DataFrame, start: str, end: str) -> DataFrame:
    """Expected trips of every zone in each hour of the week, from its pickups in the period.

    A zone's own mean for that hour is drawn towards the zone's mean over all hours times how busy
    the city is at that hour, so that quiet zones, with few trips to go by, get a steady forecast.
    """
    spark = zones.sparkSession
    weeks = spark.range(1).select(hours_between(start, end)).groupBy(hour_of_week("hour_start").alias("week_hour")).agg(
        F.count(F.lit(1)).alias("weeks"))
    own = pickups.join(zones, "location_id", "left_semi").groupBy(
        "location_id", hour_of_week("hour_start").alias("week_hour")).agg(F.sum("trips").alias("trips"))
    grid = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("week_hour"))
    known = grid.join(own, ["location_id", "week_hour"], "left").fillna(0, "trips").join(F.broadcast(weeks), "week_hour")
    city = known.groupBy("week_hour").agg((F.sum("trips") / F.first("weeks")).alias("city_trips"))
    share = known.groupBy("location_id").agg(F.sum("trips").alias("zone_trips"))
    total = own.agg(F.sum("trips").alias("all_trips"))
    typical = F.coalesce(F.try_divide(F.col("city_trips") * F.col("zone_trips"), F.col("all_trips")), F.lit(0.0))
    return known.join(F.broadcast(city), "week_hour").join(share, "location_id").join(F.broadcast(total)).select(
        "location_id", "week_hour",
        ((F.col("trips") + CITY_WEEKS * typical) / (F.col("weeks") + CITY_WEEKS)).alias("predicted_trips"))


def trip_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual pickups of every zone in every hour of March 2024."""
    zones = read_table(spark, root, "taxi_zones").select(F.col("LocationID").alias("location_id")).distinct()
    expected = usual_week(zones, hourly_pickups(spark, root, LEARN_FROM, FORECAST_FROM), LEARN_FROM, FORECAST_FROM)
    actual = hourly_pickups(spark, root, FORECAST_FROM, FORECAST_TO)
    hours = zones.select("location_id", hours_between(FORECAST_FROM, FORECAST_TO)).withColumn(
        "week_hour", hour_of_week("hour_start"))
    return hours.join(expected, ["location_id", "week_hour"]).join(actual, ["location_id", "hour_start"], "left").select(
        "location_id", "hour_start", F.coalesce("trips", F.lit(0)).alias("actual_trips"), "predicted_trips")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------

TRIP_DEMAND_FORECAST_SQL = """
WITH pickups AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM yellow_trips
  UNION ALL SELECT PULocationID, date_trunc('hour', make_timestamp(lpep_pickup_datetime // 1000)) FROM green_trips),
slots AS (
  SELECT LocationID AS location_id, hour_start, (isodow(hour_start) - 1) * 24 + hour(hour_start) AS week_hour
  FROM taxi_zones, (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start)),
demand AS (SELECT s.*, count(p.location_id) AS trips FROM slots s LEFT JOIN pickups p USING (location_id, hour_start) GROUP BY ALL),
past AS (SELECT location_id, week_hour, sum(trips) AS trips, count(*) AS weeks FROM demand
         WHERE hour_start < TIMESTAMP '2024-03-01' GROUP BY ALL),
typical AS (
  SELECT *, sum(trips) OVER (PARTITION BY week_hour) / weeks * sum(trips) OVER (PARTITION BY location_id)
            / nullif(sum(trips) OVER (), 0) AS mean FROM past)
SELECT d.location_id, d.hour_start, d.trips AS actual_trips, (t.trips + 8 * coalesce(t.mean, 0)) / (t.weeks + 8) AS predicted_trips
FROM demand d JOIN typical t USING (location_id, week_hour) WHERE d.hour_start >= TIMESTAMP '2024-03-01'
"""

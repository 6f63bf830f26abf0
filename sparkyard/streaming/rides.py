"""Ride messages as a stream: publishing, decoding with quarantine, running totals,
event-time tumbling and session windows with a watermark, and keyed result tables.

Every sink is written from ``foreachBatch`` into folders named by batch id: decoded rows,
the quarantine, and the deltas of keyed window tables, which readers resolve to the
newest row per key. A replayed micro-batch rewrites its own folder, so recovery from
the checkpoint never double counts. Each stateful query shuffles once into its state store.

A finite replay would leave its last windows open for ever; ``close_stream`` appends an
end-of-input marker to a small control stream, which moves the watermark past every
real event so open windows and sessions are emitted. The marker's own group is
excluded from results.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkyard.functions import scalars as S
from sparkyard.operators import loads
from sparkyard.operators.file_table import FileTable
from sparkyard.operators.relational import dedupe
from sparkyard.session import job_dir
from sparkyard.sources.tables import RIDE_MESSAGES, read_table

RIDE_PAYLOAD = T.StructType([
    T.StructField("lpep_pickup_datetime", T.StringType()), T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()), T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()), T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("_corrupt", T.StringType()),
])
NUMBERS = ["passenger_count", "trip_distance", "tip_amount", "total_amount"]
TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
WATERMARK = "5 seconds"
# Zone id of the end-of-input marker; never a real zone.
MARKER_ZONE = -1
MARKER_PAYLOAD = ('{"lpep_pickup_datetime": "9999-12-31T00:00:00", "lpep_dropoff_datetime": null, '
                  '"PULocationID": -1, "DOLocationID": null, "passenger_count": null, "trip_distance": null, '
                  '"tip_amount": null, "total_amount": null}')


# --- publishing ---------------------------------------------------------------------

def ride_messages_from_trips(green: DataFrame) -> DataFrame:
    """(key, value) messages: value is JSON with eight fields, NULL values as JSON null."""
    iso = "yyyy-MM-dd'T'HH:mm:ss"
    payload = F.struct(
        F.date_format(S.from_epoch_nanos("lpep_pickup_datetime"), iso).alias("lpep_pickup_datetime"),
        F.date_format(S.from_epoch_nanos("lpep_dropoff_datetime"), iso).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"), F.col("DOLocationID").cast("int").alias("DOLocationID"),
        *[F.col(c).cast("double").alias(c) for c in NUMBERS])
    return green.select(F.col("PULocationID").cast("string").alias("key"),
                        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, sink: str, fmt: str = "parquet") -> dict:
    """Write messages to a folder sink (a topic sink takes the same two columns)."""
    start = time.monotonic()
    messages.write.mode("errorifexists").format(fmt).save(sink)
    rows = messages.sparkSession.read.format(fmt).load(sink).count()
    return {"rows": rows, "seconds": time.monotonic() - start}


def ride_message_publish(spark: SparkSession, root: str) -> DataFrame:
    """Replay green trips as JSON ride messages onto a folder sink, with a send report."""
    base = job_dir(spark, "ride_publish")
    report = publish(ride_messages_from_trips(read_table(spark, root, "green_trips")), f"{base}/topic")
    loads.commit(spark.createDataFrame([(report["rows"], report["seconds"])], "rows bigint, seconds double"),
                 f"{base}/report")
    return spark.read.parquet(f"{base}/topic")


# --- reading and decoding ---------------------------------------------------------------

def ride_log_path(root: str) -> str:
    """A pattern that matches the landed log itself, be it one file or a folder of files."""
    return f"{root}/ride_messages.parque[t]"


def read_ride_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream from the earliest offset (a path or pattern of Parquet files)."""
    reader = spark.readStream.schema(RIDE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decode(messages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Decode payloads with the declared schema; adds ``valid`` and ``reason``.

    A message is valid when its payload is a complete JSON object and its pickup time
    has one of the accepted formats; NaN numbers become NULL. Works on a stream or a
    table alike.
    """
    j = F.from_json("payload", RIDE_PAYLOAD, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = messages.select("msg_offset", "payload", j.alias("j"))
    malformed = F.col("j").isNull() | F.col("j._corrupt").isNotNull() | ~F.trim(F.col("payload")).startswith("{")
    event_time = S.parse_utc_timestamp(F.col("j.lpep_pickup_datetime"), TIME_FORMATS)
    out = parsed.select(
        "msg_offset",
        F.when(~malformed, event_time).alias("event_time"),
        F.when(~malformed, S.parse_utc_timestamp(F.col("j.lpep_dropoff_datetime"), TIME_FORMATS)).alias("dropoff_time"),
        F.col("j.PULocationID").alias("PULocationID"), F.col("j.DOLocationID").alias("DOLocationID"),
        *[S.nan_to_null(F.col(f"j.{c}")).alias(c) for c in NUMBERS],
        malformed.alias("_malformed"), *(["payload"] if with_payload else []))
    reason = F.when(F.col("_malformed"), F.lit("malformed json")).when(F.col("event_time").isNull(), F.lit("bad pickup time"))
    return out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_malformed")


DECODED_COLUMNS = ["msg_offset", "event_time", "dropoff_time", "PULocationID", "DOLocationID", *NUMBERS]


def marker_stream(spark: SparkSession, control: str) -> DataFrame:
    """Stream of end-of-input markers appended to ``control`` (empty until closed)."""
    return spark.readStream.schema(RIDE_MESSAGES).parquet(control)


def close_stream(spark: SparkSession, control: str) -> None:
    """Append the end-of-input marker to the control stream."""
    spark.createDataFrame([(-1, -1, None, MARKER_PAYLOAD, None)], RIDE_MESSAGES).write.mode("append").parquet(control)


def _run(query) -> None:
    query.trigger(availableNow=True).start().awaitTermination()


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders under ``path``; empty when no batch wrote rows."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def run_decode(spark: SparkSession, messages: DataFrame, base: str) -> tuple[str, str]:
    """Decode a message stream into a decoded folder and a quarantine folder."""
    decoded, quarantine = f"{base}/decoded", f"{base}/quarantine"

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter("valid").select(*DECODED_COLUMNS).write.mode("overwrite").parquet(f"{decoded}/batch_id={batch_id}")
        batch.filter("NOT valid").select("msg_offset", "reason").write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    _run(decode(messages).writeStream.foreachBatch(route).option("checkpointLocation", f"{base}/_checkpoints/decode"))
    return decoded, quarantine


def ride_stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded valid ride messages (invalid ones are quarantined with their reason)."""
    base = job_dir(spark, "ride_decode")
    decoded, _ = run_decode(spark, read_ride_log(spark, ride_log_path(root)), base)
    return _read_batches(spark, decoded, "msg_offset bigint, event_time timestamp, dropoff_time timestamp, "
                                         "PULocationID int, DOLocationID int, passenger_count double, "
                                         "trip_distance double, tip_amount double, total_amount double")


def ride_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running totals over the stream: messages, decodable messages and trips over five miles."""
    base = job_dir(spark, "ride_counts")
    totals = decode(read_ride_log(spark, ride_log_path(root))).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("valid").alias("decoded"),
        F.count_if(F.col("valid") & (F.col("trip_distance") > 5)).alias("long_trips"))
    result = f"{base}/totals"

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(totals.writeStream.outputMode("complete").foreachBatch(overwrite)
         .option("checkpointLocation", f"{base}/_checkpoints/totals"))
    return spark.read.parquet(result)


# --- landing ----------------------------------------------------------------------------

LANDED_COLUMNS = ["msg_offset", "pickup_date", "event_time", "dropoff_time", "pickup_zone", "dropoff_zone", *NUMBERS]


def land_rides(log: DataFrame, zones: DataFrame, base: str) -> DataFrame:
    """Land a stream of ride messages in a trip table under ``base``, each ride once.

    Messages with the same payload are one ride, and the one with the lowest offset stays. The
    table's key index finds earlier copies, however long ago they landed, so no stream state grows
    with the log; a repeated micro-batch or a new run over the same log changes nothing. Files
    follow the pickup date.
    """
    table = FileTable(log.sparkSession, f"{base}/trips", "pickup_date", ["ride_key"])
    named = dedupe(zones.select("LocationID", "Zone"), ["LocationID"], [F.col("Zone")])

    def land(batch: DataFrame, batch_id: int) -> None:
        rides = dedupe(batch.filter("valid"), ["payload"], [F.col("msg_offset")])
        for role, zone_id in (("pickup_zone", "PULocationID"), ("dropoff_zone", "DOLocationID")):
            names = named.select(F.col("LocationID").cast("int").alias(zone_id), F.col("Zone").alias(role))
            rides = rides.join(names, zone_id, "left")
        rides = rides.select(F.sha2("payload", 256).alias("ride_key"), F.to_date("event_time").alias("pickup_date"),
                             *(c for c in LANDED_COLUMNS if c != "pickup_date"))
        landed = table.matching(rides)
        if landed is not None:
            earlier = landed.select("ride_key", F.col("msg_offset").alias("landed_offset"))
            rides = rides.join(earlier, "ride_key", "left").filter(
                "landed_offset IS NULL OR msg_offset < landed_offset").drop("landed_offset")
        table.upsert(rides)

    _run(decode(log, with_payload=True).writeStream.foreachBatch(land)
         .option("checkpointLocation", f"{base}/_checkpoints/landing"))
    return table.read().select(*LANDED_COLUMNS)


def ride_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Trips landed from the ride stream, each once, with zone names and by pickup date."""
    log = read_ride_log(spark, ride_log_path(root))
    return land_rides(log, read_table(spark, root, "taxi_zones"), job_dir(spark, "ride_landing"))


# --- windows --------------------------------------------------------------------------

def valid_events(log: DataFrame, control_stream: DataFrame) -> DataFrame:
    """Valid decoded events of the log plus the control stream, with the watermark."""
    events = decode(log.unionByName(control_stream)).filter("valid")
    return events.withWatermark("event_time", WATERMARK)


def upsert_writer(spark: SparkSession, table: str, key: list[str]):
    """foreachBatch sink of a keyed table stored as one delta folder per micro-batch.

    Each batch writes only its own rows (``batch_id=<id>``, overwritten on replay), so a
    micro-batch costs its own size, not the table's; ``read_keyed`` resolves the newest
    row per key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("PULocationID").isNull() | (F.col("PULocationID") != MARKER_ZONE)) \
            if "PULocationID" in batch.columns else batch
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def read_keyed(spark: SparkSession, table: str, key: list[str]) -> DataFrame | None:
    """The keyed table: per key, the row of the latest micro-batch that wrote it."""
    if not _exists(spark, table):
        return None
    deltas = spark.read.parquet(table)
    return dedupe(deltas, key, [F.col("batch_id").desc()]).drop("batch_id")


def compact(spark: SparkSession, table: str, key: list[str], target: str) -> DataFrame:
    """Write the resolved keyed table once, e.g. after a stream has finished."""
    return loads.commit(read_keyed(spark, table, key), target)


def windowed_job(spark: SparkSession, log: DataFrame, base: str, build, key: list[str], mode: str,
                 close: bool = True) -> DataFrame:
    """Run a windowed aggregation of the log into a keyed table under ``base``.

    The query uses one checkpoint folder, so running it again over a grown log resumes
    after the last processed file. In update mode every window has been written when the
    input ends. In append mode the sessions still open are emitted by a closing pass, which
    runs on a copy of the checkpoint: its end-of-input marker never reaches the job itself,
    so later messages are not late. Each run makes its own closing pass.
    """
    control, table = f"{base}/_control", f"{base}/result"
    if not _exists(spark, control):
        spark.createDataFrame([], RIDE_MESSAGES).write.parquet(control)

    def run(control: str, table: str, checkpoint: str) -> None:
        _run(build(valid_events(log, marker_stream(spark, control))).writeStream.outputMode(mode)
             .foreachBatch(upsert_writer(spark, table, key)).option("checkpointLocation", checkpoint))

    run(control, table, f"{base}/_checkpoints/result")
    done = read_keyed(spark, table, key)
    if mode != "append" or not close:
        return done
    closing = f"{base}/_closing-{uuid.uuid4().hex[:12]}"
    _copy(spark, f"{base}/_checkpoints/result", f"{closing}/checkpoint")
    close_stream(spark, f"{closing}/control")
    run(f"{closing}/control", f"{closing}/result", f"{closing}/checkpoint")
    rest = read_keyed(spark, f"{closing}/result", key)
    return done.unionByName(rest) if done is not None and rest is not None else done if rest is None else rest


def _copy(spark: SparkSession, source: str, target: str) -> None:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    jvm.org.apache.hadoop.fs.FileUtil.copy(old.getFileSystem(conf), old, new.getFileSystem(conf), new, False, conf)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Merges sessions before they are shuffled, so a busy zone's messages don't all reach one task.
MERGE_SESSIONS = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def run_windowed(spark: SparkSession, root: str, name: str, build, key: list[str], mode: str) -> DataFrame:
    log = read_ride_log(spark, ride_log_path(root))
    before = spark.conf.get(MERGE_SESSIONS)
    spark.conf.set(MERGE_SESSIONS, "true")
    try:
        return windowed_job(spark, log, job_dir(spark, name), build, key, mode)
    finally:
        spark.conf.set(MERGE_SESSIONS, before)


def tumbling_zone_counts(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    w = F.window("event_time", size)
    return events.filter(F.col("PULocationID").isNotNull()).groupBy(w.alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "num_trips")


def tumbling_tip_totals(events: DataFrame, size: str = "1 hour") -> DataFrame:
    w = F.window("event_time", size)
    return events.filter(F.col("PULocationID").isNull() | (F.col("PULocationID") != MARKER_ZONE)).groupBy(
        w.alias("w")).agg(F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("total_tip")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_tip")


def zone_sessions(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    s = F.session_window("event_time", gap)
    return events.filter(F.col("PULocationID").isNotNull()).groupBy(s.alias("s"), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips")).select(
        F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "PULocationID", "num_trips")


def late_messages(events: DataFrame, size: str = "5 minutes", block: int = 1 << 20) -> DataFrame:
    """Per window: messages dropped behind the watermark, and how late they were in seconds.

    A message's watermark is the latest event time before it in the log, less the allowed delay.
    That running maximum is taken per block of offsets and carried over from the blocks before, so
    no task holds more than one block.
    """
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.withColumn("block", F.floor(F.col("msg_offset") / block))
    carried = blocks.groupBy("block").agg(F.max("event_time").alias("latest")).select(
        "block", F.max("latest").over(before(Window.orderBy("block"))).alias("carried"))
    local = F.max("event_time").over(before(Window.partitionBy("block").orderBy("msg_offset")))
    seen = blocks.withColumn("latest", local).join(carried, "block").select(
        "event_time", F.window("event_time", size).alias("w"),
        (F.greatest("latest", "carried") - F.expr(f"INTERVAL {WATERMARK}")).alias("watermark"))
    late = (F.unix_micros("watermark") - F.unix_micros("event_time")) / 1e6
    return seen.filter(F.col("w.end") <= F.col("watermark")).groupBy("w").agg(
        F.count("*").alias("dropped_messages"), F.min(late).alias("min_late_seconds"),
        F.avg(late).alias("avg_late_seconds"), F.max(late).alias("max_late_seconds")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "dropped_messages",
        "min_late_seconds", "avg_late_seconds", "max_late_seconds")


def stream_late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the ride stream that came too late for their five-minute window."""
    decoded, _ = run_decode(spark, read_ride_log(spark, ride_log_path(root)), job_dir(spark, "late_messages"))
    return late_messages(_read_batches(spark, decoded, "msg_offset bigint, event_time timestamp"))


def zone_tumbling_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone and five-minute window, upserted into a keyed result table."""
    return run_windowed(spark, root, "zone_tumbling", tumbling_zone_counts, ["window_start", "PULocationID"], "update")


def hourly_tip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total tips per one-hour window across all zones."""
    return run_windowed(spark, root, "hourly_tips", tumbling_tip_totals, ["window_start"], "update")


def zone_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup-zone session (gap over five minutes closes it); open sessions are
    flushed at the end of input."""
    return run_windowed(spark, root, "zone_sessions", zone_sessions, ["session_start", "PULocationID"], "append")


def _top3(table: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    from sparkyard.operators.relational import top_k
    return top_k(table, order, 3).select("rank", *cols)


def longest_zone_session(spark: SparkSession, root: str) -> DataFrame:
    """The three sessions with the most trips, read back from the session table."""
    t = zone_session_counts(spark, root)
    return _top3(t, [F.col("num_trips").desc(), F.col("session_start"), F.col("PULocationID")],
                 ["PULocationID", "num_trips", "session_start", "session_end"])


def busiest_zone_windows(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest (window, zone) pairs, read back from the tumbling table."""
    t = zone_tumbling_counts(spark, root)
    return _top3(t, [F.col("num_trips").desc(), F.col("window_start"), F.col("PULocationID")],
                 ["window_start", "PULocationID", "num_trips"])


# --- reference SQL (DuckDB, tables registered as views under their names) -----------
# The batch form of each stream: with every message in one micro-batch nothing is late.

_DECODED = """
WITH m AS (SELECT msg_offset, regexp_replace(payload, ':\\s*NaN\\b', ': null', 'g') AS p FROM ride_messages),
j AS (SELECT msg_offset, p, json_valid(p) AND starts_with(trim(p), '{') AS ok FROM m),
d AS (
  SELECT msg_offset, ok,
         CASE WHEN ok THEN coalesce(try_strptime(json_extract_string(p, '$.lpep_pickup_datetime'), '%Y-%m-%dT%H:%M:%S'),
                                    try_strptime(json_extract_string(p, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S')) END AS event_time,
         CASE WHEN ok THEN coalesce(try_strptime(json_extract_string(p, '$.lpep_dropoff_datetime'), '%Y-%m-%dT%H:%M:%S'),
                                    try_strptime(json_extract_string(p, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S')) END AS dropoff_time,
         TRY_CAST(json_extract(p, '$.PULocationID') AS INT) AS PULocationID,
         TRY_CAST(json_extract(p, '$.DOLocationID') AS INT) AS DOLocationID,
         TRY_CAST(json_extract(p, '$.passenger_count') AS DOUBLE) AS passenger_count,
         TRY_CAST(json_extract(p, '$.trip_distance') AS DOUBLE) AS trip_distance,
         TRY_CAST(json_extract(p, '$.tip_amount') AS DOUBLE) AS tip_amount,
         TRY_CAST(json_extract(p, '$.total_amount') AS DOUBLE) AS total_amount
  FROM j
), v AS (SELECT * FROM d WHERE ok AND event_time IS NOT NULL)
"""

RIDE_STREAM_DECODE_SQL = _DECODED + """
SELECT msg_offset, event_time, dropoff_time, PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount,
       total_amount FROM v
"""

RIDE_STREAM_COUNTS_SQL = _DECODED + """
SELECT (SELECT count(*) FROM ride_messages) AS messages, count(*) AS decoded,
       count(*) FILTER (WHERE trip_distance > 5) AS long_trips FROM v
"""

ZONE_TUMBLING_COUNTS_SQL = _DECODED + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, PULocationID, count(*) AS num_trips
FROM v WHERE PULocationID IS NOT NULL GROUP BY ALL
"""

HOURLY_TIP_TOTALS_SQL = _DECODED + """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, coalesce(sum(tip_amount), 0) AS total_tip
FROM v GROUP BY ALL
"""

_SESSIONS = _DECODED + """
, g AS (SELECT PULocationID, event_time,
               CASE WHEN event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time)
                         <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS brk
        FROM v WHERE PULocationID IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY PULocationID ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sessions AS (SELECT min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end, PULocationID,
                    count(*) AS num_trips FROM s GROUP BY PULocationID, sid)
"""

ZONE_SESSION_COUNTS_SQL = _SESSIONS + "SELECT * FROM sessions"

LONGEST_ZONE_SESSION_SQL = _SESSIONS + """
SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, session_start, PULocationID) AS INT) AS rank, PULocationID,
       num_trips, session_start, session_end FROM sessions ORDER BY num_trips DESC, session_start, PULocationID LIMIT 3
"""

BUSIEST_ZONE_WINDOWS_SQL = f"""
WITH t AS ({ZONE_TUMBLING_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, window_start, PULocationID) AS INT) AS rank, window_start,
       PULocationID, num_trips FROM t ORDER BY num_trips DESC, window_start, PULocationID LIMIT 3
"""

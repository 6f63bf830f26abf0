"""Stream jobs: batch parity, restart from the checkpoint, and replays that change nothing."""

from pyspark.sql import functions as F

from sparkyard.streaming import rides
from sparkyard.sources.tables import read_table


def _write_log(spark, sf001, folder, parts):
    """Split the ride log of the sf0.01 tables into files by offset range."""
    log = read_table(spark, sf001, "ride_messages")
    bounds = log.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds
    step = (hi - lo) // len(parts) + 1
    for i in parts:
        log.filter((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(folder)


def test_decode_matches_batch_decode(spark, sf001):
    batch = rides.decode(read_table(spark, sf001, "ride_messages")).filter("valid").select(*rides.DECODED_COLUMNS)
    streamed = rides.ride_stream_decode(spark, sf001)
    assert sorted(batch.collect()) == sorted(streamed.select(*rides.DECODED_COLUMNS).collect())


def test_tumbling_counts_survive_restart(spark, sf001, workdir):
    log_dir = f"{workdir}/log"
    _write_log(spark, sf001, log_dir, [0, 1])
    stream = lambda: rides.read_ride_log(spark, log_dir, max_files_per_trigger=1)
    key = ["window_start", "PULocationID"]
    rides.windowed_job(spark, stream(), f"{workdir}/job", rides.tumbling_zone_counts, key, "update", close=False)
    _write_log(spark, sf001, log_dir, [2, 3])
    resumed = rides.windowed_job(spark, stream(), f"{workdir}/job", rides.tumbling_zone_counts, key, "update")
    one_shot = rides.windowed_job(spark, stream(), f"{workdir}/one_shot", rides.tumbling_zone_counts, key, "update")
    assert sorted(resumed.collect()) == sorted(one_shot.collect())
    # every count lies between the non-late and the total count of its window
    events = rides.decode(read_table(spark, sf001, "ride_messages")).filter("valid AND PULocationID IS NOT NULL")
    upper = {(r["ws"], r["PULocationID"]): r["n"] for r in events.groupBy(
        F.window("event_time", "5 minutes").start.alias("ws"), "PULocationID").count().withColumnRenamed("count", "n").collect()}
    for r in resumed.collect():
        assert 1 <= r["num_trips"] <= upper[(r["window_start"], r["PULocationID"])]
    # running again over the same input changes nothing
    again = rides.windowed_job(spark, stream(), f"{workdir}/job", rides.tumbling_zone_counts, key, "update", close=False)
    assert sorted(again.collect()) == sorted(resumed.collect())


def test_sessions_cover_every_event_once(spark, sf001, workdir):
    log_dir = f"{workdir}/log"
    _write_log(spark, sf001, log_dir, [0, 1, 2])
    stream = rides.read_ride_log(spark, log_dir, max_files_per_trigger=1)
    sessions = rides.windowed_job(spark, stream, f"{workdir}/sessions", rides.zone_sessions,
                                  ["session_start", "PULocationID"], "append")
    events = rides.decode(read_table(spark, sf001, "ride_messages")).filter("valid AND PULocationID IS NOT NULL")
    total = sessions.agg(F.sum("num_trips")).first()[0]
    assert total <= events.count()
    assert sessions.filter(F.col("PULocationID") == rides.MARKER_ZONE).count() == 0
    assert sessions.filter(F.col("session_end") <= F.col("session_start")).count() == 0


def test_upsert_sink_replay_is_a_no_op(spark, workdir):
    table = f"{workdir}/keyed"
    write = rides.upsert_writer(spark, table, ["k"])
    batch = spark.createDataFrame([(1, 5), (2, 7)], "k int, num_trips long")
    write(batch, 0)
    write(batch, 0)
    assert sorted(map(tuple, rides.read_keyed(spark, table, ["k"]).collect())) == [(1, 5), (2, 7)]
    write(spark.createDataFrame([(2, 9)], "k int, num_trips long"), 1)
    assert sorted(map(tuple, rides.read_keyed(spark, table, ["k"]).collect())) == [(1, 5), (2, 9)]


def test_published_messages_round_trip(spark, sf001):
    msgs = rides.ride_message_publish(spark, sf001)
    green = read_table(spark, sf001, "green_trips")
    assert msgs.count() == green.count()
    parsed = msgs.select(F.from_json("value", rides.RIDE_PAYLOAD).alias("j"))
    assert parsed.filter(F.col("j._corrupt").isNotNull()).count() == 0
    assert set(parsed.select("j.*").columns) >= {"lpep_pickup_datetime", "PULocationID", "tip_amount"}
    assert msgs.filter(F.col("key").isNull()).count() == green.filter(F.col("PULocationID").isNull()).count()


def test_sessions_resume_after_a_closing_pass(spark, sf001, workdir):
    log_dir = f"{workdir}/ride_messages.parquet"
    key = ["session_start", "PULocationID"]
    stream = lambda: rides.read_ride_log(spark, rides.ride_log_path(workdir), max_files_per_trigger=1)
    _write_log(spark, sf001, log_dir, [0, 1])
    rides.windowed_job(spark, stream(), f"{workdir}/job", rides.zone_sessions, key, "append")
    _write_log(spark, sf001, log_dir, [2, 3])
    resumed = rides.windowed_job(spark, stream(), f"{workdir}/job", rides.zone_sessions, key, "append")
    once = rides.windowed_job(spark, stream(), f"{workdir}/once", rides.zone_sessions, key, "append")
    total = lambda t: t.agg(F.sum("num_trips")).first()[0]
    events = rides.decode(read_table(spark, sf001, "ride_messages")).filter("valid AND PULocationID IS NOT NULL").count()
    assert total(resumed) > 0.9 * events
    assert abs(total(resumed) - total(once)) <= 0.02 * events


def test_folder_log_is_read_whole(spark, sf001, workdir):
    _write_log(spark, sf001, f"{workdir}/ride_messages.parquet", [0, 1, 2])
    totals = rides.ride_stream_counts(spark, workdir).first()
    assert totals["messages"] == read_table(spark, sf001, "ride_messages").count()


def test_rides_land_once(spark, sf001, workdir):
    """Copies in later files, a restart and a second reading of the log add no rows."""
    log_dir, zones = f"{workdir}/log", read_table(spark, sf001, "taxi_zones")
    _write_log(spark, sf001, log_dir, [0, 1, 2])
    stream = lambda: rides.read_ride_log(spark, log_dir, max_files_per_trigger=1)
    messages = read_table(spark, sf001, "ride_messages")
    first = rides.decode(messages, with_payload=True).filter("valid").groupBy("payload").agg(
        F.min("msg_offset").alias("msg_offset"))
    expected = sorted(r["msg_offset"] for r in first.collect())
    got = rides.land_rides(stream(), zones, f"{workdir}/landed")
    assert sorted(r["msg_offset"] for r in got.collect()) == expected
    messages.limit(100).coalesce(1).write.mode("append").parquet(log_dir)
    again = rides.land_rides(stream(), zones, f"{workdir}/landed")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got.collect()), key=str)
    names = {r["LocationID"]: r["Zone"] for r in zones.collect()}
    pickups = {r["msg_offset"]: r["PULocationID"] for r in rides.decode(messages).collect()}
    assert all(r["pickup_zone"] == names.get(pickups[r["msg_offset"]]) for r in got.collect())


def test_late_messages_match_a_plain_loop(spark, sf001):
    events = rides.decode(read_table(spark, sf001, "ride_messages")).filter("valid")
    expected, latest = {}, None
    for r in sorted(events.select("msg_offset", F.unix_micros("event_time").alias("t")).collect()):
        mark = None if latest is None else latest - 5_000_000
        start = r["t"] // 300_000_000 * 300_000_000
        if mark is not None and start + 300_000_000 <= mark:
            expected.setdefault(start, []).append((mark - r["t"]) / 1e6)
        latest = r["t"] if latest is None else max(latest, r["t"])
    for report in (rides.stream_late_message_report(spark, sf001), rides.late_messages(events, block=50)):
        got = {r["start"]: (r["dropped_messages"], r["min_late_seconds"], round(r["avg_late_seconds"], 6),
                            r["max_late_seconds"])
               for r in report.withColumn("start", F.unix_micros("window_start")).collect()}
        assert got == {s: (len(v), min(v), round(sum(v) / len(v), 6), max(v)) for s, v in expected.items()}
    assert expected

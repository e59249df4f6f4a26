"""Streaming jobs: late events across controlled micro-batches, sessions,
restarts, quarantine, and the windowed jobs' bounds on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from oracle import duck
from pyspark.sql import functions as F

from fareline.streaming import jobs, messages
from fareline.streaming.messages import MESSAGE_SCHEMA, message_stream, read_messages, rides_events

EPOCH = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _write_batches(spark, folder, payloads_per_file, topic="rides", first=0):
    """One Parquet file per micro-batch, in order (messages made up for
    the test)."""
    os.makedirs(folder, exist_ok=True)
    offset = first * 1000
    for i, payloads in enumerate(payloads_per_file, start=first):
        rows = []
        for p in payloads:
            rows.append((topic, 0, offset, EPOCH + dt.timedelta(seconds=offset), p))
            offset += 1
        out = f"{folder}/part-{i:04d}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(f"{out}/{f}", (1_700_000_000 + i, 1_700_000_000 + i))
    return f"{folder}/part-*/*.parquet"


def _ride(second: int) -> str:
    ms = int((EPOCH + dt.timedelta(seconds=second)).timestamp() * 1000)
    return json.dumps({"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.0, "total_amount": 10.0,
                       "tpep_pickup_datetime": ms})


def _run_windows(spark, glob, watermark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rides = rides_events(message_stream(spark, glob, max_files_per_trigger=1))
    windows = jobs.zone_revenue_windows(rides, size="10 seconds", watermark=watermark)
    windows = windows.withColumn("window_date", F.to_date("window_start"))
    q = jobs.upsert_to_table(windows, f"{root}/sink", f"{root}/ckpt", f"w{abs(hash(root))}",
                             ["window_start", "PULocationID"], ["window_date"])
    jobs.run(q, None)
    out = spark.read.parquet(f"{root}/sink").collect()
    return {int((r.window_start.replace(tzinfo=dt.timezone.utc) if r.window_start.tzinfo is None else r.window_start)
                .timestamp() - EPOCH.timestamp()): r.num_trips for r in out}


def test_late_events_drop_and_correct(spark):
    folder = tempfile.mkdtemp(prefix="msgs-", dir="/tmp")
    glob = _write_batches(spark, folder, [[_ride(s)] for s in (7, 30, 4, 31, 3, 32)])
    corrected = _run_windows(spark, glob, None)
    assert corrected == {0: 3, 30: 3}
    dropped = _run_windows(spark, glob, "5 seconds")
    assert dropped[0] == 2 and dropped[30] == 3


def test_session_gap_edge(spark):
    t0 = dt.datetime(2024, 10, 1, 0, 0, 0)
    events = spark.createDataFrame([(7, t0), (7, t0 + dt.timedelta(minutes=5)),
                                    (7, t0 + dt.timedelta(minutes=10, seconds=1))],
                                   "PULocationID int, event_time timestamp")
    got = sorted((r.session_end.replace(tzinfo=None), r.trips_in_session)
                 for r in jobs.zone_sessions(events).collect())
    assert got == [(dt.datetime(2024, 10, 1, 0, 10, 0), 2), (dt.datetime(2024, 10, 1, 0, 15, 1), 1)]


def test_pass_through_restart_appends_once(spark):
    folder = tempfile.mkdtemp(prefix="msgs-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    glob = _write_batches(spark, folder, [[_ride(1), _ride(2)]])

    def run():
        rides = rides_events(message_stream(spark, glob)).select("PULocationID", "pickup_datetime")
        jobs.run(jobs.append_to_files(rides, f"{root}/sink", f"{root}/ckpt", f"p{abs(hash(root))}"), None)
        return spark.read.parquet(f"{root}/sink").count()

    assert run() == 2
    assert run() == 2
    _write_batches(spark, folder, [[_ride(5)]], first=1)
    assert run() == 3


def test_bad_messages_are_skipped(spark):
    # Made-up payloads: a valid ride, truncated JSON, a bare NaN, a NaN number.
    msgs = spark.createDataFrame([("rides", 0, i, EPOCH, p) for i, p in enumerate(
        [_ride(1), '{"PULocationID":1,"DOLoc', "NaN", '{"PULocationID":1,"trip_distance":NaN}', None])],
        MESSAGE_SCHEMA)
    assert rides_events(msgs).count() == 1
    assert [r.msg_offset for r in jobs.bad_messages(msgs).orderBy("msg_offset").collect()] == [1, 2, 3, 4]


def test_windowed_jobs_within_bounds(spark, sf_dir):
    con = duck(sf_dir)
    all_counts = dict(((r[0].replace(tzinfo=None), r[1]), r[2]) for r in con.sql(
        jobs._WELL_FORMED + """SELECT to_timestamp(floor(epoch(event_time) / 300) * 300)::TIMESTAMP, PULocationID,
        count(PULocationID) FROM green WHERE event_time IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r.window_start.replace(tzinfo=None), r.PULocationID): r.num_trips
           for r in jobs.stream_zone_counts_5min_job(spark, sf_dir).collect()}
    assert got and all(got[k] <= all_counts[k] for k in got)
    newest = max(k[0] for k in all_counts)
    closed = {k for k in all_counts if k[0] + dt.timedelta(minutes=5) <= newest - dt.timedelta(seconds=5)}
    assert closed <= set(got)


def test_sessions_and_slides_match_batch(spark, sf_dir):
    msgs = read_messages(spark, f"{sf_dir}/trip_messages.parquet")
    from fareline.streaming.messages import green_events

    batch_sessions = {(r.session_start, r.PULocationID): r.trips_in_session
                      for r in jobs.zone_sessions(green_events(msgs)).collect()}
    streamed = {(r.session_start, r.PULocationID): r.trips_in_session
                for r in jobs.stream_zone_sessions_job(spark, sf_dir).collect()}
    assert streamed and all(batch_sessions.get(k) == v for k, v in streamed.items())
    slides = jobs.stream_sliding_counts_job(spark, sf_dir).collect()
    batch_slides = {r.window_start: r.num_trips for r in jobs.sliding_counts(rides_events(msgs)).collect()}
    assert slides and all(batch_slides[r.window_start] == r.num_trips for r in slides)


def test_late_corrections_between_accepted_and_all(spark, sf_dir):
    msgs = read_messages(spark, f"{sf_dir}/trip_messages.parquet")
    all_counts = {(r.window_start, r.PULocationID): r.num_trips
                  for r in jobs.zone_revenue_windows(rides_events(msgs)).collect()}
    got = jobs.stream_late_corrections_job(spark, sf_dir).collect()
    assert got and all(r.num_trips <= all_counts[(r.window_start, r.PULocationID)] for r in got)


def test_hourly_tips_within_bounds(spark, sf_dir):
    msgs = read_messages(spark, f"{sf_dir}/trip_messages.parquet")
    from fareline.streaming.messages import green_events

    all_sums = {r.window_end: r.total_tip for r in jobs.hourly_tips(green_events(msgs)).collect()}
    got = jobs.stream_hourly_tips_job(spark, sf_dir).collect()
    assert got
    for r in got:
        assert abs(r.total_tip - all_sums[r.window_end]) <= 1e-6 * max(1.0, abs(all_sums[r.window_end]))
    newest = max(all_sums)
    assert {k for k in all_sums if k < newest} <= {r.window_end for r in got}


def test_continuous_trigger_keeps_running_until_stopped(spark, sf_dir):
    import time as _time

    jobs.stream_running_counts_job(spark, sf_dir, trigger="1 second")
    running = [q for q in spark.streams.active if q.name == "green_running_counts"]
    assert running
    query = running[0]
    deadline = _time.time() + 60
    while _time.time() < deadline and query.lastProgress is None:
        _time.sleep(0.5)
    query.processAllAvailable()
    query.stop()
    sink, _ = jobs._paths(spark, sf_dir, "green_running_counts")
    assert spark.read.parquet(sink).first().messages > 0


def test_broker_rows_read_as_messages(spark):
    rows = spark.sql("SELECT cast('k' AS binary) AS key, cast('{}' AS binary) AS value, 'rides' AS topic, 2 AS partition, "
                     "7L AS offset, timestamp'2024-01-01 00:00:00' AS timestamp, 0 AS timestampType")
    found = messages.from_broker(rows)
    assert found.columns == messages.MESSAGE_SCHEMA.fieldNames()
    assert tuple(found.first())[:3] == ("rides", 2, 7) and found.first()["payload"] == "{}"

"""Streams that start late, restart and leave gaps, and sums that follow late rides.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fareline.streaming import batches, gap, jobs
from fareline.streaming.messages import MESSAGE_SCHEMA, message_stream, read_messages, rides_events

DAY = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def land(spark, folder, offsets, arrival=None, at=0):
    """One file of rides; ride ``n`` has offset ``n``, and arrives and starts ``n`` hours into the day."""
    rows = []
    for n in offsets:
        pickup = int((DAY + dt.timedelta(hours=n)).timestamp() * 1000)
        body = json.dumps({"PULocationID": 1, "total_amount": 1.005, "tpep_pickup_datetime": pickup})
        rows.append(("rides", 0, n, arrival or DAY + dt.timedelta(hours=n), body))
    name = f"{folder}/part-{min(offsets)}-{at}"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(name)


def loaded(spark, sink):
    return sorted((r["msg_offset"], r["loaded_by"]) for r in gap.loaded_rides(spark, sink).collect())


def test_a_stream_from_the_latest_message_delivers_what_came_while_it_was_down(spark, tmp_path):
    topic, sink, checkpoint = f"{tmp_path}/t/*/*.parquet", f"{tmp_path}/sink", f"{tmp_path}/ckpt"
    land(spark, f"{tmp_path}/t", [1, 2])
    gap.stream_rides(spark, topic, sink, checkpoint, "late")
    assert loaded(spark, sink) == []
    land(spark, f"{tmp_path}/t", [3], arrival=dt.datetime.now(dt.timezone.utc))
    gap.stream_rides(spark, topic, sink, checkpoint, "late")
    gap.stream_rides(spark, topic, sink, checkpoint, "late", start_from="earliest")
    assert loaded(spark, sink) == [(3, "stream")]
    with pytest.raises(ValueError):
        message_stream(spark, topic, start_from="latest")


def test_a_gap_is_filled_once(spark, tmp_path):
    topic, sink = f"{tmp_path}/t/*/*.parquet", f"{tmp_path}/sink"
    land(spark, f"{tmp_path}/t", list(range(10)))
    hour = [DAY + dt.timedelta(hours=n) for n in range(11)]
    gap.stream_rides(spark, topic, sink, f"{tmp_path}/a", "before", start_from=hour[1], until=hour[4])
    gap.stream_rides(spark, topic, sink, f"{tmp_path}/b", "after", start_from=hour[7])
    messages = read_messages(spark, topic)
    wanted = [(n, "stream" if n < 4 or n > 6 else "backfill") for n in range(1, 10)]
    # The same range again, and one that reaches into what the streams have loaded.
    for start, end in ((4, 7), (4, 7), (2, 9)):
        gap.backfill_rides(spark, messages, sink, hour[start], hour[end])
        assert loaded(spark, sink) == wanted


def test_late_rides_correct_their_window_without_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 3)
    parts, sink = f"{tmp_path}/parts", f"{tmp_path}/sink"
    write = jobs.upsert_sums(parts, sink)
    for n, hours in enumerate([[1, 2], [2, 3], [1], [1, 3]]):
        land(spark, f"{tmp_path}/t{n}", hours)
        rides = rides_events(read_messages(spark, f"{tmp_path}/t{n}/*"))
        write(rides, n)
        write(rides, n)  # a repeated micro-batch
    found = {r["window_start"].hour: (r["num_trips"], r["total_revenue"]) for r in
             spark.read.parquet(sink).withColumn("window_start", F.col("window_start").cast("timestamp_ntz")).collect()}
    assert found == {1: (3, 3.015), 2: (2, 2.01), 3: (2, 2.01)}
    assert [os.path.basename(f) for f in batches.batch_folders(spark, parts, "stream")] == ["part=folded-2", "part=batch-3"]
    assert batches.read_batches(spark, parts, jobs.REVENUE_PARTS).agg(F.sum("num_trips")).first()[0] == 7


def test_revenue_windows_keep_no_streaming_state(spark, sf_dir):
    jobs.stream_zone_revenue_windows_job(spark, sf_dir)
    _, checkpoint = jobs._paths(spark, sf_dir, "rides_zone_revenue")
    assert not os.path.exists(f"{checkpoint.removeprefix('file:')}/state")

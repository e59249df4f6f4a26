"""Resends and silences over several micro-batches against plain versions.  All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fareline.sinks.tables import overwrite_folder, read_table
from fareline.streaming import rides

START = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def seconds(value):
    value = value if value.tzinfo else value.astimezone()
    return round((value - START).total_seconds())


@pytest.mark.parametrize("cuts", [[], [20, 70, 71]])
def test_a_resend_is_dropped_only_within_ten_minutes(spark, tmp_path, cuts):
    rng = random.Random(4)
    sent = sorted((rng.randrange(0, 9000), rng.choice([1, 2, None])) for _ in range(100)) + [(9600, 1), (10200, 1), (10801, 1), (10801, 1)]
    last, wanted = {}, []
    for t, zone in sent:
        if zone not in last or t - last[zone] > 600:
            wanted.append((t, zone))
        last[zone] = t
    # Messages of one instant are never in two micro-batches here.
    edges, found = [0, *cuts, len(sent)], []
    for n, (a, b) in enumerate(zip(edges, edges[1:])):
        batch = spark.createDataFrame([(z, None, 1.0, 2.0, START, at(t)) for t, z in sent[a:b]], rides.UNIQUE)
        before = rides._remembered(spark, str(tmp_path), n, rides.UNIQUE)
        found += [(seconds(r.arrival_time), r.PULocationID) for r in rides.without_resends(batch, before).collect()]
        overwrite_folder(rides.still_resendable(batch, before), f"{tmp_path}/{n}")
        assert spark.read.parquet(f"{tmp_path}/{n}").count() <= 3
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_silences_are_reported_and_later_get_their_end(spark, tmp_path):
    sink, memory = f"{tmp_path}/sink", f"{tmp_path}/memory"

    def run(n, pickups):
        batch = spark.createDataFrame([(z, None if t is None else at(t)) for z, t in pickups], "PULocationID int, pickup_datetime timestamp")
        for _ in range(2):  # a repeated micro-batch changes nothing
            rides.update_silences(batch, n, sink, memory)
        return {(r.PULocationID, seconds(r.last_pickup)): r.resumed_at and seconds(r.resumed_at) for r in read_table(spark, sink).collect()}

    # Zone 2 falls silent while only zone 1 has rides; its silence does not wait for its next ride.
    assert run(0, [(2, 0), (1, 0), (1, 1000), (1, 1000), (1, 2000), (None, 5), (1, None)]) == {(2, 0): None}
    # A late pickup is left out, a new one ends the silence.
    assert run(1, [(2, 500), (2, 2500), (1, 3000)]) == {(2, 0): 2500}
    assert run(2, [(1, 6000)]) == {(2, 0): 2500, (1, 3000): 6000, (2, 2500): None}


def test_stream_jobs_restart_without_new_rows(spark, sf_dir):
    for job in (rides.stream_unique_rides_job, rides.stream_silent_zones_job):
        first = job(spark, sf_dir).count()
        assert first == job(spark, sf_dir).count() > 0


def test_unique_rides_of_the_topic(spark, sf_dir):
    from fareline.streaming.messages import read_messages, rides_events
    sent = rides_events(read_messages(spark, f"{sf_dir}/trip_messages.parquet"), keep=("arrival_time",)).select(*rides.UNIQUE.fieldNames()).collect()
    last, wanted = {}, []
    for r in sorted(sent, key=lambda r: r.arrival_time):
        if r[:5] not in last or (r.arrival_time - last[r[:5]]).total_seconds() > 600:
            wanted.append(tuple(r))
        last[r[:5]] = r.arrival_time
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in rides.stream_unique_rides_job(spark, sf_dir).select(*rides.UNIQUE.fieldNames()).collect())

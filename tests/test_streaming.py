"""Streaming jobs over several delivery files, one micro-batch each, with a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from touchline.streaming import deliveries
from touchline.streaming.deliveries import StreamJob

SCHEMA = ("source_path string, delivered_at timestamp_ntz, id string, "
          "type struct<id: bigint, name: string>, team struct<id: bigint, name: string>, "
          "shot struct<outcome: struct<id: bigint, name: string>>")


def _row(path, at, eid, kind, team, goal=False):
    shot = {"outcome": {"id": 1, "name": "Goal" if goal else "Saved"}} if kind == "Shot" else None
    return (path, at, eid, {"id": 1, "name": kind}, {"id": team, "name": f"t{team}"}, shot)


T1 = dt.datetime(2024, 1, 1, 10, 5)
T2 = dt.datetime(2024, 1, 1, 10, 50)
T3 = dt.datetime(2024, 1, 1, 12, 0)

# Deliveries made up for the test: file 1 arrives, then file 2, then a new
# version of file 1 that drops a goal and adds another team's goal.
DELIVERIES = [
    [_row("data/events/1.json", T1, "a", "Shot", 10, True), _row("data/events/1.json", T1, "b", "Pass", 11),
     _row("data/events/1.json", T1, "b", "Pass", 11)],
    [_row("data/events/2.json", T2, "c", "Shot", 20, True), _row("data/events/2.json", T2, "d", "Own Goal For", 21)],
    [_row("data/events/1.json", T3, "a", "Shot", 10, False), _row("data/events/1.json", T3, "e", "Shot", 11, True)],
]


def _write_delivery(spark, folder, i):
    spark.createDataFrame(DELIVERIES[i], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    # Give each delivery file a distinct, increasing modification time.
    for name in os.listdir(folder):
        if name.endswith(".parquet") and not name.startswith("."):
            full = os.path.join(folder, name)
            if os.path.getmtime(full) > 2_000_000_000:
                continue
            os.utime(full, (2_000_000_000 + i, 2_000_000_000 + i))


def _job(root):
    return StreamJob(root + "/checkpoint", root + "/state")


def test_live_score_replaces_redelivered_file_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="touchline-stream-")
    src = root + "/deliveries"
    _write_delivery(spark, src, 0)
    _write_delivery(spark, src, 1)
    stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
    first = {(r["match_id"], r["team_id"]): r["goals"] for r in deliveries.live_scores(spark, stream, _job(root)).collect()}
    assert first == {(1, 10): 1, (1, 11): 0, (2, 20): 1, (2, 21): 1}
    _write_delivery(spark, src, 2)
    stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
    final = {(r["match_id"], r["team_id"]): r["goals"] for r in deliveries.live_scores(spark, stream, _job(root)).collect()}
    assert final == {(1, 10): 0, (1, 11): 1, (2, 20): 1, (2, 21): 1}
    # A restart with nothing new changes nothing.
    stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
    assert {(r["match_id"], r["team_id"]): r["goals"]
            for r in deliveries.live_scores(spark, stream, _job(root)).collect()} == final


def test_event_dedup_keeps_first_delivery(spark):
    root = tempfile.mkdtemp(prefix="touchline-stream-")
    src = root + "/deliveries"
    for i in range(3):
        _write_delivery(spark, src, i)
    stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
    rows = {(r["source_path"], r["id"]): (r["first_delivered"], r["type_name"])
            for r in deliveries.dedupe_event_stream(spark, stream, _job(root)).collect()}
    assert rows[("data/events/1.json", "a")] == (T1, "Shot")
    assert rows[("data/events/1.json", "e")] == (T3, "Shot")
    assert len(rows) == 5
    stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
    assert deliveries.dedupe_event_stream(spark, stream, _job(root)).count() == 5


def test_delivery_hour_counts(spark):
    root = tempfile.mkdtemp(prefix="touchline-stream-")
    src = root + "/deliveries"
    for i in range(3):
        _write_delivery(spark, src, i)
    stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
    got = {r["window_start"]: (r["window_end"], r["n_rows"], r["n_files"])
           for r in deliveries.count_delivery_hours(spark, stream, _job(root)).collect()}
    h10, h11, h12 = (dt.datetime(2024, 1, 1, h) for h in (10, 11, 12))
    assert got == {h10: (h11, 5, 2), h12: (dt.datetime(2024, 1, 1, 13), 2, 1)}
    complete = spark.read.parquet(root + "/state/complete").collect()
    # the end of the stream completes the last hour, and a further run without new files changes nothing
    assert sorted(r["window_start"] for r in complete) == [h10, h12]
    again = deliveries.count_delivery_hours(spark, deliveries.stream_source(spark, src), _job(root)).collect()
    assert {r["window_start"]: (r["window_end"], r["n_rows"], r["n_files"]) for r in again} == got
    assert sorted(spark.read.parquet(root + "/state/complete").collect()) == sorted(complete)


def test_event_dedup_of_deliveries_read_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="touchline-stream-")
    src = root + "/deliveries"
    # The new version of file 1 is read first, its first version in a later run.
    for i in (2, 0):
        spark.createDataFrame(DELIVERIES[i], SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = deliveries.stream_source(spark, src, max_files_per_trigger=1)
        rows = {r["id"]: r["first_delivered"] for r in deliveries.dedupe_event_stream(spark, stream, _job(root)).collect()}
    assert rows == {"a": T1, "b": T1, "e": T3}

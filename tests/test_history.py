"""Merging delay documents into the history is an idempotent upsert."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from headway.plans import history_jobs
from headway.sources.delay_store import decode_delay_docs, merge_delay_history, merge_into_history, read_history

# Delay documents made up for the test: a replay of the same content under a new id,
# a string line, a null delay and a hand-entered record without line and time.
DOCS = [
    ("a1", "tram", '{"vVehicleID":"31/5","busStopName":"Łąkowa Zachód","busStopID":"3107/02","line":31,'
                   '"timestamp":"2026-02-14T06:12:42.000Z","delay":412}'),
    ("a2", "tram", '{"vVehicleID":"31/5","busStopName":"Łąkowa Zachód","busStopID":"3107/02","line":31,'
                   '"timestamp":"2026-02-14T06:12:42.000Z","delay":398}'),
    ("a3", "tram", '{"vVehicleID":"31/5","busStopName":"Łąkowa Zachód","busStopID":"3107/02","line":"31",'
                   '"timestamp":"2026-02-14T06:12:43Z","delay":5}'),
    ("a4", "tram", '{"vVehicleID":"31/5","busStopName":"Łąkowa Zachód","busStopID":"3107/02","line":31,'
                   '"timestamp":"2026-02-14T06:12:44.000Z","delay":null}'),
    ("a5", "tram", '{"vVehicleID":"x","busStopName":"Ręczny wpis","busStopID":"0000/00","delay":77}'),
    ("a6", "bus", 'not json'),
]


def records(spark, rows):
    return decode_delay_docs(spark.createDataFrame(rows, "doc_id string, collection_name string, doc string"))


def table(df):
    return sorted(tuple(r) for r in df.select("collection_name", "vehicle_id", "event_ts", "line", "delay_s", "docs")
                  .fillna({"vehicle_id": "", "collection_name": ""}).collect())


def test_decode_reads_only_integer_lines_and_numeric_delays(spark):
    rows = {r.doc_id: r for r in records(spark, DOCS).collect()}
    assert rows["a1"].line == 31 and rows["a1"].delay_s == 412.0
    assert rows["a1"].event_ts == dt.datetime(2026, 2, 14, 6, 12, 42)
    assert rows["a3"].line is None and rows["a3"].event_ts == dt.datetime(2026, 2, 14, 6, 12, 43)
    assert rows["a4"].delay_s is None
    assert rows["a5"].line is None and rows["a5"].event_ts is None
    assert rows["a6"].vehicle_id is None


def test_replays_merge_into_one_key(spark):
    merged = {(r.event_ts, r.line): (r.delay_s, r.docs) for r in merge_delay_history(records(spark, DOCS)).collect()}
    assert merged[(dt.datetime(2026, 2, 14, 6, 12, 42), 31)] == (398.0, 2)
    assert merged[(dt.datetime(2026, 2, 14, 6, 12, 44), 31)] == (None, 1)


def test_merge_is_idempotent_and_order_free(spark):
    once = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    merge_into_history(spark, once, records(spark, DOCS))
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    merge_into_history(spark, split, records(spark, DOCS[3:]))
    merge_into_history(spark, split, records(spark, DOCS[:4]))
    merge_into_history(spark, split, records(spark, DOCS))
    assert table(read_history(spark, once)) == table(read_history(spark, split)) \
        == table(merge_delay_history(records(spark, DOCS)))


def test_merge_rewrites_only_touched_days(spark):
    import os

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    merge_into_history(spark, path, records(spark, DOCS))
    before = {d: os.listdir(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("day=")}
    later = [("b1", "tram", '{"vVehicleID":"31/5","busStopName":"Łąkowa Zachód","busStopID":"3107/02","line":31,'
                            '"timestamp":"2026-02-15T07:00:00.000Z","delay":12}')]
    merge_into_history(spark, path, records(spark, later))
    after = {d: os.listdir(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("day=")}
    assert set(after) == set(before) | {"day=2026-02-15"}
    for d in before:
        assert after[d] == before[d]


def test_partial_records_are_stored_but_absent_from_reports(spark):
    from headway.operators.reports import plausible_delays
    from headway.sources.delay_store import append_delays, read_delays

    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    full = spark.createDataFrame(
        [("tram", "31/5", "Łąkowa Zachód", "3107/02", 31, dt.datetime(2026, 2, 14, 6, 12, 42), 398.0)],
        "collection_name string, vehicle_id string, stop_name string, stop_id string, line bigint, "
        "event_ts timestamp, delay_s double")
    # A hand-entered record made up for the test: no line and no time.
    partial = spark.createDataFrame([("tram", "x", "Ręczny wpis", "0000/00", 77.0)],
                                    "collection_name string, vehicle_id string, stop_name string, stop_id string, "
                                    "delay_s double")
    append_delays(full, store)
    append_delays(partial, store)
    stored = read_delays(spark, store, "tram").withColumn("docs", F.lit(1))
    assert stored.count() == 2
    assert [r.vehicle_id for r in plausible_delays(stored).collect()] == ["31/5"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hand_entered_records_change_only_the_store(spark, data_root, folder):
    entries = spark.read.parquet(f"{data_root}/{folder}/manual_delays.parquet").count()
    changes = {r.report: r for r in history_jobs.append_delay_records(spark, f"{data_root}/{folder}").collect()}
    store = changes.pop("delay_records")
    assert store.rows_changed == store.rows_after - store.rows_before == entries > 0
    assert len(changes) == 13
    for r in changes.values():
        assert r.rows_changed == 0 and r.rows_before == r.rows_after, r

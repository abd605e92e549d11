"""Streaming behaviour: late pings against the watermark, restart from a checkpoint,
redelivered messages, and live tables readable by SQL."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from headway.operators import delays as dl
from headway.operators import matching
from headway.plans import stream_jobs
from headway.plans.stream_jobs import _late_writer, decode_delay_topic
from headway.session import sub_folders
from headway.sources.delay_store import read_delays
from headway.sources.positions import decode_positions, read_position_stream, usable_pings
from headway.streaming import jobs
from headway.streaming import replay as replay_module
from headway.streaming.replay import BATCHES, ArrivalReplay, slice_number, slices_per_batch
from headway.streaming.sinks import live_table, store_writer, to_delay_topic

MIDNIGHT = dt.datetime(2026, 2, 27)
ARRIVAL = dt.datetime(2026, 2, 27, 12, 0)
CALLS = "mode string, vehicle_id string, stop_name string, stop_id string, line bigint, stop_lat double, " \
        "stop_lon double, planned_ts timestamp"
MESSAGES = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key binary, msg_value binary"


def ping_rows(batches):
    """Messages of one tram waiting at one stop; batch ``b`` arrives in hour ``b``."""
    rows, offset = [], 0
    for b, seconds in enumerate(batches):
        for s in seconds:
            value = {"Lines": "1", "Lon": 21.0, "VehicleNumber": "9", "Lat": 52.2,
                     "Time": (MIDNIGHT + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), "Brigade": "1"}
            rows.append(("tram", 0, offset, ARRIVAL + dt.timedelta(hours=b, seconds=offset), b"1/1",
                         json.dumps(value).encode()))
            offset += 1
    return rows


def keyed_calls(spark):
    calls = spark.createDataFrame([("tram", "1/1", "S", "1/01", 1, 52.2, 21.0, MIDNIGHT)], CALLS)
    return matching.prepare_calls(calls)


def run_delay_stream(spark, replay, out, keyed, slices):
    stream = read_position_stream(spark, "parquet", replay.folder)
    delays = jobs.final_delays(jobs.matched_pings(stream, keyed, "tram"))

    def start():
        return [to_delay_topic(dl.encode_delay_messages(delays), path=f"{out}/topic")
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.run(start, slices)


def new_replay(spark, rows, folder):
    import os

    os.makedirs(folder, exist_ok=True)
    return ArrivalReplay(spark.createDataFrame(rows, MESSAGES), folder, slice_seconds=3600)


def emitted_seconds(spark, out):
    rows = decode_delay_topic(spark, f"{out}/topic", "tram").collect()
    return sorted(int((r.event_ts - MIDNIGHT).total_seconds()) for r in rows), rows


def test_late_pings_are_dropped_and_groups_emitted_once(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = new_replay(spark, ping_rows([[0, 100], [160], [10, 130, 200], [100, 140]]), f"{out}/input")
    assert len(replay) == 4
    run_delay_stream(spark, replay, out, keyed_calls(spark), None)
    seconds, rows = emitted_seconds(spark, out)
    # 10 arrives behind a watermark of 40 and is dropped; 160 and 200 stay in state
    # (the final watermark is 140). Between slices the watermark catches up with
    # the newest ping, so 100 and 140 of the last slice are at or below it and dropped.
    assert seconds == [0, 100, 130]
    assert sorted(r.delay_s for r in rows) == [0, 100, 130]


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_late_pings_are_those_behind_earlier_slices(spark, files_per_batch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = new_replay(spark, ping_rows([[0, 100], [160], [10, 130, 200], [100, 140]]), f"{out}/input")
    stream = read_position_stream(spark, "parquet", replay.folder, {"maxFilesPerTrigger": str(files_per_batch)})
    pings = usable_pings(decode_positions(stream)).withColumn("slice", slice_number())
    late = _late_writer(matching.match_nearest_call(pings, keyed_calls(spark), keep=("slice",)), f"{out}/side", 60)
    replay.drain(lambda: [late.option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()])
    rows = spark.read.parquet(f"{out}/side/late").collect()
    # The third slice drops what 100 has passed by a minute, the last one what 160 has.
    assert sorted((int((r.event_ts - MIDNIGHT).total_seconds()), r.slice) for r in rows) == [(10, 2), (100, 3)]


def test_number_of_micro_batches_does_not_grow_with_the_feed(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = ArrivalReplay(spark.createDataFrame(ping_rows([range(60)]), MESSAGES), f"{out}/input", slice_messages=2)
    assert len(replay) == 30
    stream = read_position_stream(spark, "parquet", replay.folder, slices_per_batch(len(replay)))
    seen = []
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: seen.append([r[0] for r in batch.select("kafka_offset").collect()]))
    replay.drain(lambda: [writer.option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()])
    assert len(seen) == BATCHES
    assert [o for batch in seen for o in sorted(batch)] == list(range(60))


def test_only_messages_of_divided_seconds_are_numbered(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(*row[:3], ARRIVAL + dt.timedelta(seconds=row[2] // 7), *row[4:]) for row in ping_rows([range(60)])]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{out}/messages")
    replay = ArrivalReplay(spark.read.parquet(f"{out}/messages"), f"{out}/input", slice_messages=10)
    # The feed itself is not shuffled, only the part that is numbered.
    assert replay._cut._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    replay.land(range(len(replay)))
    landed = (spark.read.parquet(f"{out}/input").groupBy("replay_slice")
              .agg(F.sort_array(F.collect_list("kafka_offset"))))
    assert {r[0]: r[1] for r in landed.collect()} == {i: list(range(10 * i, 10 * i + 10)) for i in range(6)}


@pytest.mark.parametrize("messages_per_partition, partitions", [(1000, 4), (10, 6), (1, 9)])
def test_state_partitions_suit_the_feed(spark, monkeypatch, messages_per_partition, partitions):
    monkeypatch.setattr(replay_module, "STATE_PARTITION_MESSAGES", messages_per_partition)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = ArrivalReplay(spark.createDataFrame(ping_rows([range(60)]), MESSAGES), f"{out}/input")
    counts = jobs.token_counts(read_position_stream(spark, "parquet", replay.folder))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        replay.drain(lambda: [live_table(spark, counts, "sized_counts", f"{out}/live", "complete")
                              .option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # One folder for each partition, and one for what describes the state.
    assert len([name for name in sub_folders(spark, f"{out}/cp/state/0") if name.isdigit()]) == partitions


def test_word_counts_keep_their_state_on_disk(spark, tmp_path, monkeypatch):
    data_dir, out = f"{tmp_path}/data", f"{tmp_path}/job"
    spark.createDataFrame(ping_rows([[1, 2], [3]]), MESSAGES).write.parquet(f"{data_dir}/ping_messages.parquet")
    monkeypatch.setattr(stream_jobs, "job_dir", lambda session, job: out)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    counts = {r["token"]: r["occurrences"] for r in stream_jobs.stream_word_counts(spark, data_dir).collect()}
    assert counts['21.0,'] == 3
    assert "RocksDBStateStoreProvider" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_planned_calls_are_not_collected_for_each_micro_batch(spark, capsys):
    calls = matching.prepare_planned_calls(
        spark.createDataFrame([("tram", "1/1", "S", "1/01", 1, 52.2, 21.0, MIDNIGHT)], CALLS)).limit(10)
    pairs = jobs.distances(spark.createDataFrame(ping_rows([[0, 0, 5]]), MESSAGES), calls)
    assert [(r.planned_ts, r.distance_m) for r in pairs.collect()] == [(MIDNIGHT, 0.0)] * 2
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_restart_neither_loses_nor_repeats_rows(spark):
    rows = ping_rows([[0, 30], [70, 75, 90], [130, 150], [200], [260, 300], [400]])
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_delay_stream(spark, new_replay(spark, rows, f"{whole}/input"), whole, keyed_calls(spark), None)
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = new_replay(spark, rows, f"{split}/input")
    run_delay_stream(spark, replay, split, keyed_calls(spark), range(0, 3))
    # A second application run: new plans and calls, the same checkpoint and input folder.
    run_delay_stream(spark, new_replay(spark, rows, f"{split}/input"), split, keyed_calls(spark), range(3, 6))
    got, _ = emitted_seconds(spark, split)
    want, _ = emitted_seconds(spark, whole)
    assert got == want
    assert len(got) == len(set(got))
    assert want == [0, 30, 70, 75, 90, 130, 150, 200, 260, 300]


def test_redelivered_messages_are_stored_once(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    delays = spark.createDataFrame(
        [("tram", "7/2", "Pętla", "1001/01", 7, dt.datetime(2026, 2, 27, 8, 2, 13), 120),
         ("tram", "7/2", "Pętla", "1001/01", 7, dt.datetime(2026, 2, 27, 8, 2, 14), 121)],
        "mode string, vehicle_id string, stop_name string, stop_id string, line bigint, event_ts timestamp, delay_s bigint")
    messages = dl.encode_delay_messages(delays).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    # The same messages delivered twice, as a broker may after a failed acknowledgement.
    messages.write.json(f"{out}/topic")
    messages.write.mode("append").json(f"{out}/topic")
    from headway.functions.clocks import parse_iso_utc
    from headway.functions.payload import DELAY_WIRE_SCHEMA

    v = F.from_json("value", DELAY_WIRE_SCHEMA)
    records = (spark.readStream.schema("key string, value string").json(f"{out}/topic")
               .select(F.lit("tram").alias("collection_name"), v["vVehicleID"].alias("vehicle_id"),
                       v["busStopName"].alias("stop_name"), v["busStopID"].alias("stop_id"), v["line"].alias("line"),
                       parse_iso_utc(v["timestamp"]).alias("event_ts"), v["delay"].alias("delay_s")))
    q = store_writer(records, f"{out}/store", "tram").option("checkpointLocation", f"{out}/cp") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    stored = read_delays(spark, f"{out}/store", "tram").collect()
    assert sorted((r.stop_name, r.event_ts, r.delay_s) for r in stored) == [
        ("Pętla", dt.datetime(2026, 2, 27, 8, 2, 13), 120.0), ("Pętla", dt.datetime(2026, 2, 27, 8, 2, 14), 121.0)]


def test_live_table_is_queryable_while_running(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = new_replay(spark, ping_rows([[0, 5], [10], [20]]), f"{out}/input")
    stream = read_position_stream(spark, "parquet", replay.folder)
    best = jobs.running_best_delays(jobs.matched_pings(stream, keyed_calls(spark)))

    def writer():
        return live_table(spark, best, "best_live_test", f"{out}/live", "update", dl.VISIT_KEY)

    writer()
    seen = []

    def start():
        seen.append(spark.sql("SELECT count(*) FROM best_live_test").first()[0])
        return [writer().option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start()]

    replay.run(start)
    final = spark.sql("SELECT vehicle_id, delay_s FROM best_live_test").collect()
    assert [(r.vehicle_id, r.delay_s) for r in final] == [("1/1", 0)]
    assert seen == [0, 1, 1]


def test_delay_stream_meets_the_exactness_rule(spark, data_root):
    """Over the landed feed: every delay group at or below the final watermark of its mode
    is emitted once with its batch value, except groups a late ping touched."""
    from pyspark.sql import Window

    from headway.plans import common
    from headway.plans.delay_jobs import compute_vehicle_delays
    from headway.plans.stream_jobs import stream_vehicle_delays
    from headway.sources.positions import decode_positions

    data_dir = f"{data_root}/sf0.01"
    common.session(spark)
    decoded = decode_positions(common.messages(spark, data_dir)).where(
        "vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL")
    pings = decoded.select(F.col("topic").alias("mode"), "vehicle_id", "lat", "lon",
                           F.date_trunc("second", "event_ts").alias("event_ts"),
                           "broker_ts", "kafka_partition", "kafka_offset")
    keyed = matching.prepare_calls(common.calls(spark, data_dir))
    matched = (matching.pings_by_cell(pings).join(keyed, matching.PROXIMITY_KEY)
               .where("abs(stop_lat - lat) < 0.00005 AND abs(stop_lon - lon) < 0.00005"))
    arrival = Window.partitionBy("mode").orderBy("broker_ts", "kafka_partition", "kafka_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    matched = matched.withColumn("newest_before", F.max("event_ts").over(arrival))
    key = list(dl.DELAY_KEY)
    touched = (matched.where(F.col("event_ts") < F.col("newest_before") - F.expr("INTERVAL 60 SECONDS"))
               .select(*key).distinct())
    final_wm = matched.groupBy("mode").agg((F.max("event_ts") - F.expr("INTERVAL 60 SECONDS")).alias("wm"))
    expected = compute_vehicle_delays(spark, data_dir).join(final_wm, "mode").where("event_ts <= wm").drop("wm")
    exact = expected.join(touched, key, "left_anti")

    got = stream_vehicle_delays(spark, data_dir).cache()
    assert got.count() == got.select(*key).distinct().count()
    assert exact.join(got, key, "left_anti").count() == 0
    assert exact.alias("e").join(got.alias("g"), key).where("e.delay_s <> g.delay_s").count() == 0
    assert got.join(expected, key, "left_anti").count() == 0
    assert expected.alias("e").join(got.alias("g"), key).where("g.delay_s < e.delay_s").count() == 0


def test_delay_streams_run_continuously_from_a_saved_timetable(spark):
    from headway.operators import timetable as tt

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    timetable = spark.createDataFrame([(1, "S", 52.2, 21.0, "00:00:00", "1/1", "1/01", "tram")],
                                      "line bigint, stop_name string, stop_lat double, stop_lon double, "
                                      "clock string, vehicle_id string, stop_id string, mode string")
    tt.write_timetable(timetable, f"{out}/timetable")
    spark.createDataFrame(ping_rows([[0, 30, 200]]), MESSAGES).write.parquet(f"{out}/input")
    queries = jobs.start_delay_streams(
        spark, f"{out}/timetable", ["2026-02-27"], f"{out}/checkpoints", source="parquet",
        source_path=f"{out}/input", sink="files", sink_root=f"{out}/topic", modes=("tram",),
        available_now=False, trigger_interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    rows = decode_delay_topic(spark, f"{out}/topic/tram", "tram").collect()
    # The watermark (200 - 60) has released the groups at 0 and 30 seconds.
    assert sorted((int((r.event_ts - MIDNIGHT).total_seconds()), r.delay_s) for r in rows) == [(0, 0), (30, 30)]


def test_snapshot_and_store_equal_batch_delays_on_odd_rows(spark, data_root):
    from compare import diff
    from headway.plans.delay_jobs import compute_vehicle_delays
    from headway.plans.stream_jobs import delay_snapshot, store_delays

    data_dir = f"{data_root}/odd"
    want = compute_vehicle_delays(spark, data_dir).collect()
    for job in (delay_snapshot, store_delays):
        extra, missing = diff(job(spark, data_dir).collect(), want)
        assert not extra and not missing, (job.__name__, list(extra)[:2], list(missing)[:2])

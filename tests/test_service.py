"""Planned against actual service, the live board, published snapshots and the delay service."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from headway import __main__ as command_line
from headway import serve
from headway.functions.api import is_usable, parse_envelope, unusable_reason
from headway.operators import adherence, profiling
from headway.plans import common, stream_jobs
from headway.sources import api_answers as api
from headway.sources.delay_store import read_history
from headway.streaming import jobs
from headway.streaming.replay import ArrivalReplay
from headway.streaming.sinks import read_snapshot

DAY = dt.datetime(2026, 2, 27)
CALLS = "mode string, vehicle_id string, line long, stop_id string, service_date date, planned_ts timestamp"
SIGHTINGS = "mode string, vehicle_id string, line long, stop_id string, event_ts timestamp"


def at(minute, second=0):
    return DAY + dt.timedelta(minutes=minute, seconds=second)


def kept_calls(spark, planned, seen):
    """Adherence of one tram line, from (vehicle, stop, minute) of calls and (vehicle, stop, minute, second) seen."""
    calls = [("tram", v, 1, s, DAY.date(), at(m)) for v, s, m in planned]
    rows = [("tram", v, 1, s, at(*t)) for v, s, *t in seen]
    return adherence.call_adherence(spark.createDataFrame(calls + calls[:1], CALLS),
                                    spark.createDataFrame(rows + rows[:1], SIGHTINGS))


def test_sightings_go_to_the_nearest_call(spark):
    out = kept_calls(spark, [("1/1", "a", 10), ("1/1", "a", 20), ("1/1", "b", 12), ("1/2", "a", 15)],
                     [("1/1", "a", 9, 30), ("1/1", "a", 15, 0), ("1/1", "a", 15, 1), ("1/2", "a", 40, 0)])
    got = {(r.vehicle_id, r.stop_id, r.planned_ts): (r.sightings, r.arrived_ts, r.left_ts, r.arrival_late_s,
                                                     r.departure_late_s) for r in out.collect()}
    assert got == {("1/1", "a", at(10)): (2, at(9, 30), at(15), -30, 300),  # a tie goes to the earlier call
                   ("1/1", "a", at(20)): (1, at(15, 1), at(15, 1), -299, -299),
                   ("1/1", "b", at(12)): (0, None, None, None, None),
                   ("1/2", "a", at(15)): (1, at(40), at(40), 1500, 1500)}


def test_gaps_between_vehicles_that_change_order(spark):
    planned = [("1/1", "a", 10), ("1/2", "a", 20), ("1/3", "a", 30), ("1/4", "a", 40), ("1/5", "a", 50)]
    seen = [("1/1", "a", 22), ("1/2", "a", 20), ("1/4", "a", 41), ("1/5", "a", 50)]  # 1/3 never came
    row, = adherence.headway_regularity(kept_calls(spark, planned, seen)).collect()
    assert tuple(row) == ("tram", 1, "a", 2, 600.0, (-120 + 540) / 2, (720 + 60) / 2)


def test_running_times_leave_out_gaps_in_the_sightings(spark):
    planned = [("1/1", "a", 10), ("1/1", "b", 14), ("1/1", "c", 20), ("1/1", "d", 25), ("1/2", "a", 30), ("1/2", "b", 34)]
    seen = [("1/1", "a", 10), ("1/1", "b", 15), ("1/1", "d", 27), ("1/2", "a", 31), ("1/2", "b", 34)]
    got = sorted(map(tuple, adherence.segment_run_times(kept_calls(spark, planned, seen)).collect()))
    assert got == [("tram", 1, "a", "b", 2, 240.0, 240.0)]


def test_answers_are_judged_by_their_whole_body(spark):
    # Deliberately broken bodies.
    want = {'{"result":[]}': "usable", '{"result":["x"]}': "usable", '{"result":[]} junk': "not_json",
            '{"result":[]}]': "not_json", '{"result":[': "not_json", "": "not_json", '{"result":"down"}': "no_result_list",
            '{"result":{}}': "no_result_list", "null": "no_result_list", "[1]": "no_result_list"}
    rows = spark.createDataFrame([(200, b) for b in want], "status int, body string")
    body, status = F.col("body"), F.col("status")
    got = rows.select("body", F.when(is_usable(status, body, parse_envelope(body)), "usable")
                      .otherwise(unusable_reason(status, body))).collect()
    assert dict(map(tuple, got)) == want


def test_requests_never_sent_are_outstanding(spark):
    needed = spark.createDataFrame([("1", "01"), ("2", "01"), ("3", "01"), (None, "01")], "stop_group string, stop_post string")
    answers = spark.createDataFrame([("1", "01", 500, ""), ("1", "01", 200, '{"result":[]}'), ("2", "01", 500, ""),
                                     ("4", "01", 429, ""), ("4", "01", 429, "")],
                                    "stop_group string, stop_post string, http_status int, body string")
    got = api.outstanding_requests(needed, answers, "line_responses", api.LINE_REQUEST).collect()
    assert sorted(map(tuple, got)) == [("line_responses", g, "01", n) for g, n in (("2", 1), ("3", 0), ("4", 2))]


def test_refused_calls_are_tried_again_after_a_pause(spark):
    calls = {}

    def fetch(url):
        calls.setdefault(url, []).append(time.monotonic())
        return (200, str(calls[url][1] - calls[url][0])) if len(calls[url]) == 2 else (429, "slow down")

    requests = spark.createDataFrame([(1, "u"), (2, "v")], "request_id long, url string").coalesce(1)
    rows = api.fetch_responses(requests, fetch=fetch, pause_s=0.3, per_second=20).collect()
    assert [r.http_status for r in rows] == [200, 200] and all(float(r.body) >= 0.3 for r in rows)


def test_every_partition_of_a_shuffle_is_listed(spark):
    df = spark.range(1000).withColumn("key", F.when(F.col("id") < 900, 7).otherwise(F.col("id")))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = {r.partition: r.rows for r in profiling.partition_sizes(df, ["key"]).collect()}
    want = {r[0]: r[1] for r in df.repartition(n, "key").groupBy(F.spark_partition_id()).count().collect()}
    assert got == {i: want.get(i, 0) for i in range(n)} and sum(got.values()) == 1000


def test_slices_of_a_replay_are_bounded_and_in_order(spark, data_root, tmp_path):
    messages = common.messages(spark, f"{data_root}/odd").limit(5000)
    replay = ArrivalReplay(messages, f"{tmp_path}/in", slice_messages=37)
    replay.land(range(len(replay)))
    landed = spark.read.parquet(f"{tmp_path}/in")
    parts = landed.groupBy("replay_slice").agg(F.count("*"), F.min("broker_ts"), F.max("broker_ts")).orderBy("replay_slice").collect()
    total = messages.count()
    assert [p[1] for p in parts] == [37] * (total // 37) + [total % 37] * (total % 37 > 0)
    assert all(a[3] <= b[2] for a, b in zip(parts, parts[1:]))


def test_readers_get_the_newest_complete_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, f"{tmp_path}/t")
    spark.range(3).write.parquet(f"{tmp_path}/t/version-9")
    spark.range(4).write.parquet(f"{tmp_path}/t/version-10")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{tmp_path}/t/version-11")
    assert read_snapshot(spark, f"{tmp_path}/t").count() == 4


@pytest.mark.parametrize("seed", [1, 2])
def test_board_does_not_depend_on_the_order_of_arrival(spark, data_root, seed, tmp_path):
    from headway.operators import matching
    from headway.plans.delay_jobs import compute_vehicle_delays
    from headway.sources.positions import decode_positions, read_position_stream

    data_dir = f"{data_root}/sf0.001"
    common.session(spark)
    messages = common.messages(spark, data_dir)
    messages.orderBy(F.rand(seed)).repartition(3).write.parquet(f"{tmp_path}/in")
    calls = matching.saved(matching.prepare_calls(common.calls(spark, data_dir)), f"{tmp_path}/calls")
    board = jobs.vehicle_board(read_position_stream(spark, "parquet", f"{tmp_path}/in"), calls)
    view = f"board_{random.randrange(10 ** 9)}"
    jobs_writer = stream_jobs.live_table(spark, board, view, f"{tmp_path}/live", "update", ["topic", "vehicle_id"])
    jobs_writer.option("checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start().awaitTermination()
    got = {(r.topic, r.vehicle_id): tuple(r)[2:] for r in spark.table(view).collect()}

    want = {}
    for p in decode_positions(messages).collect():
        if None not in (p.vehicle_id, p.lat, p.lon, p.event_ts):
            order = (p.event_ts, p.broker_ts, p.kafka_partition, p.kafka_offset)
            old = want.get((p.topic, p.vehicle_id))
            if old is None or order > old[0]:
                want[p.topic, p.vehicle_id] = (order, (p.event_ts, p.lat, p.lon))
    stops = {}
    for d in compute_vehicle_delays(spark, data_dir).collect():
        order = (-d.event_ts.timestamp(), d.delay_s, d.line, d.stop_id.encode(), d.stop_name.encode())
        old = stops.get((d.mode, d.vehicle_id))
        if old is None or order < old[0]:
            stops[d.mode, d.vehicle_id] = (order, (d.line, d.stop_id, d.stop_name, d.event_ts, d.delay_s))
    assert got == {k: (*v, *(stops[k][1] if k in stops else (None,) * 5)) for k, (_, v) in want.items()}


def test_a_second_start_of_the_service_changes_nothing(spark, data_root, tmp_path, capsys):
    data_dir, home = f"{data_root}/sf0.001", f"{tmp_path}/service"
    first = stream_jobs.run_delay_service(spark, data_dir, home).collect()
    stored = stream_jobs.merge_into_history(spark, f"{tmp_path}/stored",
                                            stream_jobs.decode_delay_docs(common.delay_docs(spark, data_dir)))
    published = stream_jobs.published_delays(spark, home)
    assert published.count() > 0 and len(first) >= max(stored.count(), published.count())
    key = ["collection_name", "vehicle_id", "stop_name", "stop_id", "line", "event_ts"]
    kept = {tuple(r[k] for k in key) for r in first}
    assert len(kept) == len(first)
    assert kept == {tuple(r[k] for k in key) for r in [
        *stored.collect(), *published.withColumnRenamed("mode", "collection_name").collect()]}

    docs = read_history(spark, f"{home}/history").agg(F.sum("docs")).first()[0]
    assert serve.main(["--timetable", f"{home}/timetable", "--history", f"{home}/history",
                       "--checkpoints", f"{home}/checkpoints", "--service-date", "2026-02-27", "--service-date",
                       "2026-02-28", "--source", "parquet", "--source-path", f"tram={home}/input/tram",
                       "--source-path", f"bus={home}/input/bus", "--sink", "files", "--sink-root",
                       f"{home}/delay_topic", "--once"]) == 0
    again = read_history(spark, f"{home}/history")
    assert sorted(map(str, again.drop("docs").collect())) == sorted(map(str, first))
    assert again.agg(F.sum("docs")).first()[0] == docs
    assert command_line.main(["most_punctual_stops", "--history", f"{home}/history"]) == 0
    assert "stop_name" in capsys.readouterr().out

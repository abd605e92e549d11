"""The whole chain on a hand-built network: import, match, delays, reports and distances."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import handmade as hm
from headway.operators import delays as dl
from headway.operators import matching, reports
from headway.operators import timetable as tt
from headway.sources.positions import decode_positions, usable_pings


@pytest.fixture(scope="module")
def imported(spark):
    stops = tt.stop_catalogue(hm.stop_answers(spark))
    stop_lines = tt.lines_per_stop(hm.line_answers(spark))
    departures = tt.departures_per_line(hm.departure_answers(spark))
    stops_lines = tt.join_stop_lines(stops, stop_lines)
    joined = tt.join_departures(stops_lines, departures)
    return stops, stop_lines, departures, stops_lines, joined


@pytest.fixture(scope="module")
def timetable(imported):
    return tt.build_timetable(imported[4])


@pytest.fixture(scope="module")
def matches(spark, timetable):
    calls = tt.anchor_calls(timetable, [hm.SERVICE_DATE])
    pings = usable_pings(decode_positions(hm.messages(spark)))
    return matching.match_stop_proximity(pings, matching.prepare_calls(calls))


@pytest.fixture(scope="module")
def history(matches):
    delays = dl.delay_per_ping(matches)
    return delays.select(F.col("mode").alias("collection_name"), "vehicle_id", "stop_name", "stop_id", "line",
                         "event_ts", F.col("delay_s").cast("double").alias("delay_s"))


def test_join_and_import_sizes(imported, timetable):
    assert imported[3].count() == 10
    assert imported[4].count() == 11
    modes = sorted(r.mode for r in timetable.collect())
    assert modes == ["bus", "tram", "tram", "tram", "tram"]


def test_rejects_and_kept_rows_partition_the_join(imported):
    joined = imported[4]
    rejects = tt.timetable_rejects(joined)
    kept = tt.build_timetable(joined)
    assert rejects.count() + kept.count() == joined.count()
    reasons = sorted((r.line_label or "", r.reason) for r in rejects.collect())
    assert ("12A", "incomplete") in reasons and ("N71", "line_label") in reasons
    assert ("8", "incomplete") in reasons and ("", "line_label") in reasons


def test_stage_counts(spark, imported):
    counts = {r.stage: r.row_count for r in tt.import_stage_counts(*imported[:3], imported[4]).collect()}
    assert counts["joined"] == 11 and counts["timetable"] == 5
    assert counts["tram"] + counts["bus"] == counts["timetable"] <= counts["filtered"] <= counts["joined"]


def test_match_and_delay_counts(matches):
    assert matches.count() == 12
    assert dl.delay_per_ping(matches).count() == 7


def test_best_delay_per_stop(matches):
    got = {(r.vehicle_id, r.stop_id): r.delay_s for r in dl.best_delay_per_stop(matches).collect()}
    assert got == {("7/2", "1001/01"): 30, ("7/2", "1001/02"): 60, ("7/2", "1002/01"): 90, ("100/1", "1002/01"): 0}


def test_reports(history):
    plausible = reports.plausible_delays(history)
    by_stop = {(r.mode, r.stop_name): r.avg_delay_s for r in reports.avg_delay_by_stop(plausible).collect()}
    assert by_stop == {("tram", "Alpha"): 45.0, ("tram", "Beta"): 90.0, ("bus", "Beta"): 0.0}
    lines = {(r.mode, r.line): r.avg_delay_s for r in reports.rank_lines(plausible).collect()}
    assert lines[("tram", 7)] == 90.0
    hours = [(r.hour, r.avg_delay_s) for r in reports.avg_delay_by_hour(plausible).where("mode = 'tram'").collect()]
    assert hours == [(0, 90.0), (8, 90.0), (9, 30.0)]
    minima = [(r.mode, r.stop_name, r.avg_delay_s) for r in reports.avg_of_instant_minima(plausible).collect()]
    assert ("tram", None, 90.0) in minima
    worst = [r.delay_s for r in reports.worst_delays_on_line(history, 7, 10).collect()]
    assert worst == [22200.0, 150.0, 120.0, 90.0, 60.0, 30.0]


def test_strict_report_bounds_leave_line_100_out(spark, history):
    plausible = reports.plausible_delays(history, strict_bus_bound=True)
    assert plausible.where("mode = 'bus'").count() == 0
    # A line-100 record filed as a tram stays out too.
    filed_as_tram = history.where("line = 100").withColumn("collection_name", F.lit("tram"))
    assert reports.plausible_delays(filed_as_tram, strict_bus_bound=True).count() == 0
    assert reports.plausible_delays(history).where("mode = 'bus'").count() == 1


def test_distance_at_planned_time(spark, timetable):
    calls = tt.anchor_calls(timetable, [hm.SERVICE_DATE])
    pings = usable_pings(decode_positions(hm.messages(spark)))
    pairs = dl.with_distance(matching.match_planned_time(pings, matching.prepare_planned_calls(calls)))
    got = sorted((r.vehicle_id, round(r.distance_m, 3)) for r in pairs.collect())
    assert got == [("100/1", 0.0), ("7/2", 33.396)]


def test_planned_instants(spark, timetable):
    calls = tt.anchor_calls(timetable, [hm.SERVICE_DATE])
    got = sorted(r.planned_ts for r in calls.collect())
    assert got[-2:] == [dt.datetime(2024, 3, 1, 0, 10), dt.datetime(2024, 3, 1, 1, 5)]


def test_unvisited_stops_of_reporting_vehicles(spark, timetable):
    decoded = decode_positions(hm.messages(spark))
    # Leave out every ping sent near Beta: 7/2 still reports elsewhere, 100/1 no longer reports.
    elsewhere = decoded.where(F.col("lat") < 52.205)
    calls = tt.anchor_calls(timetable, [hm.SERVICE_DATE])
    matches = matching.match_stop_proximity(usable_pings(elsewhere), matching.prepare_calls(calls))
    reporting = elsewhere.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    got = [tuple(r) for r in dl.unvisited_stops(timetable, reporting, matches).collect()]
    assert got == [("tram", "7/2", "1002/01", "Beta")]


def test_delays_are_non_negative_and_unchanged_by_repeated_messages(spark, timetable):
    calls = matching.prepare_calls(tt.anchor_calls(timetable, [hm.SERVICE_DATE]))
    once = hm.messages(spark)
    twice = once.unionByName(once)
    rows = {}
    for label, msgs in (("once", once), ("twice", twice)):
        delays = dl.delay_per_ping(matching.match_stop_proximity(usable_pings(decode_positions(msgs)), calls))
        rows[label] = sorted(tuple(r) for r in delays.collect())
    assert rows["once"] == rows["twice"]
    assert all(r[-1] >= 0 for r in rows["once"])


def test_published_messages_round_trip(spark, matches):
    from headway.functions.clocks import parse_iso_utc
    from headway.functions.payload import DELAY_WIRE_SCHEMA

    delays = dl.delay_per_ping(matches)
    v = F.from_json("msg_value", DELAY_WIRE_SCHEMA)
    back = dl.encode_delay_messages(delays).select(
        "mode", v["vVehicleID"].alias("vehicle_id"), v["busStopName"].alias("stop_name"),
        v["busStopID"].alias("stop_id"), v["line"].alias("line"), parse_iso_utc(v["timestamp"]).alias("event_ts"),
        v["delay"].cast("bigint").alias("delay_s"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in delays.collect())

"""Import rules on dirty answers: retries, broken bodies, repeated keys and odd values."""

import datetime as dt
import unicodedata

from headway.operators import timetable as tt
from handmade import envelope

T0 = dt.datetime(2026, 2, 26, 21, 0, 0)
STOPS = "response_id long, page int, fetched_at timestamp, http_status int, body string"
LINES = "response_id long, stop_group string, stop_post string, fetched_at timestamp, http_status int, body string"
DEPS = ("response_id long, stop_group string, stop_post string, line_label string, fetched_at timestamp, "
        "http_status int, body string")

NAME = "Pętla Źródlana"


def stop(group, post, name, lat, lon, *extra):
    rec = [("zespol", group), ("slupek", post), ("nazwa_zespolu", name), ("szer_geo", lat), ("dlug_geo", lon)]
    return rec + list(extra)


def test_catalogue_uses_latest_usable_answer_and_keeps_values_as_given(spark):
    decomposed = unicodedata.normalize("NFD", NAME)
    good = envelope([
        stop("1000", "01", NAME, "52.08", "20.75", ("kierunek", "Centrum")),
        stop("1000", "02", NAME + " ", "null", "20.75"),
        stop("1001", "01", decomposed, "52.1", "20.7", ("kierunek", "A"), ("kierunek", "B")),
    ])
    older = envelope([stop("9999", "01", "Stara", "1", "1")])
    # Answers made up for the test: an older usable page, a rate-limited retry and a truncated body.
    answers = spark.createDataFrame([
        (1, 1, T0, 200, older),
        (2, 1, T0 + dt.timedelta(seconds=1), 429, '{"error":"rate limit exceeded"}'),
        (3, 1, T0 + dt.timedelta(seconds=2), 200, good),
        (4, 1, T0 + dt.timedelta(seconds=3), 200, good[:40]),
    ], STOPS)
    rows = [tuple(r) for r in tt.stop_catalogue(answers).orderBy("stop_group", "stop_post").collect()]
    assert rows == [("1000", "01", NAME, "52.08", "20.75", "Centrum"),
                    ("1000", "02", NAME + " ", "null", "20.75", None),
                    ("1001", "01", decomposed, "52.1", "20.7", "B")]
    assert tt.stops_named(tt.stop_catalogue(answers), NAME).count() == 1
    bad = {r.response_id: (r.reason, r.retried) for r in tt.bad_responses(
        answers, spark.createDataFrame([], LINES), spark.createDataFrame([], DEPS)).collect()}
    assert bad == {2: ("status", True), 4: ("not_json", False)}


def test_labels_clocks_and_coordinates_decide_what_the_timetable_keeps(spark):
    stops = spark.createDataFrame([
        ("1000", "01", "A", "52.1", "20.7", None),
        ("1000", "02", "B", "null", "20.7", None),
        ("1000", "03", "C", "52.1", "20.7", None),
    ], "stop_group string, stop_post string, stop_name string, stop_lat_text string, stop_lon_text string, "
       "direction string")
    lines = spark.createDataFrame([("1000", "01", x) for x in ["17", "54A", "N17", "Z-13", "589"]]
                                  + [("1000", "02", "17"), ("1000", "03", "99999999999999999999")],
                                  "stop_group string, stop_post string, line_label string")
    deps = spark.createDataFrame([
        ("1000", "01", "17", "1", "05:04:00"), ("1000", "01", "17", "1", "05:04:00"),
        ("1000", "01", "17", None, "06:00:00"), ("1000", "01", "17", "2", "bad"),
        ("1000", "01", "54A", "1", "07:00:00"), ("1000", "01", "N17", "1", "24:10:00"),
        ("1000", "01", "Z-13", "1", "08:00:00"), ("1000", "01", "589", "3", "25:59:00"),
        ("1000", "02", "17", "1", "09:00:00"), ("1000", "03", "99999999999999999999", "1", "10:00:00"),
    ], "stop_group string, stop_post string, line_label string, brigade string, clock string")
    joined = tt.join_departures(tt.join_stop_lines(stops, lines), deps)
    kept = sorted((r.line, r.clock, r.vehicle_id, r.mode) for r in tt.build_timetable(joined).collect())
    # Repeated rows stay and a malformed clock stays; the anchoring step drops it later.
    assert kept == [(17, "05:04:00", "17/1", "tram"), (17, "05:04:00", "17/1", "tram"),
                    (17, "bad", "17/2", "tram"), (589, "25:59:00", "589/3", "bus")]
    reasons = sorted((r.line_label, r.reason) for r in tt.timetable_rejects(joined).collect())
    assert reasons == [("17", "coordinates"), ("17", "incomplete"), ("54A", "incomplete"),
                       ("99999999999999999999", "incomplete"), ("N17", "line_label"), ("Z-13", "line_label")]
    calls = tt.anchor_calls(tt.build_timetable(joined), ["2026-02-28"])
    assert sorted(r.planned_ts for r in calls.collect())[-1] == dt.datetime(2026, 3, 1, 1, 59)
    assert calls.count() == 3


def test_calls_are_built_where_the_departures_are(spark, capsys):
    # Made-up rows, few enough for Spark to send either side to every task.
    stops = spark.createDataFrame([("1", "01", "S", "52.1", "20.7", "A", "17")], tt.STOPS_WITH_LINES_COLUMNS)
    departures = spark.createDataFrame([("1", "01", "17", "1", "05:00:00")], [*tt.STOP_LINE_KEY, "brigade", "clock"])
    timetable = tt.build_timetable(tt.join_departures(stops.limit(10), departures.limit(10)))
    timetable.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [r["vehicle_id"] for r in timetable.collect()] == ["17/1"]


def test_each_value_of_an_answer_is_looked_up_once(spark):
    deps = tt.departures_per_line(spark.createDataFrame([], DEPS))
    calls = tt.anchor_calls(deps.selectExpr(
        "1L AS line", "'S' AS stop_name", "1D AS stop_lat", "1D AS stop_lon", "clock", "brigade AS vehicle_id",
        "'1/01' AS stop_id", "'tram' AS mode").where("vehicle_id IS NOT NULL"), ["2026-02-27", "2026-02-28"])
    plan = calls._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("= czas") == plan.count("= brygada") == 1

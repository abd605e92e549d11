"""Hand cases for the column functions: clocks, distance, ids, payloads, envelope, tokens."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions.api import ENVELOPE, is_usable, parse_envelope, record_value, unusable_reason
from headway.functions.clocks import anchor_clock, clock_seconds, deviation_seconds, parse_iso_utc
from headway.functions.geo import haversine_m
from headway.functions.ids import composite_id
from headway.functions.payload import is_json_object, parse_ping_payload, ping_time, tokens


def test_anchor_clock_rolls_past_midnight_and_month_ends(spark):
    rows = [("2024-02-29", "24:10:00"), ("2021-12-31", "25:05:00"), ("2021-06-30", "27:00:00"),
            ("2026-02-28", "24:10:00"), ("2026-02-27", "08:00:00"), ("2026-02-27", "bad"),
            ("2026-02-27", "8:5:00"), ("2026-02-27", "08:60:00"), ("2026-02-27", None), ("2026-02-27", "")]
    df = spark.createDataFrame(rows, "d string, clock string")
    got = [r[0] for r in df.select(anchor_clock(F.to_date("d"), F.col("clock"))).collect()]
    assert got == [dt.datetime(2024, 3, 1, 0, 10), dt.datetime(2022, 1, 1, 1, 5), dt.datetime(2021, 7, 1, 3, 0),
                   dt.datetime(2026, 3, 1, 0, 10), dt.datetime(2026, 2, 27, 8, 0), None, None, None, None, None]


def test_clock_seconds_accepts_any_hour_digits(spark):
    df = spark.createDataFrame([("5:04:00",), ("123:00:01",), ("05:04",)], "c string")
    assert [r[0] for r in df.select(clock_seconds(F.col("c"))).collect()] == [18240, 442801, None]


def test_deviation_is_absolute_and_exact_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 27, 10, 15, 7), dt.datetime(2026, 2, 27, 5, 2, 0)),
                                (dt.datetime(2026, 2, 27, 18, 0, 0), dt.datetime(2026, 2, 27, 18, 2, 0))],
                               "e timestamp, p timestamp")
    assert [r[0] for r in df.select(deviation_seconds(F.col("e"), F.col("p"))).collect()] == [18787, 120]
    # A single-precision epoch moves in 128-second steps at these dates.
    rounded = df.select(deviation_seconds(F.col("e"), F.col("p"), float32_ping_epoch=True)).first()[0]
    assert rounded == 18744


def test_haversine_known_distances_and_symmetry(spark):
    df = spark.createDataFrame([(52.11005, 21.30001, 52.11000, 21.30001), (0.0, 0.0, 0.0, 1.0),
                                (52.2, 21.0, 52.2, 21.0)], "a double, b double, c double, d double")
    fwd = [r[0] for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    back = [r[0] for r in df.select(haversine_m(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).collect()]
    assert fwd[0] == pytest.approx(5.566, abs=1e-3)
    assert fwd[1] == pytest.approx(111319.491, abs=1e-3)
    assert fwd[2] == 0.0
    assert fwd == pytest.approx(back, rel=1e-12)


def test_composite_id_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("7", "2"), ("7", None), (None, "01")], "a string, b string")
    assert [r[0] for r in df.select(composite_id(F.col("a"), F.col("b"))).collect()] == ["7/2", None, None]


def test_ping_payload_parsing(spark):
    # Payloads made up for the test, including broken and mistyped ones.
    rows = ['{"Lines":"17","Lon":21.0,"VehicleNumber":"1","Time":"2026-02-27 04:46:39","Lat":52.1,"Brigade":"1"}',
            '{oops', '{"Lat":52.1,"Lon":"21.0","Time":"soon"}', '[1,2]', '"text"', '{}', '',
            '{"Lat":"NaN","Lon":21,"Time":"2026-02-27T04:46:39"}']
    df = spark.createDataFrame([(r,) for r in rows], "v string").select(
        "v", parse_ping_payload(F.col("v")).alias("p"))
    out = df.select(is_json_object(F.col("v"), F.col("p")).alias("obj"), F.col("p.Lat").alias("lat"),
                    F.col("p.Lon").alias("lon"), ping_time(F.col("p")).alias("ts")).collect()
    assert [r.obj for r in out] == [True, False, True, False, False, True, False, True]
    assert (out[0].lat, out[0].lon, out[0].ts) == (52.1, 21.0, dt.datetime(2026, 2, 27, 4, 46, 39))
    assert (out[2].lat, out[2].lon, out[2].ts) == (52.1, None, None)
    assert (out[7].lat, out[7].lon, out[7].ts) == (None, 21.0, None)


def test_iso_timestamps_with_and_without_milliseconds(spark):
    df = spark.createDataFrame([("2026-02-13T05:04:44.000Z",), ("2026-02-13T05:04:44Z",),
                                ("2026-02-13 05:04:44",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_iso_utc(F.col("t"))).collect()] == [
        dt.datetime(2026, 2, 13, 5, 4, 44), dt.datetime(2026, 2, 13, 5, 4, 44), None, None]


def test_hour_of_written_time_in_utc_session(spark):
    df = spark.createDataFrame([("2026-02-14T23:05:09.000Z",)], "t string")
    assert df.select(F.hour(parse_iso_utc(F.col("t")))).first()[0] == 23


def test_envelope_last_value_wins_and_missing_key_is_null(spark):
    body = '{"result":[{"values":[{"value":"1","key":"a"},{"value":"2","key":"a"}]},{"values":[]}]}'
    df = spark.createDataFrame([(body,)], "b string").select(F.explode(parse_envelope(F.col("b"))["result"]).alias("r"))
    assert [(r[0], r[1]) for r in df.select(record_value(F.col("r.values"), "a"),
                                            record_value(F.col("r.values"), "z")).collect()] == [("2", None), (None, None)]


def test_unusable_answers_and_reasons(spark):
    # Answers made up for the test.
    rows = [(200, '{"result":"bad call"}'), (200, '{"result":[]}'), (500, '{"result":[]}'),
            (200, '<html>'), (200, ''), (200, '{"error":"x"}'), (200, '{"result":[{"values":[')]
    df = spark.createDataFrame(rows, "s int, b string").select(
        "s", "b", is_usable(F.col("s"), F.col("b"), parse_envelope(F.col("b"))).alias("ok"),
        unusable_reason(F.col("s"), F.col("b")).alias("why"))
    got = [(r.ok, r.why if not r.ok else None) for r in df.collect()]
    assert got == [(False, "no_result_list"), (True, None), (False, "status"), (False, "not_json"),
                   (False, "not_json"), (False, "no_result_list"), (False, "not_json")]


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("a  b",), ("",), (" x ",)], "t string")
    assert [r[0] for r in df.select(tokens(F.col("t"))).collect()] == [["a", "", "b"], [""], ["", "x", ""]]


def test_envelope_schema_is_declared():
    assert ENVELOPE.simpleString().startswith("struct<result:array<struct<values:array")


def test_odd_numbers_and_clocks_become_null(spark):
    from headway.functions.clocks import anchor_clock
    from headway.operators.timetable import decimal_number

    rows = spark.createDataFrame([("52.1",), ("-0.5",), ("52.1d",), ("NaN",), ("null",), (None,)], "t string")
    assert [r[0] for r in rows.select(decimal_number(F.col("t"))).collect()] == [52.1, -0.5, None, None, None, None]
    clocks = spark.createDataFrame([("99999999999999:00:00",), ("10:00:00\n",), ("25:00:00",)], "c string")
    got = [r[0] for r in clocks.select(anchor_clock(F.lit("2026-02-27").cast("date"), F.col("c"))).collect()]
    assert got[:2] == [None, None] and str(got[2]) == "2026-02-28 01:00:00"

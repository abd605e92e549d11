"""Column functions against plain-Python versions on generated inputs."""

import datetime as dt
import json
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from headway.functions.api import parse_envelope, record_value
from headway.functions.clocks import anchor_clock, clock_seconds

CLOCK = re.compile(r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$")


def python_seconds(clock):
    m = CLOCK.match(clock) if clock is not None else None
    if not m:
        return None
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(3))


clocks = st.one_of(
    st.builds(lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}", st.integers(0, 40), st.integers(0, 59), st.integers(0, 59)),
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", st.integers(0, 200), st.integers(0, 99), st.integers(0, 99)),
    st.text(alphabet="0123456789: ab", max_size=9),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(clocks, min_size=1, max_size=40), st.dates(dt.date(2020, 1, 1), dt.date(2030, 12, 31)))
def test_clocks_match_a_plain_parser(spark, values, day):
    df = spark.createDataFrame([(v,) for v in values], "c string").select(
        "c", clock_seconds(F.col("c")).alias("s"), anchor_clock(F.lit(day), F.col("c")).alias("t"))
    for row in df.collect():
        want = python_seconds(row.c)
        assert row.s == want
        midnight = dt.datetime.combine(day, dt.time())
        assert row.t == (None if want is None else midnight + dt.timedelta(seconds=want))


keys = st.sampled_from(["zespol", "slupek", "linia", "czas", "Zespol", "zespol "])
pairs = st.lists(st.tuples(keys, st.text(max_size=6)), max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=8))
def test_record_lookup_keeps_the_last_exact_key(spark, records):
    body = json.dumps({"result": [{"values": [{"value": v, "key": k} for k, v in rec]} for rec in records]})
    df = (spark.createDataFrame([(body,)], "b string")
          .select(F.posexplode(parse_envelope(F.col("b"))["result"]).alias("i", "r"))
          .select("i", record_value(F.col("r.values"), "zespol").alias("v")))
    got = {row.i: row.v for row in df.collect()}
    for i, rec in enumerate(records):
        matching = [v for k, v in rec if k == "zespol"]
        assert got[i] == (matching[-1] if matching else None)

"""The cell-keyed proximity join equals a brute-force scan of all pairs, and stays a hash join."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from headway.functions.geo import STOP_TOLERANCE_DEG
from headway.operators import matching

CALLS = "mode string, vehicle_id string, stop_name string, stop_id string, line bigint, stop_lat double, " \
        "stop_lon double, planned_ts timestamp"
PINGS = "mode string, vehicle_id string, lat double, lon double, event_ts timestamp"


def brute_force(pings, calls, tol=STOP_TOLERANCE_DEG):
    out = []
    for p in pings:
        for c in calls:
            if p[0] == c[0] and p[1] == c[1] and abs(c[5] - p[2]) < tol and abs(c[6] - p[3]) < tol:
                out.append((p[1], c[3], p[4], c[7]))
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_cell_join_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 2, 27, 8, 0, 0)
    stops = [(52.2 + rnd.randint(0, 40) * 0.00003, 21.0 + rnd.randint(0, 40) * 0.00003) for _ in range(6)]
    calls = [("tram", f"{rnd.randint(1, 2)}/1", "S", f"{i}/01", 1, la, lo, base + dt.timedelta(minutes=i))
             for i, (la, lo) in enumerate(stops)]
    pings = []
    for i in range(60):
        la, lo = rnd.choice(stops)
        # Offsets around the box edge, both inside and outside it.
        la += rnd.choice([-1, 1]) * rnd.choice([0, 0.00001, 0.0000499, 0.00005, 0.0000501, 0.00009])
        lo += rnd.choice([-1, 1]) * rnd.choice([0, 0.00002, 0.0000499, 0.00005, 0.00011])
        pings.append((rnd.choice(["tram", "bus"]), f"{rnd.randint(1, 2)}/1", la, lo, base + dt.timedelta(seconds=i)))
    got = matching.match_stop_proximity(spark.createDataFrame(pings, PINGS),
                                        matching.prepare_calls(spark.createDataFrame(calls, CALLS)))
    rows = sorted((r.vehicle_id, r.stop_id, r.event_ts, r.planned_ts) for r in got.collect())
    assert rows == brute_force(pings, calls)


def test_proximity_plan_is_an_equi_join_without_python(spark):
    calls = spark.createDataFrame([("tram", "1/1", "S", "1/01", 1, 52.2, 21.0, dt.datetime(2026, 2, 27))], CALLS)
    pings = spark.createDataFrame([("tram", "1/1", 52.2, 21.0, dt.datetime(2026, 2, 27))], PINGS)
    plan = matching.match_stop_proximity(pings, matching.prepare_calls(calls))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_nearest_call_equals_the_smallest_gap_of_all_pairs(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 2, 27, 8, 0, 0)
    calls = [("tram", "1/1", "S", f"{i % 3}/01", 1, 52.2 + i % 3 * 0.00003, 21.0,
              base + dt.timedelta(seconds=rnd.randint(0, 5000))) for i in range(30)]
    pings = [("tram", "1/1", 52.2 + rnd.choice([0, 0.00002, 0.00006]), 21.0, base + dt.timedelta(seconds=97 * i))
             for i in range(40)]
    prepared = matching.prepare_calls(spark.createDataFrame(calls, CALLS))
    got = matching.match_nearest_call(spark.createDataFrame(pings, PINGS), prepared)
    gaps = {}
    for _, stop, event, planned in brute_force(pings, calls):
        gap = abs((event - planned).total_seconds())
        gaps[stop, event] = min(gap, gaps.get((stop, event), gap))
    assert {(r.stop_id, r.event_ts): r.deviation_s for r in got.collect()} == gaps
    assert got.count() == len(gaps)


def test_results_follow_a_changed_table_within_one_session(spark, data_root, tmp_path):
    """No frame may keep an old copy of the landed answers."""
    from headway.plans import delay_jobs

    for name in ("stop_responses", "line_responses", "departure_responses", "ping_messages"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = delay_jobs.best_delay_per_stop(spark, str(tmp_path)).count()
    answers = spark.read.parquet(f"{data_root}/sf0.001/departure_responses.parquet")
    answers.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/departure_responses.parquet")
    after = delay_jobs.best_delay_per_stop(spark, str(tmp_path)).count()
    assert before > 0 and after == 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0

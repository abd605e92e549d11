"""Physical plans of the batch jobs: no Python evaluation, no nested-loop or cartesian
joins, and ordered outputs really ordered."""

import pytest

from headway.plans import delay_jobs, history_jobs, position_jobs, timetable_jobs

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
             "BroadcastNestedLoopJoin", "CartesianProduct")

# Jobs that only read and transform (jobs that save tables are checked through their parts).
JOBS = [
    (module, name) for module, names in [
        (timetable_jobs, ["stop_catalogue", "lines_per_stop", "departures_per_line", "stops_with_lines",
                          "stop_line_departures", "import_stage_counts", "anchored_calls",
                          "conflicting_stop_versions", "timetable_summary", "stops_named", "stop_lines_matching"]),
        (position_jobs, ["decoded_positions", "relanded_messages", "ping_arrival_lag", "count_by_key", "top_keys",
                         "word_counts"]),
        (delay_jobs, ["stop_proximity_matches", "encode_delay_messages", "best_delay_per_stop",
                      "distance_at_planned_time", "unvisited_stops", "punctual_stops_from_pings",
                      "vehicle_daily_summary"]),
        (history_jobs, ["delay_records", "plausible_delays", "delays_on_line", "worst_delays_on_line",
                        "avg_delay_by_stop", "most_punctual_stops", "rank_lines", "avg_delay_by_instant",
                        "delays_with_hour", "avg_delay_by_hour", "avg_of_instant_minima", "avg_delay_by_stop_post",
                        "line_hour_punctuality", "delays_by_stop_and_line", "daily_delay_trend",
                        "outlier_delays_by_line", "approx_delay_quantiles_by_line", "approx_vehicles_per_stop"]),
    ] for name in names
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, data_root, module, name):
    plan = physical_plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = physical_plan(position_jobs.count_by_key(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<msg_key:binary>" in plan or "struct<msg_key:binary>" in plan


def test_timelines_are_ordered(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    instants = [(r.event_ts, r.mode) for r in history_jobs.avg_delay_by_instant(spark, data_dir).collect()]
    assert instants == sorted(instants)
    hours = [(r.hour, r.mode) for r in history_jobs.avg_delay_by_hour(spark, data_dir).collect()]
    assert hours == sorted(hours)


def test_rankings_are_dense_from_one(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    for df in (history_jobs.most_punctual_stops(spark, data_dir), history_jobs.rank_lines(spark, data_dir)):
        rows = df.collect()
        for mode in {r.mode for r in rows}:
            ranks = sorted(r["rank"] for r in rows if r.mode == mode)
            assert ranks == list(range(1, len(ranks) + 1))

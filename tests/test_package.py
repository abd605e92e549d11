"""The package stands on its own: it imports cleanly and depends on nothing outside it."""

import ast
import importlib
import pathlib
import pkgutil

import headway

ROOT = pathlib.Path(headway.__file__).parent


def test_every_module_imports():
    for module in pkgutil.walk_packages([str(ROOT)], prefix="headway."):
        importlib.import_module(module.name)


def test_command_line_lists_the_jobs():
    from headway.__main__ import jobs

    names = set(jobs())
    assert {"punctual_stops_from_pings", "build_timetable", "stream_vehicle_delays", "avg_delay_by_hour"} <= names
    assert not names & {"history", "plausible", "proximity_matches", "run_delay_streams"}


def test_jobs_take_their_service_days(spark, data_root):
    from headway.plans import timetable_jobs

    both = timetable_jobs.anchored_calls(spark, f"{data_root}/sf0.001")
    one = timetable_jobs.anchored_calls(spark, f"{data_root}/sf0.001", service_dates=["2026-02-27"])
    assert both.count() == 2 * one.count()
    assert {str(r.service_date) for r in one.select("service_date").distinct().collect()} == {"2026-02-27"}


def test_independent_steps_run_at_the_same_time(spark):
    import threading

    from headway.session import together

    met = threading.Barrier(2, timeout=60)  # passed only by two steps at once
    assert together(spark, lambda: met.wait() >= 0 and spark.range(3).count(), lambda: met.wait() >= 0) == [3, True]

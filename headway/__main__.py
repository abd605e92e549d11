"""Run one job from the command line and save (or show) its result.

    python -m headway JOB DATA_DIR [--out PATH] [--format parquet] [--show N]
                                   [--service-date YYYY-MM-DD ...]
    python -m headway REPORT --history PATH [--out PATH] [--format parquet] [--show N]

Under spark-submit, pass this module's file as the application. JOB is the
name of a job function in ``headway.plans`` (for example
``punctual_stops_from_pings`` or ``avg_delay_by_hour``). With ``--history``, a
report reads the lasting history that the delay service keeps.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from headway.plans import common, delay_jobs, history_jobs, position_jobs, stream_jobs, timetable_jobs
from headway.sources.delay_store import read_history

MODULES = (timetable_jobs, position_jobs, delay_jobs, history_jobs, stream_jobs)
HELPERS = {"history", "plausible", "plausible_records", "store_reports", "history_reports", "compare_rows",
           "proximity_matches", "compute_vehicle_delays", "publish_delays",
           "published_delays", "run_delay_streams", "decode_delay_topic", "import_timetable"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and name not in HELPERS \
                    and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="headway", description="Run one transit punctuality job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--history", help="delay history to report on instead of landed documents")
    parser.add_argument("--out", help="where to save the result (default: print it)")
    parser.add_argument("--format", default="parquet", help="output format when saving")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--service-date", action="append", dest="service_dates",
                        help="service day (YYYY-MM-DD) to anchor the timetable to; repeatable")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"headway-{args.job}").getOrCreate()
    job = registry[args.job]
    kwargs = {}
    if args.service_dates:
        if "service_dates" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not take service dates")
        kwargs["service_dates"] = args.service_dates
    if args.history:
        reports = history_jobs.history_reports(read_history(common.session(spark), args.history))
        if args.job not in reports:
            parser.error(f"{args.job} is not a report over the history")
        result = reports[args.job]
    elif args.data_dir:
        result = job(spark, args.data_dir, **kwargs)
    else:
        parser.error("give the folder of the landed tables, or --history")
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

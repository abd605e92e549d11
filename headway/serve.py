"""Start the delay service: delay streams of both modes, and the history they are merged into.

    python -m headway.serve --answers DIR --timetable PATH --history PATH --checkpoints PATH
                            --service-date YYYY-MM-DD [--source kafka] [--source-option NAME=VALUE ...]
                            [--source-path MODE=PATH ...] [--sink kafka] [--sink-option NAME=VALUE ...]
                            [--sink-root PATH] [--once]

The timetable is built from the landed answers in DIR unless PATH already holds
one. Each mode reads its own topic (``tram``, ``bus``), or its own folder of
landed messages. The history outlasts the service; reports read it with
``python -m headway REPORT --history PATH``.
"""

from __future__ import annotations

import argparse
import sys

from headway.operators import timetable as tt
from headway.plans import common
from headway.session import path_exists
from headway.streaming import jobs
from headway.streaming.replay import finish


def pairs(values: list[str] | None) -> dict[str, str]:
    return dict(v.split("=", 1) for v in values or [])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="headway.serve", description="Run the delay service.")
    parser.add_argument("--answers", help="folder of the landed API answers, to build the timetable from")
    parser.add_argument("--timetable", required=True)
    parser.add_argument("--history", required=True)
    parser.add_argument("--checkpoints", required=True)
    parser.add_argument("--service-date", action="append", dest="service_dates", required=True)
    parser.add_argument("--source", default="kafka")
    parser.add_argument("--source-option", action="append")
    parser.add_argument("--source-path", action="append", help="MODE=PATH of landed messages")
    parser.add_argument("--sink", default="kafka")
    parser.add_argument("--sink-option", action="append")
    parser.add_argument("--sink-root")
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = common.session(SparkSession.builder.appName("headway-serve").getOrCreate())
    if not path_exists(spark, f"{args.timetable}/_SUCCESS"):
        if not args.answers:
            parser.error("there is no timetable yet; give --answers to build it")
        tt.write_timetable(common.timetable(spark, args.answers), args.timetable)

    sink = {"sink": args.sink, "sink_root": args.sink_root, "sink_options": pairs(args.sink_option)}
    delays = jobs.start_delay_streams(
        spark, args.timetable, args.service_dates, args.checkpoints, args.source, pairs(args.source_path) or None,
        pairs(args.source_option), available_now=args.once, **sink)
    if args.once:
        finish(delays)  # what they publish is then merged in the same run
        delays = []
    finish([*delays, jobs.start_history_stream(spark, args.history, args.checkpoints, available_now=args.once, **sink)])
    return 0


if __name__ == "__main__":
    sys.exit(main())

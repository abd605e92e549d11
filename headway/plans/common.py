"""Inputs shared by the jobs, built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import timetable as tt
from headway.session import job_dir, prepare
from headway.sources import tables
from headway.sources.positions import decode_positions, usable_pings

# Service days covered by the landed position feed; calls after midnight roll
# into the following day.
FEED_SERVICE_DATES = ("2026-02-27", "2026-02-28")


def session(spark: SparkSession) -> SparkSession:
    return prepare(spark)


def answers(spark: SparkSession, data_dir: str):
    return (tables.read_table(spark, data_dir, tables.STOP_RESPONSES),
            tables.read_table(spark, data_dir, tables.LINE_RESPONSES),
            tables.read_table(spark, data_dir, tables.DEPARTURE_RESPONSES))


def import_inputs(spark: SparkSession, data_dir: str):
    """Catalogue, lines per stop, departures, and their full outer join."""
    stop_answers, line_answers, departure_answers = answers(spark, data_dir)
    stops = tt.stop_catalogue(stop_answers)
    stop_lines = tt.lines_per_stop(line_answers)
    departures = tt.departures_per_line(departure_answers)
    joined = tt.join_departures(tt.join_stop_lines(stops, stop_lines), departures)
    return stops, stop_lines, departures, joined


def timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.build_timetable(import_inputs(spark, data_dir)[3])


def calls(spark: SparkSession, data_dir: str, service_dates=FEED_SERVICE_DATES) -> DataFrame:
    return tt.anchor_calls(timetable(spark, data_dir), service_dates)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.PING_MESSAGES)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_positions(messages(spark, data_dir))


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_pings(decoded(spark, data_dir))


def delay_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.DELAY_DOCS)


def reporting_vehicles(decoded_positions: DataFrame) -> DataFrame:
    return decoded_positions.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()


def decoded_once(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Decoded positions saved once as a columnar table, for jobs that read them twice.

    Parsing the JSON payload is the costliest step over the largest table;
    two consumers of one decode would otherwise each parse every message.
    """
    path = f"{job_dir(spark, job)}/decoded_positions"
    decoded(spark, data_dir).select("topic", "vehicle_id", "lat", "lon", "event_ts") \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

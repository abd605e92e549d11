"""Timetable import jobs: parse the landed answers, join, clean, save and inspect."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import timetable as tt
from headway.plans import common
from headway.session import job_dir
from headway.sources import api_answers as api
from headway.sources import tables

# Name looked up in the catalogue by the name-search job.
LOOKUP_STOP_NAME = "Pętla Źródlana"
# Key fragments searched for by the stop-line search job.
LOOKUP_GROUP_PART = "1001"
LOOKUP_POST_PART = "01"


def stop_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop record of the latest usable catalogue answers."""
    common.session(spark)
    stop_answers, _, _ = common.answers(spark, data_dir)
    return tt.stop_catalogue(stop_answers)


def lines_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop expanded to the lines that serve it."""
    common.session(spark)
    _, line_answers, _ = common.answers(spark, data_dir)
    return tt.lines_per_stop(line_answers)


def departures_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop and line expanded to its planned departures."""
    common.session(spark)
    _, _, departure_answers = common.answers(spark, data_dir)
    return tt.departures_per_line(departure_answers)


def stops_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops joined to their lines, unmatched rows of both sides kept."""
    common.session(spark)
    stops, stop_lines, _, _ = common.import_inputs(spark, data_dir)
    return tt.join_stop_lines(stops, stop_lines)


def stop_line_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops and lines joined to departures, unmatched rows of both sides kept."""
    common.session(spark)
    return common.import_inputs(spark, data_dir)[3]


def import_timetable(spark: SparkSession, data_dir: str, out: str) -> None:
    """The whole import, saved under ``out``: the parsed answer tables with the
    quarantined answers beside them, and the timetable by mode with its rejects."""
    stop_answers, line_answers, departure_answers = common.answers(spark, data_dir)
    stops, stop_lines, departures, joined = common.import_inputs(spark, data_dir)
    stops.write.mode("errorifexists").parquet(f"{out}/stop_catalogue")
    stop_lines.write.mode("errorifexists").parquet(f"{out}/lines_per_stop")
    departures.write.mode("errorifexists").parquet(f"{out}/departures_per_line")
    tt.bad_responses(stop_answers, line_answers, departure_answers) \
        .write.mode("errorifexists").parquet(f"{out}/bad_responses")
    saved = tt.join_departures(
        tt.join_stop_lines(spark.read.parquet(f"{out}/stop_catalogue"), spark.read.parquet(f"{out}/lines_per_stop")),
        spark.read.parquet(f"{out}/departures_per_line"))
    tt.write_timetable(tt.build_timetable(saved), f"{out}/timetable")
    tt.timetable_rejects(saved).write.mode("errorifexists").parquet(f"{out}/timetable_rejects")


def build_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timetable import; returns the saved timetable read back by column name."""
    common.session(spark)
    out = job_dir(spark, "timetable-import")
    import_timetable(spark, data_dir, out)
    return tt.read_timetable(spark, f"{out}/timetable")


def timetable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows the import drops, each with the rule that dropped it; the import saves
    them as a quarantine table beside the timetable."""
    common.session(spark)
    out = job_dir(spark, "timetable-import")
    import_timetable(spark, data_dir, out)
    return spark.read.parquet(f"{out}/timetable_rejects")


def import_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept at each stage of the import."""
    common.session(spark)
    return tt.import_stage_counts(*common.import_inputs(spark, data_dir))


def anchored_calls(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """The timetable put on each service day (by default the days the landed feed covers)."""
    common.session(spark)
    return common.calls(spark, data_dir, service_dates)


def bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable API answers with reason and retry outcome; the import saves them
    beside the parsed answer tables."""
    common.session(spark)
    out = job_dir(spark, "timetable-import")
    import_timetable(spark, data_dir, out)
    return spark.read.parquet(f"{out}/bad_responses")


def conflicting_stop_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop posts listed more than once in the catalogue."""
    common.session(spark)
    return tt.conflicting_stop_versions(stop_catalogue(spark, data_dir))


def timetable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timetable size and service span per mode."""
    common.session(spark)
    return tt.timetable_summary(common.timetable(spark, data_dir))


def stops_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stops with an exact name."""
    common.session(spark)
    return tt.stops_named(stop_catalogue(spark, data_dir), LOOKUP_STOP_NAME)


def stop_lines_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines at stops whose key contains the given fragments."""
    common.session(spark)
    return tt.stop_lines_matching(stops_with_lines(spark, data_dir), LOOKUP_GROUP_PART, LOOKUP_POST_PART)


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition of the stop-line join, to inspect how evenly the join spreads."""
    from headway.operators.profiling import partition_sizes as sizes

    common.session(spark)
    return sizes(stops_with_lines(spark, data_dir), ["stop_group", "stop_post"])


def outstanding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timetable requests that still lack a usable answer, so that the next fetch can complete the import."""
    common.session(spark)
    stop_answers, line_answers, departure_answers = common.answers(spark, data_dir)
    missing = [
        api.outstanding_requests(stop_answers, stop_answers, tables.STOP_RESPONSES, api.STOP_REQUEST),
        api.outstanding_requests(tt.stop_catalogue(stop_answers), line_answers, tables.LINE_RESPONSES,
                                 api.LINE_REQUEST),
        api.outstanding_requests(tt.lines_per_stop(line_answers), departure_answers, tables.DEPARTURE_RESPONSES,
                                 api.DEPARTURE_REQUEST)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), missing).select(
        "source", "page", "stop_group", "stop_post", "line_label", "attempts")


def land_requested_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of a full import, each built from the answers before it, with the answer already landed for it.

    Rebuilds the three answer tables without asking the service again: one row per
    request, landed once. Requests that were never answered have status 0; fetch those
    with ``sources.api_answers.fetch_responses``.
    """
    common.session(spark)
    out = job_dir(spark, "requested-answers")
    stop_answers, line_answers, departure_answers = common.answers(spark, data_dir)

    def landed(requests: DataFrame, answers: DataFrame, request: tuple[str, ...], source: str) -> DataFrame:
        found = api.latest_usable(answers, request).select(*request, "response_id", "fetched_at", "http_status", "body")
        answered = (requests.select(*request).distinct().join(found, list(request), "left")
                    .fillna(0, ["http_status"]).withColumn("error", F.lit("not answered")))
        return api.land_responses(answered, request, f"{out}/{source}").withColumn("source", F.lit(source))

    stops = landed(stop_answers, stop_answers, api.STOP_REQUEST, tables.STOP_RESPONSES)
    posts = tt.stop_catalogue(stops).dropna(subset=list(api.LINE_REQUEST))
    lines = landed(posts, line_answers, api.LINE_REQUEST, tables.LINE_RESPONSES)
    labels = tt.lines_per_stop(lines).dropna(subset=list(api.DEPARTURE_REQUEST))
    departures = landed(labels, departure_answers, api.DEPARTURE_REQUEST, tables.DEPARTURE_RESPONSES)
    return (stops.unionByName(lines, allowMissingColumns=True).unionByName(departures, allowMissingColumns=True)
            .select("source", "response_id", "page", "stop_group", "stop_post", "line_label", "fetched_at",
                    "http_status", "body"))

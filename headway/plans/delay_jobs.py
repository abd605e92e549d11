"""The delay job in batch, and the reports computed straight from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import delays as dl
from headway.functions.clocks import event_second
from headway.operators import adherence, matching, reports
from headway.operators import timetable as tt
from headway.plans import common
from headway.session import job_dir
from headway.sources.delay_store import decode_delay_docs, merge_delay_history
from headway.sources.positions import usable_pings


def nearest_calls(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None,
                  service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Each ping at a stop of its vehicle, with the gap to the nearest planned call there."""
    calls = matching.prepare_calls(common.calls(spark, data_dir, service_dates))
    pings = usable_pings(decoded) if decoded is not None else common.pings(spark, data_dir)
    return matching.match_nearest_call(pings, calls)


def stop_proximity_matches(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Every ping paired with every call of its vehicle at a stop within the box."""
    common.session(spark)
    calls = matching.prepare_calls(common.calls(spark, data_dir, service_dates))
    return matching.match_stop_proximity(common.pings(spark, data_dir), calls).select(*matching.MATCH_COLUMNS)


def compute_vehicle_delays(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    return dl.delay_per_ping(nearest_calls(spark, data_dir, service_dates=service_dates))


def publish_delays(delays: DataFrame, topic_dir: str) -> None:
    """Write delay rows as keyed JSON messages, one folder (topic) per mode."""
    (dl.encode_delay_messages(delays)
     .select("mode", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.mode("errorifexists").partitionBy("mode").json(topic_dir))


def vehicle_delays(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """The delay job: saves the timetable by mode, reads it back by column name, anchors
    it to the feed's service days, matches the feed, and saves the delays and their
    keyed JSON messages in one folder per mode (bus and tram outputs stay apart).

    Both modes go through one match: the mode is part of the join key, so
    a ping only meets calls of its own topic's mode. Returns the saved delays.
    """
    common.session(spark)
    out = job_dir(spark, "vehicle-delays")
    tt.write_timetable(common.timetable(spark, data_dir), f"{out}/timetable")
    calls = tt.anchor_calls(tt.read_timetable(spark, f"{out}/timetable"), service_dates)
    matches = matching.match_nearest_call(common.pings(spark, data_dir), matching.prepare_calls(calls))
    dl.delay_per_ping(matches).write.mode("errorifexists").partitionBy("mode").parquet(f"{out}/delays")
    saved = spark.read.parquet(f"{out}/delays").select(*dl.DELAY_KEY, "delay_s")
    publish_delays(saved, f"{out}/delay_topic")
    return saved


def float32_vehicle_delays(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """The delays as deployments stored them that kept the ping's second in single precision,
    to compare with their documents; up to 64 s off the exact delays."""
    common.session(spark)
    calls = matching.prepare_calls(common.calls(spark, data_dir, service_dates))
    return dl.delay_per_ping(matching.match_nearest_call(common.pings(spark, data_dir), calls, float32_ping_epoch=True))


def encode_delay_messages(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Delay rows as keyed JSON messages in the store's wire format."""
    common.session(spark)
    return dl.encode_delay_messages(compute_vehicle_delays(spark, data_dir, service_dates))


def best_delay_per_stop(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Best visit per vehicle, stop and line over the whole feed."""
    common.session(spark)
    return dl.best_delay_per_stop(nearest_calls(spark, data_dir, service_dates=service_dates))


def distance_at_planned_time(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Metres between each vehicle and its stop at the planned second of a call."""
    common.session(spark)
    keyed = matching.prepare_planned_calls(common.calls(spark, data_dir, service_dates))
    pairs = matching.match_planned_time(common.pings(spark, data_dir), keyed)
    return dl.with_distance(pairs).select(*dl.DISTANCE_COLUMNS)


def unvisited_stops(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Timetabled stops where a reporting vehicle was never matched."""
    common.session(spark)
    decoded = common.decoded_once(spark, data_dir, "unvisited-stops")
    return dl.unvisited_stops(common.timetable(spark, data_dir), common.reporting_vehicles(decoded),
                              nearest_calls(spark, data_dir, decoded, service_dates))


def punctual_stops_from_pings(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """The ten most punctual stops per mode, straight from the feed and the timetable answers."""
    common.session(spark)
    # A visit's smallest per-second delay under the cut equals its smallest
    # matched gap under the cut, so the per-second stage (and its shuffle)
    # is skipped: each visit's minimum is taken straight from the matches.
    matches = nearest_calls(spark, data_dir, service_dates=service_dates)
    plausible = (matches.where((F.col("deviation_s") < reports.OUTLIER_DELAY_S)
                               & (((F.col("mode") == "tram") & (F.col("line") < 100))
                                  | ((F.col("mode") == "bus") & (F.col("line") >= 100))))
                 .withColumnRenamed("deviation_s", "delay_s"))
    by_stop = reports.avg_delay_by_stop(plausible)
    return reports.most_punctual_stops(by_stop, 10)


def vehicle_daily_summary(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Per vehicle and day: messages, matched seconds, stops and mean delay."""
    common.session(spark)
    decoded = common.decoded_once(spark, data_dir, "vehicle-daily-summary")
    delays = dl.delay_per_ping(nearest_calls(spark, data_dir, decoded, service_dates))
    return dl.vehicle_daily_summary(decoded, delays)


def call_adherence(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Planned against actual service: per planned call, when its vehicle was at the stop and how late it came and left."""
    common.session(spark)
    calls = matching.saved(common.calls(spark, data_dir, service_dates), f"{job_dir(spark, 'call-adherence')}/calls")
    matches = matching.match_nearest_call(common.pings(spark, data_dir), matching.prepare_calls(calls))
    return adherence.call_adherence(calls, matches.withColumn("event_ts", event_second(F.col("event_ts"))))


def headway_regularity(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """How evenly the vehicles of a line follow each other at each stop, against the planned gaps."""
    return adherence.headway_regularity(call_adherence(spark, data_dir, service_dates))


def segment_run_times(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Planned and actual running times between successive stops of each line."""
    return adherence.segment_run_times(call_adherence(spark, data_dir, service_dates))


def delays_against_history(spark: SparkSession, data_dir: str, service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """Delays of the feed beside the usual ones of the stored history, per line and hour."""
    common.session(spark)
    history = merge_delay_history(decode_delay_docs(common.delay_docs(spark, data_dir)), ids_unique=True)
    return reports.delays_against_history(compute_vehicle_delays(spark, data_dir, service_dates),
                                          reports.delays_with_hour(reports.plausible_delays(history)))

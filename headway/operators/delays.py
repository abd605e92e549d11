"""Delays and distances from matched pings.

A delay is the smallest absolute gap between a ping and a planned call of
its vehicle at the stop it is at, so early counts like late and a very late
vehicle is credited to its next call. Grouped minima run with map-side
partial aggregation, so repeated pings collapse before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clocks import event_second
from headway.functions.geo import EARTH_RADIUS_M, haversine_m
from headway.functions.payload import encode_delay

DELAY_KEY = ["mode", "vehicle_id", "stop_name", "stop_id", "line", "event_ts"]
VISIT_KEY = ["mode", "vehicle_id", "stop_name", "stop_id", "line"]


def delay_per_ping(matches: DataFrame) -> DataFrame:
    """Per vehicle, stop, line and ping second: the smallest gap to a planned call."""
    return (matches.withColumn("event_ts", event_second(F.col("event_ts")))
            .groupBy(*DELAY_KEY).agg(F.min("deviation_s").alias("delay_s")))


def best_delay_per_stop(matches: DataFrame) -> DataFrame:
    """Per vehicle, stop and line: the smallest gap over all pings."""
    return matches.groupBy(*VISIT_KEY).agg(F.min("deviation_s").alias("delay_s"))


def with_distance(pairs: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Adds the great-circle distance in metres between the vehicle and its stop."""
    return pairs.withColumn("distance_m", haversine_m(F.col("stop_lat"), F.col("stop_lon"),
                                                      F.col("lat"), F.col("lon"), radius_m))


DISTANCE_COLUMNS = ["mode", "vehicle_id", "stop_name", "stop_id", "line", "planned_ts",
                    "lat", "lon", "stop_lat", "stop_lon", "distance_m"]


def encode_delay_messages(delays: DataFrame) -> DataFrame:
    """Delay rows as messages keyed by vehicle with a JSON value under the wire names."""
    return delays.select(
        "mode",
        F.col("vehicle_id").alias("msg_key"),
        encode_delay(F.col("vehicle_id"), F.col("stop_name"), F.col("stop_id"), F.col("line"),
                     F.col("event_ts"), F.col("delay_s")).alias("msg_value"),
    )


def unvisited_stops(timetable: DataFrame, reporting_vehicles: DataFrame, matches: DataFrame) -> DataFrame:
    """Timetabled stops of reporting vehicles where no ping of theirs was ever matched."""
    planned = timetable.select("mode", "vehicle_id", "stop_id", "stop_name").distinct()
    visited = matches.select("mode", "vehicle_id", "stop_id", "stop_name").distinct()
    return (planned.join(reporting_vehicles, "vehicle_id", "left_semi")
            .join(visited, ["mode", "vehicle_id", "stop_id", "stop_name"], "left_anti")
            .select("mode", "vehicle_id", "stop_id", "stop_name"))


def vehicle_daily_summary(decoded: DataFrame, delays: DataFrame) -> DataFrame:
    """Per topic, vehicle and day: messages, matched seconds, stops matched and mean delay."""
    received = (decoded.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
                .groupBy("topic", "vehicle_id", F.to_date("event_ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("messages")))
    matched = (delays.groupBy(F.col("mode").alias("topic"), "vehicle_id", F.to_date("event_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("matched_seconds"),
                    F.count_distinct("stop_id").alias("stops"),
                    F.avg("delay_s").alias("avg_delay_s")))
    return (received.join(matched, ["topic", "vehicle_id", "day"], "left")
            .select("topic", "vehicle_id", "day", "messages",
                    F.coalesce("matched_seconds", F.lit(0)).cast("bigint").alias("matched_seconds"),
                    F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                    "avg_delay_s"))

"""Planned against actual service: when each vehicle kept its calls.

A sighting is a second at which a vehicle was at a stop it serves. Each is
credited to one planned call, the nearest in time, so a call knows when its
vehicle came and left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STOP_OF_VEHICLE = ["mode", "vehicle_id", "line", "stop_id"]
CALL_KEY = [*STOP_OF_VEHICLE, "service_date", "planned_ts"]


def _seconds(later: Column, earlier: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def call_adherence(calls: DataFrame, sightings: DataFrame) -> DataFrame:
    """One row per planned call: its sightings, the first and last of them, and how late these were.

    ``calls`` are anchored calls, ``sightings`` have the vehicle, line, stop and
    ``event_ts``; repeats of either change nothing. A sighting goes to the call of
    its vehicle, line and stop with the nearest planned time, then the earlier
    one, then the earlier service day. Calls without sightings stay, with null times.
    """
    calls = calls.select(*CALL_KEY).distinct()
    planned = calls.groupBy(*STOP_OF_VEHICLE).agg(
        F.collect_list(F.struct("planned_ts", "service_date")).alias("planned"))
    nearest = F.array_min(F.transform("planned", lambda c: F.struct(
        F.abs(_seconds(F.col("event_ts"), c["planned_ts"])).alias("gap"), c["planned_ts"].alias("planned_ts"),
        c["service_date"].alias("service_date"))))
    credited = (sightings.select(*STOP_OF_VEHICLE, "event_ts").distinct().join(planned, STOP_OF_VEHICLE)
                .select(*STOP_OF_VEHICLE, "event_ts", nearest.alias("call"))
                .groupBy(*STOP_OF_VEHICLE, "call.service_date", "call.planned_ts")
                .agg(F.count("*").alias("sightings"), F.min("event_ts").alias("arrived_ts"),
                     F.max("event_ts").alias("left_ts")))
    return (calls.join(credited, CALL_KEY, "left")
            .select(*CALL_KEY, F.coalesce("sightings", F.lit(0)).cast("long").alias("sightings"),
                    "arrived_ts", "left_ts",
                    _seconds(F.col("arrived_ts"), F.col("planned_ts")).alias("arrival_late_s"),
                    _seconds(F.col("left_ts"), F.col("planned_ts")).alias("departure_late_s")))


def _with_previous(adherence: DataFrame, group: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Calls whose predecessor in the planned order was kept as well, with the predecessor's ``columns``."""
    along = Window.partitionBy(*group).orderBy(*order)
    return (adherence.withColumns({f"from_{c}": F.lag(c).over(along) for c in columns})
            .where(F.col("left_ts").isNotNull() & F.col("from_left_ts").isNotNull()))


def headway_regularity(adherence: DataFrame) -> DataFrame:
    """Per line and stop: planned and actual gaps between vehicles that follow each other in the timetable.

    Gaps across a call that was never kept are left out. An actual gap is
    negative if the vehicles changed order.
    """
    pairs = _with_previous(adherence, ["mode", "line", "stop_id", "service_date"], ["planned_ts", "vehicle_id"],
                           ["planned_ts", "left_ts"])
    planned = _seconds(F.col("planned_ts"), F.col("from_planned_ts"))
    actual = _seconds(F.col("left_ts"), F.col("from_left_ts"))
    return pairs.groupBy("mode", "line", "stop_id").agg(
        F.count("*").alias("pairs"), F.avg(planned).alias("avg_planned_gap_s"),
        F.avg(actual).alias("avg_actual_gap_s"), F.avg(F.abs(actual - planned)).alias("avg_gap_error_s"))


def segment_run_times(adherence: DataFrame) -> DataFrame:
    """Per line and pair of successive stops: planned and actual seconds from leaving one to leaving the next.

    Segments that begin or end at a call that was never kept are left out.
    """
    runs = _with_previous(adherence, ["mode", "vehicle_id", "line", "service_date"], ["planned_ts", "stop_id"],
                          ["planned_ts", "left_ts", "stop_id"])
    return runs.groupBy("mode", "line", "from_stop_id", F.col("stop_id").alias("to_stop_id")).agg(
        F.count("*").alias("runs"), F.avg(_seconds(F.col("planned_ts"), F.col("from_planned_ts"))).alias("avg_planned_s"),
        F.avg(_seconds(F.col("left_ts"), F.col("from_left_ts"))).alias("avg_actual_s"))

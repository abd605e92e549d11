"""Matching pings to planned calls.

Proximity: a ping pairs with every call of the same mode and vehicle whose
stop lies within a box of ``tolerance`` degrees on each axis; there is no
time condition, so the nearest-in-time call is chosen later by a grouped
minimum. The box condition becomes an equi-join key by mapping stops and
pings onto a grid of cells four tolerances wide: a stop is listed under the
one or two cells its box reaches on each axis, a ping under its own cell, and
the exact box test runs on the few candidates that share a cell.

Planned time: a ping pairs with the calls of its vehicle planned for the
same second, wherever the vehicle is.

Calls are grouped before they meet the feed: one row per vehicle, stop, line
and position, with the planned times in a list. A ping so meets one row per
stop however many service days the calls cover, and takes its smallest gap
from the list. Only :func:`match_stop_proximity` makes a row per ping and call.

No join carries a hint: Spark sends the grouped calls to every task when they
are small enough, and splits the pings of a vehicle that floods the feed from
one stop when it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clocks import deviation_seconds, event_second
from headway.functions.geo import STOP_TOLERANCE_DEG, box_cells, point_cell, within_box

PROXIMITY_KEY = ["mode", "vehicle_id", "cell_lat", "cell_lon"]
STOP_OF_CALL = ["mode", "vehicle_id", "stop_name", "stop_id", "line", "stop_lat", "stop_lon"]
MATCH_COLUMNS = ["mode", "vehicle_id", "stop_name", "stop_id", "line", "event_ts", "planned_ts", "deviation_s"]


def calls_by_cell(calls: DataFrame, tolerance: float = STOP_TOLERANCE_DEG) -> DataFrame:
    """Calls listed under every grid cell their stop's box reaches (one to four)."""
    return (calls
            .withColumn("cell_lat", F.explode(box_cells(F.col("stop_lat"), tolerance)))
            .withColumn("cell_lon", F.explode(box_cells(F.col("stop_lon"), tolerance))))


def pings_by_cell(pings: DataFrame, tolerance: float = STOP_TOLERANCE_DEG) -> DataFrame:
    return (pings
            .withColumn("cell_lat", point_cell(F.col("lat"), tolerance))
            .withColumn("cell_lon", point_cell(F.col("lon"), tolerance)))


def prepare_calls(calls: DataFrame, tolerance: float = STOP_TOLERANCE_DEG) -> DataFrame:
    """Calls grouped by vehicle, stop, line and position, keyed by grid cell."""
    grouped = calls.groupBy(*STOP_OF_CALL).agg(F.collect_list("planned_ts").alias("planned"))
    return calls_by_cell(grouped, tolerance)


def saved(prepared: DataFrame, path: str) -> DataFrame:
    """Write prepared calls under ``path`` once and read them back.

    Streams join every micro-batch to them, and would otherwise build the
    timetable again each time.
    """
    prepared.write.mode("overwrite").parquet(path)
    return prepared.sparkSession.read.parquet(path)


def _at_stop(pings: DataFrame, prepared_calls: DataFrame, tolerance: float) -> DataFrame:
    """Pings with each grouped stop of their vehicle whose box they are in."""
    return (pings_by_cell(pings, tolerance).join(prepared_calls, PROXIMITY_KEY)
            .where(within_box(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"), tolerance)))


def match_nearest_call(pings: DataFrame, prepared_calls: DataFrame, tolerance: float = STOP_TOLERANCE_DEG,
                       float32_ping_epoch: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each ping at a stop of its vehicle, with the gap to the nearest planned call there.

    ``pings`` are usable pings (mode, vehicle_id, lat, lon, event_ts);
    ``prepared_calls`` come from :func:`prepare_calls`. ``keep`` names further
    columns of the pings to return.
    """
    gaps = F.transform("planned", lambda t: deviation_seconds(F.col("event_ts"), t, float32_ping_epoch))
    return _at_stop(pings, prepared_calls, tolerance).select(
        "mode", "vehicle_id", "stop_name", "stop_id", "line", "event_ts", F.array_min(gaps).alias("deviation_s"), *keep)


def match_stop_proximity(pings: DataFrame, prepared_calls: DataFrame, tolerance: float = STOP_TOLERANCE_DEG,
                         float32_ping_epoch: bool = False) -> DataFrame:
    """Every (ping, call) pair of one vehicle within the stop box, with the time gap.

    Repeated pings or calls give repeated pairs.
    """
    return (_at_stop(pings, prepared_calls, tolerance).withColumn("planned_ts", F.explode("planned"))
            .select("mode", "vehicle_id", "stop_name", "stop_id", "line", "event_ts", "planned_ts",
                    deviation_seconds(F.col("event_ts"), F.col("planned_ts"), float32_ping_epoch)
                    .alias("deviation_s")))


def prepare_planned_calls(calls: DataFrame) -> DataFrame:
    """Calls by vehicle and planned second, which spreads one vehicle's pings over many keys."""
    return calls.select(*STOP_OF_CALL, "planned_ts")


def match_planned_time(pings: DataFrame, keyed_calls: DataFrame) -> DataFrame:
    """Every (ping, call) pair of one vehicle where the call is planned for the ping's second."""
    p = pings.withColumn("planned_ts", event_second(F.col("event_ts")))
    return p.join(keyed_calls, ["mode", "vehicle_id", "planned_ts"], "inner")

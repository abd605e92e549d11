"""Punctuality reports over the delay history.

Every report starts from one mode's plausible records: tram records with a
line below 100, bus records with a line from 100 up, and a delay under the
outlier cut. "Best delay" reports first take each visit's smallest delay (per
vehicle, stop, line) and then average those minima. Ordering ties are broken
by the remaining key columns, ascending, so top-k results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.ids import BUS_LINE_FROM

# Stored delays at or above this many seconds are outliers and left out of reports.
OUTLIER_DELAY_S = 10000

VISIT_KEY = ["mode", "vehicle_id", "stop_name", "stop_id", "line"]
PLAUSIBLE_COLUMNS = ["mode", "vehicle_id", "stop_name", "stop_id", "line", "event_ts", "delay_s"]


def plausible_delays(history: DataFrame, max_delay: float = OUTLIER_DELAY_S,
                     bus_from: int = BUS_LINE_FROM, strict_bus_bound: bool = False) -> DataFrame:
    """Records of each mode's own collection with a plausible line and delay; a missing
    line or delay fails, and records filed in the other mode's collection are left out.

    ``strict_bus_bound=True`` keeps only lines above ``bus_from`` for buses, as
    older stored queries did, so line ``bus_from`` itself belongs to neither mode.
    """
    bus_line = (F.col("line") > bus_from) if strict_bus_bound else (F.col("line") >= bus_from)
    mode = (F.when((F.col("collection_name") == "tram") & (F.col("line") < bus_from), F.lit("tram"))
            .when((F.col("collection_name") == "bus") & bus_line, F.lit("bus")))
    return (history.withColumn("mode", mode)
            .where(F.col("mode").isNotNull() & (F.col("delay_s") < max_delay))
            .select(*PLAUSIBLE_COLUMNS))


def delays_on_line(history: DataFrame, line: int, collection: str = "tram") -> DataFrame:
    """All stored delays of one line, without the time; no outlier cut."""
    return (history.where((F.col("collection_name") == collection) & (F.col("line") == line))
            .select("vehicle_id", "stop_name", "stop_id", "line", "delay_s"))


def with_rank(df: DataFrame, order: list, partition: list | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w))


def top_k(df: DataFrame, order: list, k: int, partition: list | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per partition), with their 1-based rank.

    Without a partition this is a sort-and-limit (each task keeps only its
    own best ``k``); per partition, the rank filter lets Spark keep only the
    best ``k`` rows per group in each task before the shuffle.
    """
    if partition:
        return with_rank(df, order, partition).where(F.col("rank") <= k)
    return with_rank(df.orderBy(*order).limit(k), order)


def worst_delays_on_line(history: DataFrame, line: int, k: int = 10, collection: str = "tram") -> DataFrame:
    on_line = delays_on_line(history, line, collection)
    order = [F.col("delay_s").desc_nulls_last(), F.col("vehicle_id").asc_nulls_first(),
             F.col("stop_name").asc_nulls_first(), F.col("stop_id").asc_nulls_first()]
    return top_k(on_line, order, k).select("rank", "vehicle_id", "stop_name", "stop_id", "line", "delay_s")


def best_visits(plausible: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each visit's smallest delay (per vehicle, stop, line, and any extra key)."""
    return plausible.groupBy(*VISIT_KEY, *(extra or [])).agg(F.min("delay_s").alias("delay_s"))


def avg_best_delay(plausible: DataFrame, by: list[str], extra_visit_key: list[str] | None = None,
                   visits: bool = True) -> DataFrame:
    """Mean of the visits' smallest delays per ``by`` (and the number of visits)."""
    aggs = [F.avg("delay_s").alias("avg_delay_s")]
    if visits:
        aggs.append(F.count(F.lit(1)).alias("visits"))
    return best_visits(plausible, extra_visit_key).groupBy(*by).agg(*aggs)


def avg_delay_by_stop(plausible: DataFrame) -> DataFrame:
    return avg_best_delay(plausible, ["mode", "stop_name"])


def avg_delay_by_stop_post(plausible: DataFrame) -> DataFrame:
    return avg_best_delay(plausible, ["mode", "stop_id"])


def delays_by_stop_and_line(plausible: DataFrame) -> DataFrame:
    return avg_best_delay(plausible, ["mode", "stop_name", "line"])


def most_punctual_stops(by_stop: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("avg_delay_s").asc_nulls_last(), F.col("stop_name").asc_nulls_first()]
    return top_k(by_stop, order, k, partition=["mode"]).select("mode", "rank", "stop_name", "avg_delay_s")


def rank_lines(plausible: DataFrame) -> DataFrame:
    """Lines of each mode by mean stored delay, worst first (no minimum stage)."""
    per_line = plausible.groupBy("mode", "line").agg(F.avg("delay_s").alias("avg_delay_s"),
                                                     F.count(F.lit(1)).alias("records"))
    ranked = with_rank(per_line, [F.col("avg_delay_s").desc_nulls_last(), F.col("line").asc_nulls_first()],
                       ["mode"])
    return ranked.select("mode", "line", "avg_delay_s", "records", "rank")


def avg_delay_by_instant(plausible: DataFrame) -> DataFrame:
    return (plausible.where(F.col("event_ts").isNotNull())
            .groupBy("mode", "event_ts")
            .agg(F.avg("delay_s").alias("avg_delay_s"), F.count(F.lit(1)).alias("records"))
            .orderBy("event_ts", "mode"))


def delays_with_hour(plausible: DataFrame) -> DataFrame:
    """Each record with the hour of day of its time (as written; session zone UTC)."""
    return plausible.withColumn("hour", F.hour("event_ts"))


def avg_delay_by_hour(plausible: DataFrame) -> DataFrame:
    hourly = delays_with_hour(plausible).where(F.col("hour").isNotNull())
    return (avg_best_delay(hourly, ["mode", "hour"], ["hour"], visits=False)
            .orderBy("hour", "mode"))


def line_hour_punctuality(plausible: DataFrame) -> DataFrame:
    hourly = delays_with_hour(plausible).where(F.col("hour").isNotNull())
    return avg_best_delay(hourly, ["mode", "line", "hour"], ["hour"])


def avg_of_instant_minima(plausible: DataFrame) -> DataFrame:
    """Mean of the smallest delay at each stored second, one row per mode.

    The second grouping names the stop of the first, which the first stage
    no longer has, so every row of a mode falls in one group with a null name.
    """
    minima = (plausible.where(F.col("event_ts").isNotNull())
              .groupBy("mode", "event_ts").agg(F.min("delay_s").alias("delay_s")))
    return (minima.groupBy("mode").agg(F.avg("delay_s").alias("avg_delay_s"))
            .select("mode", F.lit(None).cast("string").alias("stop_name"), "avg_delay_s"))


def daily_delay_trend(plausible: DataFrame) -> DataFrame:
    return (plausible.where(F.col("event_ts").isNotNull())
            .groupBy("mode", F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.avg("delay_s").alias("avg_delay_s"),
                 F.count_distinct("vehicle_id").alias("vehicles")))


def outlier_delays_by_line(history: DataFrame, min_delay: float = OUTLIER_DELAY_S) -> DataFrame:
    """The outlier tail the reports cut off, per collection and line (null line included)."""
    return (history.where(F.col("delay_s") >= min_delay)
            .groupBy("collection_name", "line")
            .agg(F.count(F.lit(1)).alias("records"), F.max("delay_s").alias("max_delay_s")))


def approx_delay_quantiles_by_line(plausible: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact record counts and approximate median and 90th percentile of delay per line.

    ``percentile_approx`` merges fixed-size sketches, so a line with a third of
    all records costs no more memory than a small one; each estimate is a
    value of the group within ``1/accuracy`` of the requested rank.
    """
    return (plausible.groupBy("mode", "line").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("delay_s", 0.9, accuracy).alias("p90_s"),
    ))


def approx_vehicles_per_stop(plausible: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per stop name, from mergeable HyperLogLog++ sketches."""
    return (plausible.groupBy("mode", "stop_name")
            .agg(F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_approx")))


def delays_against_history(delays: DataFrame, usual: DataFrame) -> DataFrame:
    """Per mode, line and hour: records and mean delay of the stored history and of the current feed.

    ``usual`` are plausible records with their hour; feed delays at or over the
    outlier cut are left out. A side without rows counts 0 and has no mean.
    """
    key = ["mode", "line", "hour"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.count("*").alias(f"{name}_records"), F.avg("delay_s").alias(f"{name}_delay_s"))

    feed = delays.where(F.col("delay_s") < OUTLIER_DELAY_S).withColumn("hour", F.hour("event_ts"))
    return (side(usual.where(F.col("hour").isNotNull()), "usual").join(side(feed, "feed"), key, "full")
            .fillna(0, ["usual_records", "feed_records"])
            .select(*key, "usual_records", "usual_delay_s", "feed_records", "feed_delay_s"))

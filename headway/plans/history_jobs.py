"""Reports over the stored delay history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import reports as rp
from headway.plans import common
from headway.session import job_dir
from headway.sources import tables
from headway.sources.delay_store import decode_delay_docs, merge_delay_history as merged_history
from headway.sources.delay_store import DOCUMENT_SCHEMA, append_delays, merge_into_history

# Tram line examined by the single-line reports.
REPORT_LINE = 33


def delay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored delay documents with a declared schema."""
    common.session(spark)
    return decode_delay_docs(common.delay_docs(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    # Landed documents have unique ids, so no id de-duplication is needed.
    return merged_history(delay_records(spark, data_dir), ids_unique=True)


def plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.plausible_delays(history(spark, data_dir))


def plausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible stored records, repeats included, for reports that start from a smallest
    delay: repeats cannot change a minimum, so the merge and its shuffle are left out."""
    return rp.plausible_delays(delay_records(spark, data_dir))


def merge_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored records into a history table keyed by the delay key."""
    common.session(spark)
    return merge_into_history(spark, job_dir(spark, "delay-history"), delay_records(spark, data_dir))


def plausible_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mode's plausible records of the merged history: own collection, line in range, delay under the outlier cut."""
    common.session(spark)
    return plausible(spark, data_dir)


def delays_on_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored delays of one tram line, without the time; no outlier cut."""
    common.session(spark)
    return rp.delays_on_line(history(spark, data_dir), REPORT_LINE)


def worst_delays_on_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest stored delays of one tram line, ranked."""
    common.session(spark)
    return rp.worst_delays_on_line(history(spark, data_dir), REPORT_LINE, 10)


def avg_delay_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the visits' best delays per stop name and mode, with the number of visits."""
    common.session(spark)
    return rp.avg_delay_by_stop(plausible_records(spark, data_dir))


def most_punctual_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stop names per mode with the lowest mean best delay, ranked."""
    common.session(spark)
    return rp.most_punctual_stops(rp.avg_delay_by_stop(plausible_records(spark, data_dir)), 10)


def rank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each mode ranked worst first by mean stored delay."""
    common.session(spark)
    return rp.rank_lines(plausible(spark, data_dir))


def avg_delay_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored delay per exact second and mode, as an ordered timeline."""
    common.session(spark)
    return rp.avg_delay_by_instant(plausible(spark, data_dir))


def delays_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible records with the hour of day of each."""
    common.session(spark)
    return rp.delays_with_hour(plausible(spark, data_dir))


def avg_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best delay per hour of day and mode; different days share an hour."""
    common.session(spark)
    return rp.avg_delay_by_hour(plausible_records(spark, data_dir))


def avg_of_instant_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the smallest delay at each stored second, one figure per mode."""
    common.session(spark)
    return rp.avg_of_instant_minima(plausible_records(spark, data_dir))


def avg_delay_by_stop_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best delay per stop post (group and post) and mode, so posts sharing a name are told apart."""
    common.session(spark)
    return rp.avg_delay_by_stop_post(plausible_records(spark, data_dir))


def line_hour_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best delay per line and hour of day."""
    common.session(spark)
    return rp.line_hour_punctuality(plausible_records(spark, data_dir))


def delays_by_stop_and_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best delay per stop name and line."""
    common.session(spark)
    return rp.delays_by_stop_and_line(plausible_records(spark, data_dir))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, mean delay and distinct vehicles per mode and calendar day."""
    common.session(spark)
    return rp.daily_delay_trend(plausible(spark, data_dir))


def outlier_delays_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the outlier tail the reports cut off, per collection and line."""
    common.session(spark)
    return rp.outlier_delays_by_line(history(spark, data_dir))


def approx_delay_quantiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact record counts and approximate median and 90th percentile of delay per line."""
    common.session(spark)
    return rp.approx_delay_quantiles_by_line(plausible(spark, data_dir))


def approx_vehicles_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct vehicles recorded at each stop name."""
    common.session(spark)
    return rp.approx_vehicles_per_stop(plausible(spark, data_dir))


def strict_bound_bus_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus reports by stop (ten most punctual) and by hour over both deployments' documents,
    with the bound ``line > 100`` of older stored queries, so that line 100 belongs to neither mode."""
    common.session(spark)
    docs = common.delay_docs(spark, data_dir).unionByName(tables.read_table(spark, data_dir, tables.OLDER_DELAY_DOCS))
    buses = rp.plausible_delays(decode_delay_docs(docs), strict_bus_bound=True).where(F.col("mode") == "bus")
    by_stop = rp.most_punctual_stops(rp.avg_delay_by_stop(buses), 10)
    by_hour = rp.with_rank(rp.avg_delay_by_hour(buses), [F.col("hour")])
    columns = ["report", "rank", "stop_name", "hour", "avg_delay_s"]
    return (by_stop.withColumns({"report": F.lit("stop"), "hour": F.lit(None).cast("int")}).select(*columns)
            .unionByName(by_hour.withColumns({"report": F.lit("hour"), "stop_name": F.lit(None).cast("string")})
                         .select(*columns)))


def history_reports(merged: DataFrame) -> dict[str, DataFrame]:
    """The exact reports over a delay history, one row per delay key, by name."""
    plausible = rp.plausible_delays(merged)
    by_stop = rp.avg_delay_by_stop(plausible)
    return {
        "delays_on_line": rp.delays_on_line(merged, REPORT_LINE),
        "worst_delays_on_line": rp.worst_delays_on_line(merged, REPORT_LINE, 10),
        "avg_delay_by_stop": by_stop,
        "most_punctual_stops": rp.most_punctual_stops(by_stop, 10),
        "rank_lines": rp.rank_lines(plausible),
        "avg_delay_by_instant": rp.avg_delay_by_instant(plausible),
        "delays_with_hour": rp.delays_with_hour(plausible),
        "avg_delay_by_hour": rp.avg_delay_by_hour(plausible),
        "avg_of_instant_minima": rp.avg_of_instant_minima(plausible),
        "avg_delay_by_stop_post": rp.avg_delay_by_stop_post(plausible),
        "line_hour_punctuality": rp.line_hour_punctuality(plausible),
        "delays_by_stop_and_line": rp.delays_by_stop_and_line(plausible),
        "daily_delay_trend": rp.daily_delay_trend(plausible),
    }


def store_reports(records: DataFrame) -> dict[str, DataFrame]:
    """The exact reports over the records of a delay store, by name, and the records themselves."""
    return {"delay_records": records, **history_reports(merged_history(records, ids_unique=True))}


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two results, and how many rows of either have no equal row in the other.

    Repeated rows count. Means are compared to the sixth decimal, since their
    last digits depend on the order of addition.
    """
    columns = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in before.dtypes]
    both = (before.select(*columns, F.lit(1).alias("is_before"))
            .unionByName(after.select(*columns, F.lit(0).alias("is_before"))))
    return (both.groupBy(*before.columns)
            .agg(F.sum("is_before").alias("old"), F.sum(1 - F.col("is_before")).alias("new"))
            .agg(F.coalesce(F.sum("old"), F.lit(0)).alias("rows_before"),
                 F.coalesce(F.sum("new"), F.lit(0)).alias("rows_after"),
                 F.coalesce(F.sum(F.abs(F.col("old") - F.col("new"))), F.lit(0)).alias("rows_changed")))


def append_delay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hand-entered records, which have no line and no time, to the delay store, and
    compare every report over the store with its result before: only the store itself changes.

    An entry's document id is derived from its entry id.
    """
    common.session(spark)
    out = job_dir(spark, "append-delay-records")
    append_delays(delay_records(spark, data_dir), f"{out}/store", DOCUMENT_SCHEMA)
    for name, result in store_reports(spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{out}/store")).items():
        result.write.parquet(f"{out}/before/{name}")
    entry_id = F.concat(F.lit("entry-"), F.col("entry_id").cast("string"))
    entries = (tables.read_table(spark, data_dir, tables.MANUAL_DELAYS)
               .select(F.substring(F.sha1(entry_id), 1, 24).alias("doc_id"), "collection_name", "vehicle_id",
                       "stop_name", "stop_id", "delay_s"))
    append_delays(entries, f"{out}/store", DOCUMENT_SCHEMA)
    changes = [compare_rows(spark.read.parquet(f"{out}/before/{name}"), result).select(F.lit(name).alias("report"), "*")
               for name, result in store_reports(spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{out}/store")).items()]
    return reduce(DataFrame.unionByName, changes)

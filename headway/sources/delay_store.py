"""The delay store: one collection per mode of delay documents.

Documents are JSON ``{"_id", "vVehicleID", "busStopName", "busStopID", "line",
"timestamp", "delay"}``; fields may be missing. A waiting vehicle yields one
document per ping second, and redelivered messages or replays store the same
content again under a new id, so readers merge on the delay key.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clocks import parse_iso_utc
from headway.session import job_dir, path_exists

# Members of a stored document; ``line`` is read only when it is a JSON integer
# and ``delay`` only when it is a JSON number.
DOC_SCHEMA = T.StructType([
    T.StructField("vVehicleID", T.StringType()),
    T.StructField("busStopName", T.StringType()),
    T.StructField("busStopID", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("delay", T.DoubleType()),
])

# The delay key: one stored delay per collection, vehicle, stop, line and second.
DELAY_KEY = ("collection_name", "vehicle_id", "stop_name", "stop_id", "line", "event_ts")

HISTORY_SCHEMA = T.StructType([
    T.StructField("collection_name", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("delay_s", T.DoubleType()),
    T.StructField("docs", T.LongType()),
])


def decode_delay_docs(docs: DataFrame) -> DataFrame:
    """One typed record per stored document; missing or mistyped fields read as null."""
    # From a one-row generator the parsed document cannot be copied into every use, so it is parsed once.
    parsed = F.from_json(F.col("doc"), DOC_SCHEMA, {"allowNonNumericNumbers": "false"})
    d = F.col("_doc")
    return docs.select("doc_id", "collection_name", F.explode(F.array(parsed)).alias("_doc")).select(
        "doc_id", "collection_name",
        d["vVehicleID"].alias("vehicle_id"),
        d["busStopName"].alias("stop_name"),
        d["busStopID"].alias("stop_id"),
        d["line"].alias("line"),
        parse_iso_utc(d["timestamp"]).alias("event_ts"),
        d["delay"].alias("delay_s"),
    )


def merge_records(history: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into ``history`` on the delay key (a null matches a null).

    A key's delay is the smallest non-null delay seen and ``docs`` counts the
    documents merged into it. Both inputs are reduced to one row per key
    before the final aggregation, so a hot key never moves more than one row
    per task. ``records`` must already exclude documents merged before (see
    :func:`merge_into_history`).
    """
    fresh = (records.groupBy(*DELAY_KEY)
             .agg(F.min("delay_s").alias("delay_s"), F.count(F.lit(1)).alias("docs")))
    both = history.select(*HISTORY_SCHEMA.fieldNames()).unionByName(fresh)
    return (both.groupBy(*DELAY_KEY)
            .agg(F.min("delay_s").alias("delay_s"), F.sum("docs").cast("bigint").alias("docs")))


def merge_delay_history(records: DataFrame, ids_unique: bool = False) -> DataFrame:
    """The history of a set of records: one row per delay key, each doc id counted once.

    Pass ``ids_unique=True`` when the input cannot repeat a doc id (a landed
    collection with unique ids) to skip the de-duplicating shuffle.
    """
    once = records if ids_unique else records.dropDuplicates(["doc_id"])
    return (once.groupBy(*DELAY_KEY)
            .agg(F.min("delay_s").alias("delay_s"), F.count(F.lit(1)).alias("docs")))


# Layout of the history table: per event day, one row per delay key
# (kind "key") and one row per merged document id (kind "doc").
TABLE_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [
    T.StructField("doc_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("day", T.DateType()),
])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The delay history stored at ``path``: one row per delay key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return (spark.read.schema(TABLE_SCHEMA).parquet(path).where(F.col("kind") == "key")
            .select(*HISTORY_SCHEMA.fieldNames()))


def _on_days(table: DataFrame, days: list) -> DataFrame:
    known = [d for d in days if d is not None]
    cond = F.col("day").isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("day").isNull()
    return table.where(cond)


def _doc_rows(docs: DataFrame) -> DataFrame:
    """Ledger rows: a merged doc id and its day, other fields empty."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields]
    return docs.select(*empty, "doc_id", F.lit("doc").alias("kind"), "day")


def merge_into_history(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Merge a batch of delay records into the history table at ``path``.

    New keys are inserted and existing keys updated; documents merged before
    (by doc id) are skipped, so merging the same records again, in another
    order or in several batches, gives the same table. Only the event days the
    batch touches are read and rewritten (dynamic partition overwrite). Each
    day holds its keys and its merged doc ids together, so a merge interrupted
    part-way is completed by running it again.
    """
    day = F.to_date("event_ts")
    staging = job_dir(spark, "history-merge")
    (records.dropDuplicates(["doc_id"]).select("doc_id", *HISTORY_SCHEMA.fieldNames()[:-1], day.alias("day"))
     .write.mode("errorifexists").parquet(f"{staging}/batch"))
    fresh = spark.read.parquet(f"{staging}/batch")
    days = [r["day"] for r in fresh.select("day").distinct().collect()]
    begun = path_exists(spark, path)
    if begun:
        current = _on_days(spark.read.schema(TABLE_SCHEMA).parquet(path), days)
    else:
        current = spark.createDataFrame([], TABLE_SCHEMA)
    merged_ids = current.where(F.col("kind") == "doc").select("doc_id")
    new_docs = fresh.join(merged_ids, "doc_id", "left_anti")
    keys = merge_records(current.where(F.col("kind") == "key").select(*HISTORY_SCHEMA.fieldNames()),
                         new_docs.select(*HISTORY_SCHEMA.fieldNames()[:-1], "doc_id"))
    key_rows = keys.withColumn("doc_id", F.lit(None).cast("string")).withColumn("kind", F.lit("key")) \
        .withColumn("day", day)
    doc_rows = _doc_rows(current.where(F.col("kind") == "doc")).unionByName(_doc_rows(new_docs))
    merged = key_rows.select(*TABLE_SCHEMA.fieldNames()).unionByName(doc_rows)
    if begun:  # the days are read and replaced, so the new ones are complete before the first is
        merged.write.mode("errorifexists").partitionBy("day").parquet(f"{staging}/merged")
        merged = spark.read.schema(TABLE_SCHEMA).parquet(f"{staging}/merged")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return read_history(spark, path)


def append_delays(records: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Append delay records, which may lack fields such as ``line`` or ``event_ts``, to a
    collection stored at ``path`` (partitioned by collection). ``schema`` is the layout of
    the stored records, STORED_SCHEMA by default."""
    schema = schema or STORED_SCHEMA
    empty = records.sparkSession.createDataFrame([], schema)
    (empty.unionByName(records, allowMissingColumns=True)
     .select(*schema.fieldNames())
     .write.mode("append").partitionBy("collection_name").parquet(path))


# Layout of a stored delay record in the store.
STORED_SCHEMA = T.StructType([
    T.StructField("collection_name", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("delay_s", T.DoubleType()),
])


# Layout of a store that keeps the document ids.
DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), *STORED_SCHEMA.fields])


def write_with_retries(write, retries: int = 3, pause_s: float = 1.0) -> None:
    """Run a write, retrying a failed attempt up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            write()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(pause_s * (attempt + 1))


def read_delays(spark: SparkSession, path: str, mode: str | None = None) -> DataFrame:
    """Stored delay records of one collection (or all), de-duplicated on the delay key.

    Redelivered messages store the same record twice; readers keep one row
    per key with its smallest delay.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    if mode is not None:
        stored = stored.where(F.col("collection_name") == mode)
    return (stored.groupBy(*DELAY_KEY).agg(F.min("delay_s").alias("delay_s")))

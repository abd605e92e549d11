"""Streaming sinks: the delay topic, live tables, the delay store and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from headway.session import path_exists, remove_folder, sub_folders
from headway.sources.delay_store import merge_into_history, write_with_retries

# Largest number of files of one topic folder taken by one micro-batch.
MAX_FILES_PER_TRIGGER = 1000


def to_delay_topic(messages: DataFrame, sink: str = "files", path: str | None = None,
                   options: dict[str, str] | None = None) -> DataStreamWriter:
    """Writer that publishes keyed messages (``msg_key``, ``msg_value``).

    ``sink="kafka"`` writes to a broker topic (give ``kafka.bootstrap.servers``
    and ``topic``); ``"files"`` (JSON lines) or another file format lands them
    under ``path`` through the exactly-once file sink, so a re-run micro-batch
    adds nothing.
    """
    out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if sink == "kafka":
        return out.writeStream.format("kafka").options(**(options or {}))
    fmt = "json" if sink == "files" else sink
    return out.writeStream.format(fmt).options(**(options or {})).option("path", path)


def live_table(spark: SparkSession, df: DataFrame, name: str, path: str, output_mode: str,
               key: list[str] | None = None) -> DataStreamWriter:
    """Writer that keeps the running result of a stream readable by SQL as view ``name``.

    Each micro-batch lands under ``path/batch=<id>``, replaced if the batch is
    re-run, so a restart never duplicates it. The view shows, for ``append``
    mode, every row so far; for ``complete`` mode, the newest batch; for
    ``update`` mode, the newest row of each ``key``. Unlike the memory sink,
    nothing is collected on the driver.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    if not path_exists(spark, path):
        spark.createDataFrame([], df.schema).write.parquet(f"{path}/batch=-1")
    register_live_view(spark, name, path, output_mode, key, df.columns)
    return df.writeStream.outputMode(output_mode).foreachBatch(land)


def register_live_view(spark: SparkSession, name: str, path: str, output_mode: str,
                       key: list[str] | None, columns: list[str]) -> None:
    cols = ", ".join(f"`{c}`" for c in columns)
    source = f"parquet.`{path}`"
    if output_mode == "complete":
        sql = f"SELECT {cols} FROM {source} WHERE batch = (SELECT max(batch) FROM {source})"
    elif output_mode == "update":
        keys = ", ".join(f"`{c}`" for c in key or [])
        sql = (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY batch DESC) AS _n "
               f"FROM {source}) WHERE _n = 1")
    else:
        sql = f"SELECT {cols} FROM {source}"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {sql}")


def read_live_batches(spark: SparkSession, path: str) -> DataFrame:
    """All landed micro-batches of a live table, with their ``batch`` id."""
    return spark.read.parquet(path)


def snapshot_writer(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataStreamWriter:
    """Writer that replaces a table with the whole aggregate on every trigger.

    With ``path``, every trigger writes a new version of the table into a folder
    of its own. It counts from the moment its success marker appears, so readers (see
    :func:`read_snapshot`) always get one complete version. The version before
    stays for readers that have begun; older ones of this run are deleted.

    Without ``path``, a table of another batch format is overwritten, such as a
    Cassandra table through its connector's format and ``keyspace``/``table`` options.
    """
    written = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        version = f"{path}/{VERSION}{batch_id}"
        if path is None:
            batch.write.mode("overwrite").format(fmt).options(**(options or {})).save()
        elif not path_exists(session, f"{version}/_SUCCESS"):
            batch.write.mode("overwrite").format(fmt).options(**(options or {})).save(version)
            written.append(version)
            while len(written) > 2:
                remove_folder(session, written.pop(0))

    return df.writeStream.outputMode("complete").foreachBatch(replace)


# Name of the folder of one version of a snapshot table, before its number.
VERSION = "version-"


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a snapshot table."""
    versions = [int(name.removeprefix(VERSION)) for name in sub_folders(spark, path)
                if name.startswith(VERSION) and path_exists(spark, f"{path}/{name}/_SUCCESS")]
    if not versions:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.format(fmt).load(f"{path}/{VERSION}{max(versions)}")


def history_writer(records: DataFrame, path: str) -> DataStreamWriter:
    """Writer that merges delay records, with document ids, into the lasting history at ``path``.

    The history knows the documents it holds, so a re-run micro-batch or a message
    delivered twice changes nothing. Let one stream write all modes: merges of
    the same day must not overlap.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_history(batch.sparkSession, path, batch)

    return records.writeStream.foreachBatch(merge)


def store_writer(records: DataFrame, path: str, collection: str, retries: int = 3) -> DataStreamWriter:
    """Writer that appends parsed delay records to one collection of the store.

    Each collection is its own folder (``path/collection_name=<name>``), so the
    writers of different modes never share files. A failed write is retried
    up to ``retries`` times. Redelivered messages and re-run batches may store
    a record twice; readers de-duplicate on the delay key (see ``read_delays``).
    """
    target = f"{path}/collection_name={collection}"

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("collection_name")
        write_with_retries(lambda: rows.write.mode("append").parquet(target), retries)

    return records.writeStream.outputMode("append").foreachBatch(append)

"""Replay of a landed topic through a streaming job, in arrival order.

The live jobs read the broker (Kafka source, ``maxOffsetsPerTrigger`` and an
``availableNow`` trigger drain the backlog in bounded micro-batches). To
re-run them over a landed copy of the topic, the copy is cut into slices of a
bounded number of messages in the order the broker received them. A micro-batch
takes one or more whole slices, so that their number does not grow with the feed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.session import date_files_in_order, job_dir, make_dirs, sub_folders
from headway.sources.positions import MESSAGE_SCHEMA

# Largest number of messages in one slice of a replay.
DEFAULT_SLICE_MESSAGES = 10_000
# Number of micro-batches that a long replay is read in. Each has a fixed cost, sends the small
# tables it joins to all tasks and, in complete mode, writes the whole result again.
BATCHES = 8
# Messages of a feed for each partition of a stream's state.
STATE_PARTITION_MESSAGES = 1_000_000
# Settings of state on disk: one bounded cache for each executor, and only changes saved after a batch.
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{ROCKSDB}.boundedMemoryUsage": "true",
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",
}


def slices_per_batch(slices: int) -> dict[str, str]:
    """Option of a stream that reads a replay of so many slices; each slice is one file."""
    return {"maxFilesPerTrigger": str(max(1, math.ceil(slices / BATCHES)))}


@contextmanager
def state_partitions(spark: SparkSession, messages: int) -> Iterator[None]:
    """Streams started within keep their state in partitions that suit a feed of so many messages.

    Every micro-batch writes a file for each partition of the state, even if nothing in it
    changed, so a short feed spends most of its time on these. There is at least one partition
    for each core, and never more than ``spark.sql.shuffle.partitions``. A stream
    started again on its checkpoint keeps the number it began with.
    """
    most = spark.conf.get("spark.sql.shuffle.partitions")
    wanted = max(spark.sparkContext.defaultParallelism, math.ceil(messages / STATE_PARTITION_MESSAGES))
    spark.conf.set("spark.sql.shuffle.partitions", min(int(most), wanted))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", most)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on the executors' disks, not in their memory.

    For state that grows with the feed; small state is faster in memory. A stream started
    again on its checkpoint keeps the kind of store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class ArrivalReplay:
    """Lands a message table into ``folder``, one arrival-ordered slice per sub-folder.

    No slice holds more than ``slice_messages`` messages. With ``slice_seconds``,
    slices also end with each such span of arrival time. The cut depends on the
    messages alone, so a restarted application finds the same slices and lands none twice.
    """

    def __init__(self, messages: DataFrame, folder: str, slice_messages: int = DEFAULT_SLICE_MESSAGES,
                 slice_seconds: int | None = None):
        self.spark = messages.sparkSession
        self.folder = folder
        make_dirs(self.spark, folder)
        messages = messages.select(*MESSAGE_SCHEMA.fieldNames())
        span = F.lit(0)
        if slice_seconds:
            first = messages.agg(F.min(F.unix_seconds("broker_ts"))).first()[0] or 0
            span = F.floor((F.unix_seconds("broker_ts") - first) / slice_seconds)
        timed = messages.withColumns({"_span": span.cast("long"), "_second": F.unix_seconds("broker_ts")})

        # Only the counts per second are added up in one place. Saved, they are counted once and known to be small.
        counts = f"{job_dir(self.spark, 'arrival-seconds')}/counts"
        earlier = Window.partitionBy("_span").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
        (timed.groupBy("_span", "_second").agg(F.count("*").alias("_n"))
         .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).write.parquet(counts))
        seconds = self.spark.read.parquet(counts)

        # A second within one slice places its messages; those of the few others are numbered in order of arrival.
        first_chunk = F.floor(F.col("_before") / slice_messages)
        last_chunk = F.floor((F.col("_before") + F.col("_n") - 1) / slice_messages)
        within = Window.partitionBy("_span", "_second").orderBy("broker_ts", "topic", "kafka_partition", "kafka_offset")
        number = F.col("_before") + F.row_number().over(within) - 1
        key = ["_span", "_second"]
        whole = timed.join(seconds.where(first_chunk == last_chunk).select(*key, first_chunk.alias("_chunk")), key)
        divided = (timed.join(seconds.where(first_chunk < last_chunk).select(*key, "_before"), key)
                   .withColumn("_chunk", F.floor(number / slice_messages)).drop("_before"))
        self._cut = whole.unionByName(divided)
        totals = seconds.groupBy("_span").agg(F.sum("_n").alias("n")).orderBy("_span").collect()
        self.messages = sum(t["n"] for t in totals)
        self.slices = [(t["_span"], chunk) for t in totals for chunk in range((t["n"] - 1) // slice_messages + 1)]

    def __len__(self) -> int:
        return len(self.slices)

    def land(self, slices: range) -> None:
        """Write these slices into the folder, one file each, dated in their order."""
        landed = set(sub_folders(self.spark, self.folder))
        wanted = [i for i in slices if f"replay_slice={i}" not in landed]
        if not wanted:
            return
        numbers = self.spark.createDataFrame([(*self.slices[i], i) for i in wanted],
                                             "_span long, _chunk long, replay_slice int")
        (self._cut.join(F.broadcast(numbers), ["_span", "_chunk"])
         .select(*MESSAGE_SCHEMA.fieldNames(), "replay_slice").repartition("replay_slice")
         .write.mode("append").partitionBy("replay_slice").parquet(self.folder))
        date_files_in_order(self.spark, [f"{self.folder}/replay_slice={i}" for i in wanted])

    def run(self, start_queries: Callable[[], list[StreamingQuery]], slices: range | None = None) -> None:
        """For each slice: land it, start the queries (``availableNow``) and wait for them."""
        for i in (slices if slices is not None else range(len(self))):
            self.land(range(i, i + 1))
            self._finish_started(start_queries)

    def drain(self, start_queries: Callable[[], list[StreamingQuery]], slices: range | None = None) -> None:
        """Land all slices, then start the queries once and wait until they have processed them in order."""
        self.land(slices if slices is not None else range(len(self)))
        self._finish_started(start_queries)

    def _finish_started(self, start_queries: Callable[[], list[StreamingQuery]]) -> None:
        with state_partitions(self.spark, self.messages):
            started = start_queries()
        finish(started)


def slice_number() -> Column:
    """The slice that a row of the stream was read from. Use it before any shuffle."""
    return F.regexp_extract(F.input_file_name(), "replay_slice=([0-9]+)", 1).cast("int")


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for the queries to end; raises if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")

"""Profiles of the position topic: skew, re-landing, lateness and raw tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.payload import tokens, utf8_text
from headway.operators.reports import top_k

# Payload times are local wall-clock, one hour ahead of UTC in the covered period.
LOCAL_UTC_OFFSET_S = 3600


def count_by_key(df: DataFrame, key, name: str = "key", count_name: str = "count") -> DataFrame:
    """Rows per key (a column or column name); missing keys form one group.

    Counts are combined in each task before the shuffle, so a key holding a
    large share of the rows moves one partial count per task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return df.groupBy(key_col.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def top_keys(counts: DataFrame, k: int = 5, name: str = "key", count_name: str = "count") -> DataFrame:
    """The ``k`` largest groups of :func:`count_by_key`, ties by key (missing key first)."""
    order = [F.col(count_name).desc(), F.col(name).asc_nulls_first()]
    return top_k(counts, order, k).select(F.col("rank").cast("int").alias("rank"), name, count_name)


def messages_per_vehicle(messages: DataFrame) -> DataFrame:
    """Messages per vehicle key of the position topic, keys compared as exact text."""
    return count_by_key(messages, utf8_text(F.col("msg_key")), "vehicle_id", "messages")


def word_counts(messages: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token of the raw message text."""
    return (messages.select(F.explode(tokens(utf8_text(F.col("msg_value")))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def relanded_messages(messages: DataFrame) -> DataFrame:
    """Broker records (topic, partition, offset) landed more than once."""
    return (messages.groupBy("topic", "kafka_partition", "kafka_offset")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def ping_arrival_lag(decoded: DataFrame, local_offset_s: int = LOCAL_UTC_OFFSET_S) -> DataFrame:
    """How late messages reach the broker per topic, to choose the allowed lateness."""
    lag = ((F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / F.lit(1e6)) + F.lit(float(local_offset_s))
    return (decoded.where(F.col("event_ts").isNotNull()).withColumn("lag_s", lag)
            .groupBy("topic").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("lag_s") > 60).alias("late_60"),
                F.count_if(F.col("lag_s") < 0).alias("ahead"),
                F.max("lag_s").alias("max_lag_s")))


def partition_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that a shuffle on ``keys`` sends to each partition (0 for empty ones), to spot skew.

    Rows are placed by the hash that Spark itself shuffles by, so this shows the spread before
    adaptive execution merges small partitions.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.groupBy(F.pmod(F.hash(*keys), F.lit(n)).alias("partition")).agg(F.count(F.lit(1)).alias("rows")))
    return (spark.range(n).select(F.col("id").cast("int").alias("partition"))
            .join(counts, "partition", "left")
            .select("partition", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))

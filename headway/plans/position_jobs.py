"""Jobs over the landed position topic: decoding, quarantine and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import profiling
from headway.plans import common
from headway.session import job_dir
from headway.sources.positions import malformed_positions


def decoded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded with the declared payload schema."""
    common.session(spark)
    return common.decoded(spark, data_dir)


def malformed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be matched, with the reason, saved as their own table."""
    common.session(spark)
    out = job_dir(spark, "malformed-pings")
    malformed_positions(common.messages(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def relanded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records landed more than once."""
    common.session(spark)
    return profiling.relanded_messages(common.messages(spark, data_dir))


def ping_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker arrival lag of the messages per topic."""
    common.session(spark)
    return profiling.ping_arrival_lag(common.decoded(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per vehicle key."""
    common.session(spark)
    return profiling.messages_per_vehicle(common.messages(spark, data_dir))


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest vehicle keys."""
    common.session(spark)
    counts = profiling.messages_per_vehicle(common.messages(spark, data_dir))
    return profiling.top_keys(counts, 5, "vehicle_id", "messages")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the raw message text."""
    common.session(spark)
    return profiling.word_counts(common.messages(spark, data_dir))

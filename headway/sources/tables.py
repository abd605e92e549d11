"""Landed input tables, one Parquet data set per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOP_RESPONSES = "stop_responses"
LINE_RESPONSES = "line_responses"
DEPARTURE_RESPONSES = "departure_responses"
PING_MESSAGES = "ping_messages"
DELAY_DOCS = "delay_docs"
OLDER_DELAY_DOCS = "older_delay_docs"
MANUAL_DELAYS = "manual_delays"


# Session setting: number of partitions to deal every landed table out to. Unset by
# default. Of use where tables are single files with one row group, which one task
# would read and parse alone; elsewhere it only adds a shuffle.
SCAN_PARTITIONS = "headway.scan.partitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, read as its files are split unless SCAN_PARTITIONS is set."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    parts = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(parts)) if parts else df

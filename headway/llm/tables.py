"""Landed tables the training-data jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, read as its files are split."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

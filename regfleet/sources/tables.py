"""Readers for the tables in a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regfleet.sources import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; logs with a fixed layout are read with their explicit schema."""
    reader = spark.read
    schema = schemas.FIXED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "polls")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored wide history table; several writers may have added columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)

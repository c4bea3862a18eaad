"""Loading the input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``folder``; rows are parsed where they are read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

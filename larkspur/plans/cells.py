"""Wide-column export job: one decoded row per cell.

Input: ``cell_rows`` (``row_key binary, cells array<struct<family, qualifier, value, ts>>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur import tables
from larkspur.sources.cells import flatten_cells


def cells_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every cell, decoded as UTF-8 text."""
    return flatten_cells(tables.load(spark, folder, "cell_rows"))

"""Wide-column table exports: a row key and an array of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.text import decode_text


def flatten_cells(rows: DataFrame, key: str = "row_key", cells: str = "cells") -> DataFrame:
    """One decoded row per cell: ``row_key, family, qualifier, value, ts``.

    Every version of a cell is kept; rows without cells give nothing. Bytes are decoded as
    UTF-8 with invalid sequences replaced, and a null value stays null.
    """
    exploded = rows.select(F.col(key).alias("_key"), F.inline(F.col(cells)))
    return exploded.select(
        decode_text("_key").alias("row_key"),
        decode_text("family").alias("family"),
        decode_text("qualifier").alias("qualifier"),
        decode_text("value").alias("value"),
        F.col("ts").cast("bigint").alias("ts"),
    )

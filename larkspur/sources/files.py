"""File readers. Schemas are declared wherever the format allows, so that no job pays for a
second scan to infer them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text: ``value string``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Delimited text with a header. Without a schema every column is a string
    (cast them with ``operators.parsing.conform``); inference is never switched on silently."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Quotes are doubled inside quoted text, backslashes are plain, and spaces at the ends of a field belong to it.
EXACT_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_exact_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write delimited text with a header in every file, from which ``read_exact_csv`` restores each value.

    Null is an empty field, empty text a quoted one."""
    df.write.options(**EXACT_CSV, sep=sep, header="true", nullValue="", emptyValue='""', quoteAll="false").csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ";") -> DataFrame:
    """Read delimited text with headers under a declared schema, telling null from empty text.

    Quoted text may hold separators, quotes and line breaks. A field that doesn't fit its type is null."""
    # The reader takes text equal to its null value for null. An unquoted empty field gets a value that no text has.
    nothing = uuid.uuid4().hex
    return spark.read.schema(schema).options(
        **EXACT_CSV, sep=sep, header="true", multiLine="true", nullValue=nothing, emptyValue="", enforceSchema="true").csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines. Pass a schema for production reads; without one Spark infers it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LibSVM text as ``(label double, features vector)`` via Spark's own data source."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A table from literal rows (small lookup tables, test inputs)."""
    return spark.createDataFrame(rows, schema)


def number_range(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The integers 0..n-1 as ``id bigint``."""
    return spark.range(0, n, 1, partitions)


__all__ = ["read_lines", "read_csv", "write_exact_csv", "read_exact_csv", "read_json", "read_libsvm", "from_rows", "number_range",
           "stream_lines", "stream_json", "random_normal"]


def stream_lines(spark: SparkSession, folder: str | None = None, host: str | None = None,
                 port: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Unbounded text lines (``value string``): new files of a folder, or a socket when
    ``host`` and ``port`` are given. A folder is the scalable default: every executor reads
    it and a restart replays from the checkpoint; a socket is one connection on the driver."""
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def stream_json(spark: SparkSession, folder: str, schema: T.StructType | str,
                files_per_batch: int | None = None) -> DataFrame:
    """New JSON-lines files of a folder as a stream, under a declared schema (file streams
    never infer one). A value of the wrong JSON type reads as null."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(folder)


def random_normal(spark: SparkSession, n: int, seed: int = 7, partitions: int | None = None) -> DataFrame:
    """``n`` standard normal values (``id, value``), generated in parallel from a seed."""
    return spark.range(0, n, 1, partitions).select("id", F.randn(seed).alias("value"))

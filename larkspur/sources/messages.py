"""Message-log records (Kafka's column layout) from a live topic or a dump of one.

A record is ``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, timestampType int``. A position ``(topic, partition, offset)``
identifies a record; a dump may hold the same record twice, so batch jobs deduplicate
on the position before counting anything.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.text import decode_text

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

POSITION = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Each position once, for a batch frame that holds the position columns.

    Copies of a record are identical in every column, so dropping repeated rows is dropping
    repeated positions. A row-level ``distinct`` plans as a hash aggregate (partial per task,
    then final), while ``dropDuplicates`` on the position would have to carry the binary
    payload through a sort-based aggregate. Streams use ``streaming.jobs.unique_records``,
    which bounds its state with a watermark."""
    missing = [c for c in POSITION if c not in records.columns]
    if missing:
        raise ValueError(f"records need the position columns; missing {missing}")
    return records.distinct()


def topic(records: DataFrame, name: str) -> DataFrame:
    """Records of one topic (the filter reaches the Parquet scan of a dump)."""
    return records.where(F.col("topic") == name)


def decoded(records: DataFrame) -> DataFrame:
    """Keys and values decoded as UTF-8 text, with the record's position and time."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        decode_text("key").alias("key"), decode_text("value").alias("value"),
    )


def stream_kafka(spark: SparkSession, servers: str, topics: list[str] | str,
                 starting: str | dict = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to topics of a Kafka cluster as a stream with the record columns above.

    ``starting`` is ``"latest"``, ``"earliest"`` or a ``{topic: {partition: offset}}`` map,
    as built by ``streaming.offsets.starting_offsets``. Needs the Kafka connector on the
    class path.
    """
    if isinstance(topics, (list, tuple)):
        topics = ",".join(topics)
    start = starting if isinstance(starting, str) else json.dumps(starting)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", start))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_record_files(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Read landed record files (Parquet, record columns) as a stream, oldest file first; without
    ``files_per_batch`` a batch takes all files there are.

    This is the replay path for archived topic data: the same streaming jobs run over it
    as over a live subscription.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)

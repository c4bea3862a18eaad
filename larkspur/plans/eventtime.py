"""Event-time jobs over the timed-words topic (``time,word word...`` lines) as batches.

``late_data_window_count`` audits late data: it reports the tumbling-window counts a
watermarked stream with hourly micro-batches would keep, and which rows it would drop. The
streaming job itself is ``streaming.jobs.late_data_count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.time import hours_since
from larkspur.operators.windows import late_window_counts
from larkspur.plans.messages import BATCH_ORIGIN, topic_lines
from larkspur.session import use_utc
from larkspur.streaming.jobs import timed_word_rows


def timed_word_events(spark: SparkSession, folder: str) -> DataFrame:
    """``timestamp, batch_id, event_time, word`` rows of the timed-words topic, each record
    once; ``batch_id`` is the hour of the record's append time."""
    use_utc(spark)
    lines = topic_lines(spark, folder, "timed_words", extra=("timestamp",))
    return timed_word_rows(lines.withColumn("batch_id", hours_since("timestamp", BATCH_ORIGIN)))


def late_data_audit(spark: SparkSession, folder: str, size: str = "5 seconds",
                    delay: str = "10 seconds") -> tuple[DataFrame, DataFrame]:
    """``(counts, late_rows)`` of the hourly-batch watermark rule."""
    return late_window_counts(timed_word_events(spark, folder), "batch_id", "event_time", size, delay)


def late_data_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling 5-second word counts with rows later than a 10-second watermark dropped."""
    counts, _ = late_data_audit(spark, folder)
    return counts


def late_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the watermark drops as late: ``late_rows``."""
    _, late = late_data_audit(spark, folder)
    return late.agg(F.count(F.lit(1)).alias("late_rows"))

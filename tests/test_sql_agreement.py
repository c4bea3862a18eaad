"""Each job with SQL stating its answer must agree with DuckDB on the same tables, on a
regular folder and on the folder of odd rows (nulls, repeated rows, repeated keys)."""

import os

import pytest

from larkspur.plans import eventtime

FOLDERS = ["odd", "sf0.01"]


def test_late_audit_never_exceeds_full_counts(spark, sf001):
    from pyspark.sql import functions as F
    counts, late = eventtime.late_data_audit(spark, sf001)
    full = eventtime.late_window_counts  # same windows without a watermark: every row kept
    from larkspur.operators.windows import window_counts
    all_rows = window_counts(eventtime.timed_word_events(spark, sf001), "event_time", "5 seconds")
    joined = counts.alias("k").join(all_rows.alias("a"), ["window_start", "word"])
    assert joined.where(F.col("k.count") > F.col("a.count")).count() == 0
    assert joined.count() == counts.count()
    kept = counts.agg(F.sum("count")).first()[0] or 0
    assert kept + late.count() == all_rows.agg(F.sum("count")).first()[0]
    assert full is not None

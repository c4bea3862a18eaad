"""Time windows over event or arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def window_counts(events: DataFrame, time_col: str, size: str, slide: str | None = None,
                  key: str = "word") -> DataFrame:
    """Counts per (window, key) over half-open windows ``[start, start + size)``.

    Window starts are multiples of ``slide`` since the epoch; with a slide shorter than the
    size every event counts in each window that contains it. Works on streams unchanged.
    """
    win = F.window(time_col, size, slide or size)
    return (events.groupBy(win.alias("w"), F.col(key))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key, "count"))


def late_window_counts(events: DataFrame, batch_col: str, time_col: str, size: str, delay: str,
                       key: str = "word") -> tuple[DataFrame, DataFrame]:
    """Tumbling window counts as a watermarked stream would report them, as a batch job.

    ``batch_col`` numbers the micro-batches in arrival order. The watermark in force for a
    batch is the greatest event time of all earlier batches minus ``delay``; a row whose
    window ends at or before it is dropped as late. Returns ``(counts, late_rows)``; the
    second frame holds the dropped rows, so a caller can report how many were late.

    The per-batch maxima have one row per batch, so the running maximum (one task) and the
    join back are bounded by the number of batches, not by the data.
    """
    win = F.window(time_col, size)
    rows = events.select(batch_col, time_col, key, win.alias("w"))
    per_batch = events.groupBy(batch_col).agg(F.max(time_col).alias("_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(batch_col, (F.max("_max").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("_wm"))
    # The marks come out of a shuffle, so adaptive execution sees that they are one row per
    # batch and broadcasts them.
    tagged = rows.join(marks, batch_col, "left")
    late = F.col("_wm").isNotNull() & (F.col("w.end") <= F.col("_wm"))
    kept = tagged.where(~late)
    counts = (kept.groupBy("w", key).agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count"))
    return counts, tagged.where(late).drop("w", "_wm")


def sessions(events: DataFrame, key: str, time_col: str, gap: str, *counts: str) -> DataFrame:
    """Runs of events of one key with at most ``gap`` between neighbours: ``key, session_start, session_end``, and sums of ``counts``.

    Events of a key at the same time are added up first. A very busy key then has one row for each moment, not for each event.
    """
    moments = events.groupBy(key, time_col).agg(*[F.sum(name).alias(name) for name in counts])
    # A session ends before its last event's gap is over; the microsecond includes an event exactly at its end.
    runs = moments.groupBy(key, F.session_window(time_col, f"{gap} 1 microsecond")).agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"), *[F.sum(name).alias(name) for name in counts])
    return runs.drop("session_window")


def peaks(events: DataFrame, key: str, time_col: str, span: int) -> DataFrame:
    """The busiest stretch of ``span`` seconds of each key: ``key, requests, peak, peak_start``.

    A stretch may start at any event; of equal ones the earliest counts. Time is cut into slices that overlap by a stretch, so that no
    task sees more of a busy key than the seconds of one slice.
    """
    slice_size = max(3600, span)
    seconds = events.groupBy(key, F.unix_seconds(time_col).alias("_at")).agg(F.count(F.lit(1)).alias("_seen"))
    own = F.floor(F.col("_at") / slice_size)
    before = F.floor((F.col("_at") - (span - 1)) / slice_size)
    sliced = seconds.select("*", own.alias("_own"), F.explode(F.array_distinct(F.array(own, before))).alias("_slice"))
    ahead = Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(0, span - 1)
    counted = sliced.withColumn("_peak", F.sum("_seen").over(ahead)).where(F.col("_own") == F.col("_slice"))
    best = F.max(F.struct("_peak", (-F.col("_at")).alias("_at")))
    return counted.groupBy(key).agg(F.sum("_seen").alias("requests"), best.alias("_best")).select(
        key, "requests", F.col("_best._peak").alias("peak"), F.timestamp_seconds(-F.col("_best._at")).alias("peak_start"))

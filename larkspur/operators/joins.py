"""Joins: size-checked broadcast, equi-joins and the binned range join.

Spark plans a join whose only condition is ``value BETWEEN lo AND hi`` as a nested loop
(points x ranges). Here ranges and points meet in bins, and the join is an equi-join on the bin with the
``BETWEEN`` kept as a residual filter. Longer ranges lie in wider bins, so that none touches many.
A point has one bin of each width in use, so no pair is produced twice, and the result equals the theta join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import cut_lineage

# Largest number of rows a side may have to be broadcast. A broadcast copy goes to every
# executor, so this bounds executor memory, not just the driver's.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when the side turns
    out to be large; then the frame is returned unmarked and Spark shuffles both sides.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small


def equi_join(left: DataFrame, right: DataFrame, on, how: str = "inner",
              broadcast_right: bool = False, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join on equal keys; the right side is broadcast only when asked and proven small."""
    if broadcast_right:
        right, _ = bounded_broadcast(right, max_rows)
    return left.join(right, on, how)


def bin_ranges(ranges: DataFrame, lo: str, hi: str, width: int, least: int, most: int) -> DataFrame:
    """Repeat each range for every bin it touches (column ``_bin``). Inverted ranges and
    ranges with a null bound contain nothing and are dropped first. Values lie between ``least``
    and ``most``; what a range covers beyond them needs no bins."""
    valid = _valid(ranges, lo, hi).where((F.col(hi) >= least) & (F.col(lo) <= most))
    bins = F.sequence(F.floor(F.greatest(F.col(lo), F.lit(least)) / width).cast("bigint"),
                      F.floor(F.least(F.col(hi), F.lit(most)) / width).cast("bigint"))
    return valid.withColumn("_bin", F.explode(bins))


def _valid(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    return ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))


def range_join(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               width: int = 1 << 20, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every (point, range) pair with ``lo <= value <= hi``, both bounds inclusive.

    ``width`` should be near the typical range length. Ranges longer than it lie in bins 16, 256, ... times as wide,
    so that each touches two bins at most; points are repeated only for the widths that occur. The binned ranges are broadcast
    when they have at most ``max_rows`` rows; otherwise both sides shuffle on the bin, and adaptive
    execution splits a bin that a hot point value makes too large.
    """
    # Rounding can't lose a pair: a bin never decreases as the value grows.
    bin_of = lambda number, level: F.floor(number.cast("double") / (width * F.pow(F.lit(16.0), level))).cast("bigint")
    length = F.col(hi).cast("double") - F.col(lo).cast("double")
    level = F.greatest(F.lit(0), F.ceil(F.log(16.0, F.greatest(length, F.lit(1.0)) / width))).cast("int")
    sized = _valid(ranges, lo, hi).withColumn("_level", level)
    levels = sorted(row["_level"] for row in sized.select("_level").distinct().collect()) or [0]
    binned, _ = bounded_broadcast(sized.withColumn("_bin", F.explode(F.sequence(
        bin_of(F.col(lo), F.col("_level")), bin_of(F.col(hi), F.col("_level"))))), max_rows)
    known = points.where(F.col(value).isNotNull())
    keyed = known.withColumn("_level", F.lit(levels[0]) if len(levels) == 1 else F.explode(F.lit(levels))).withColumn(
        "_bin", bin_of(F.col(value), F.col("_level")))
    return (keyed.join(binned, ["_level", "_bin"])
            .where(F.col(value).between(F.col(lo), F.col(hi)))
            .drop("_level", "_bin"))


def resolve_overlaps(ranges: DataFrame, lo: str, hi: str, payload: list[str], prefer: list,
                     bounds: tuple[int, int], width: int = 1 << 20) -> DataFrame:
    """Cut the ranges into disjoint segments ``_bin, seg_lo, seg_hi`` (inclusive), each with the
    ``payload`` of its winning range: among the ranges covering it, the first in ``prefer``.

    Works on the range table only. Inside each bin every range edge is a cut point, so a range
    either covers a whole segment or misses it; the segments of a bin are numbered with a
    window partitioned by bin, so no step sees more than one bin's cut points.
    """
    binned = bin_ranges(ranges, lo, hi, width, *bounds)
    bin_lo = F.col("_bin") * width
    cuts = binned.select("_bin", F.greatest(F.col(lo), bin_lo).alias("cut")).unionByName(
        binned.select("_bin", (F.least(F.col(hi), bin_lo + (width - 1)) + 1).alias("cut"))).distinct()
    w = Window.partitionBy("_bin").orderBy("cut")
    segments = (cuts.withColumn("_next", F.lead("cut").over(w)).where(F.col("_next").isNotNull())
                .select("_bin", F.col("cut").alias("seg_lo"), (F.col("_next") - 1).alias("seg_hi")))
    covering = segments.join(binned, "_bin").where((F.col(lo) <= F.col("seg_lo")) & (F.col(hi) >= F.col("seg_hi")))
    order = F.struct(*[c if not isinstance(c, str) else F.col(c) for c in prefer])
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_best")
    return (covering.groupBy("_bin", "seg_lo", "seg_hi").agg(best)
            .select("_bin", "seg_lo", "seg_hi", *[F.col(f"_best.{c}").alias(c) for c in payload]))


def range_lookup(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
                 payload: list[str], prefer: list, width: int = 1 << 20,
                 max_rows: int = MAX_BROADCAST_ROWS, bounds: tuple[int, int] | None = None) -> DataFrame:
    """At most one range per point: among the ranges containing it, the first in ``prefer``
    (negate a column to prefer its largest value). Points in no range are dropped; every
    other column of ``points`` is kept.

    The choice is made once on the range table (``resolve_overlaps``); each point then
    matches at most one disjoint segment, so the points are never grouped or shuffled to pick
    a winner. With the segments broadcast the lookup is a map-side join.

    ``bounds`` are the least and the greatest value that a point can have; without them they are looked up.
    """
    if bounds is None:
        bounds = points.agg(F.min(value), F.max(value)).first()
        bounds = (0, -1) if bounds[0] is None else tuple(bounds)
    # The segments are written to the shared checkpoint folder once, so the size check and the
    # join read them instead of recomputing them (and a lost executor rereads the files).
    resolved = cut_lineage(resolve_overlaps(ranges, lo, hi, payload, prefer, bounds, width))
    segments, _ = bounded_broadcast(resolved, max_rows)
    keyed = points.withColumn("_bin", F.floor(F.col(value) / width).cast("bigint"))
    return (keyed.join(segments, "_bin")
            .where(F.col(value).between(F.col("seg_lo"), F.col("seg_hi")))
            .drop("_bin", "seg_lo", "seg_hi"))

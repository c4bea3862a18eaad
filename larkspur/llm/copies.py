"""Exact duplicates by progressive refinement: length, then a hash of the start, then the full hash.

Each step drops the texts that the step before proved unique, so that full hashes are compared only
where a copy is still possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from larkspur.session import cut_lineage


def without_space(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def fingerprints(documents: DataFrame, start: int = 64) -> DataFrame:
    """Length, hash of the first ``start`` characters and SHA-256 of each text without its white space.

    ``rank`` orders the rows of a group: the longest original text first, then the smallest id; null
    ids come last. ``place`` tells repeated rows apart. Each text is read once.
    """
    plain = documents.select("doc_id", _rank(), F.monotonically_increasing_id().alias("place"), without_space(F.col("text")).alias("plain"))
    return cut_lineage(plain.select("doc_id", "rank", "place", F.length("plain").alias("length"),
                                    F.xxhash64(F.substring("plain", 1, start)).alias("start"), F.sha2("plain", 256).alias("digest")))


def possible_copies(prints: DataFrame) -> DataFrame:
    """The fingerprints whose length, and then whose length and start, occur more than once."""
    for keys in (["length"], ["length", "start"]):
        repeated = prints.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1").select(*keys)
        prints = prints.join(repeated, keys, "left_semi")
    return prints


def copy_groups(prints: DataFrame) -> DataFrame:
    """``digest``, ``group_size`` and ``first`` (rank and place of the row that stays) of each group of copies."""
    return (possible_copies(prints).groupBy("digest")
            .agg(F.count("*").alias("group_size"), F.min(F.struct("rank", "place")).alias("first"))
            .where("group_size > 1"))


def _rank() -> Column:
    return F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("chars"), F.col("doc_id").isNull().alias("unnamed"),
                    "doc_id").alias("rank")


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row per document with the row of its group that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat
    with the same id and text are told apart by their place, so that exactly one of a group stays.
    Null texts count as empty, and all empty texts are copies of each other. An empty table gives an
    empty result.
    """
    prints = fingerprints(documents)
    return prints.join(copy_groups(prints), "digest", "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.rank.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("place") == F.col("first.place"), F.lit(True)).alias("kept"), F.col("digest").alias("text_sha256"))

"""What each quality filter removes, for every order in which the filters could run.

A document is reduced to the set of filters that it fails. All documents with the same set behave
alike in every order, so the orders are folded over one counted cell for each set, not over documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: A: few words, B: repetitive, C: many capitals, D: markup characters, E: copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
COPY = 1 << FILTERS.index("E")


def _bits(*fails: Column) -> Column:
    """The conditions that hold as one number, the first in its lowest bit."""
    return sum((fail.cast("int") * (1 << place) for place, fail in enumerate(fails)), F.lit(0))


def failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text, and ``fails``: the filters A to D that it fails."""
    parts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = parts.select("*", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"))
    measured = split.select("doc_id", "part", "text", F.size("words").alias("words"),
                            F.size(F.array_distinct("words")).alias("distinct"), F.length("text").alias("length"))
    capitals = F.col("length") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    return measured.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _bits(
        F.col("words") < 100, 100 * F.col("distinct") < 80 * F.col("words"), 100 * capitals > 10 * F.col("length"),
        F.col("text").rlike(r"[#$%&*|]")).alias("fails"))


def cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each ``part`` and set of failed filters.

    Copies are counted before they meet, so that a text of which there are very many is no burden.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(name) == 1).cast("int")).alias(name) for name in ("quality", "toxic")])
    kind = ["digest", "part", "fails", "quality", "toxic"]
    single = failures(documents).join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"]).groupBy("doc_id", *kind).agg(
        F.count("*").alias("rows"))
    groups = single.groupBy(*kind).agg(F.min("doc_id").alias("first"), F.sum("rows").alias("rows"),
                                       F.coalesce(F.min_by("rows", "doc_id"), F.sum("rows")).alias("of_first"))
    least = F.min("first").over(Window.partitionBy("digest"))
    originals = groups.select("*", F.when(F.col("first").eqNullSafe(least), F.col("of_first")).otherwise(0).alias("originals"))
    both = originals.select("part", "quality", "toxic", F.inline(F.array(
        F.struct("fails", F.col("originals").alias("rows")),
        F.struct((F.col("fails") + COPY).alias("fails"), (F.col("rows") - F.col("originals")).alias("rows")))))
    return both.groupBy("part", "fails").agg(
        F.sum("rows").alias("rows"), *[F.sum(F.col(name) * F.col("rows")).alias(name) for name in ("quality", "toxic")])


def _steps(order: Column) -> Column:
    """What one cell adds to each step of an order, given as the bits of its filters."""
    def step(state: Column, bit: Column) -> Column:
        fails, gone = F.col("fails").bitwiseAND(bit) > 0, state["gone"]
        holds = {"kept": ~fails & ~gone, "removed": fails & ~gone, "redundant": fails & gone, "unique_fails": F.col("fails") == bit,
                 "good_lost": fails & ~gone, "toxic_lost": fails & ~gone}
        weights = {"good_lost": "quality", "toxic_lost": "toxic"}
        counts = F.struct(*[F.when(holds[name], F.col(weights.get(name, "rows"))).otherwise(F.lit(0).cast("long")).alias(name) for name in COUNTS])
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    none = F.array().cast(f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>")
    return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda state: state["steps"])


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part`` (language), order of the five filters, and step in it.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that fail its filter but
    were removed before, ``unique_fails`` those that fail no other filter. ``good_lost`` and ``toxic_lost`` are the
    labelled ones removed here, ``shapley`` is what the step's filter removes, summed over all orders.

    A null text counts as empty and a null language as an empty one. A copy is a text that also belongs to a smaller
    ``doc_id``; a null id is larger than all others. An empty table gives no rows.
    """
    orders = F.lit([[1 << FILTERS.index(name) for name in order] for order in ORDERS])
    folded = cells(documents, labels).select("part", F.flatten(F.transform(orders, _steps)).alias("steps"))
    zeros = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS]), len(ORDERS) * len(FILTERS))
    add = lambda one, other: F.struct(*[(one[name] + other[name]).alias(name) for name in COUNTS])
    # A part has at most 32 cells, one for each set of filters.
    summed = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.aggregate(
        "cells", zeros, lambda total, cell: F.zip_with(total, cell, add)).alias("steps"))
    rows = summed.select("part", F.posexplode("steps").alias("place", "counts")).select(
        "part", F.get(F.lit(ORDERS), F.floor(F.col("place") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("place") % len(FILTERS) + 1).alias("step"), "counts.*")
    same = Window.partitionBy("part", F.substring("filter_order", F.col("step"), 1))
    return rows.select("*", F.sum("removed").over(same).alias("shapley"))

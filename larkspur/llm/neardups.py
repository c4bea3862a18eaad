"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

MinHash bands bring together texts that may be similar. Inside each such group, pairs compare their
MinHash values a few at a time and are dropped once the posterior probability of reaching the
threshold is tiny. The pairs that remain are verified on their whole n-gram sets. Large groups are
cut into blocks that meet each other in separate tasks, and tasks return counts and a spanning
forest, never all pairs.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larkspur.llm import words
from larkspur.llm.components import connected_components
from larkspur.session import fresh_folder

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 18, 6
#: MinHash values compared for pruning, and how many of them at a time.
VALUES, STEP = 96, 16
#: Members of a group that one task compares with as many others.
BLOCK = 384
#: Width of the strips in which n-gram sets are intersected.
STRIP = 8192


@lru_cache(maxsize=4)
def factors(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(shingles: np.ndarray, starts: np.ndarray, count: int, seed: int) -> np.ndarray:
    """``count`` MinHash values of each set; the sets follow one another and none is empty."""
    found = np.empty((len(starts), count), np.uint32)
    for place, factor in enumerate(factors(count, seed)):
        turned = shingles * factor
        found[:, place] = np.minimum.reduceat(turned ^ (turned >> np.uint32(15)), starts)
    return found


def shingle_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit hashes of the word n-grams of each text, sorted, with their rows.

    A text of fewer words than ``size`` has one n-gram of all its words, one without words none.
    """
    found = words.read(texts)
    rows = np.append(found.rows, np.full(size, -1))
    hashes, count = np.append(found.hashes, np.zeros(size, np.uint64)), len(found.rows)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        same = rows[place:place + count] == rows[:count]
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(same, hashes[place:place + count], np.uint64(place))
    whole = rows[size - 1:size - 1 + count] == rows[:count]
    first = np.append(True, found.rows[1:] != found.rows[:-1])[:count]
    keep = whole | first
    pairs = np.unique((rows[:count][keep].astype(np.uint64) << np.uint64(32)) | (words.mix(total[keep]) >> np.uint64(32)))
    return pairs.astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64)


def _sketch(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Each row with the key of its n-gram set, the set itself, and a hash for each band."""
    shingles, rows = shingle_sets(piece["text"])
    filled, starts = np.unique(rows, return_index=True)
    keys = np.zeros((piece.num_rows, 2), np.uint64)
    bands = np.zeros((len(filled), BANDS), np.uint64)
    if len(filled):
        wide = words.mix(shingles.astype(np.uint64) + np.uint64(1))
        keys[filled] = np.stack([np.add.reduceat(wide, starts), np.add.reduceat(words.mix(wide ^ np.uint64(99)), starts)], 1)
        values = signatures(shingles, starts, BANDS * BAND_ROWS, 1).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
        bands += np.arange(BANDS, dtype=np.uint64)
        for place in range(BAND_ROWS):
            bands = words.mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, :, place])
    data = shingles.tobytes()
    cuts = np.searchsorted(rows, np.arange(piece.num_rows + 1)) * 4
    has = np.bincount(filled, minlength=piece.num_rows)
    return pa.record_batch({
        "doc_id": piece["doc_id"], "record": piece["record"], "place": piece["place"],
        "key": pa.array([f"{high:016x}{low:016x}" for high, low in keys.tolist()]),
        "node": keys[:, 0].view(np.int64),
        "shingles": pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "bands": pa.ListArray.from_arrays(np.append(0, np.cumsum(has * BANDS)).astype(np.int32), bands.ravel().view(np.int64)),
    })


@lru_cache(maxsize=8)
def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal values after each step for which a pair may still be similar enough.

    With a flat prior, the probability that a similarity behind ``m`` equal values of ``n`` reaches
    the threshold is that of at most ``m`` successes in ``n + 1`` draws at the threshold.
    """
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def likely_pairs(shingles: np.ndarray, starts: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float = THRESHOLD,
                 tolerance: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs between ``left`` and ``right`` members that may reach the threshold by their MinHash values."""
    one, other = (side.ravel() for side in np.meshgrid(left, right, indexing="ij"))
    ahead = one < other if left is right else one != other
    return likely(shingles, starts, one[ahead], other[ahead], threshold, tolerance)


def likely(shingles: np.ndarray, starts: np.ndarray, one: np.ndarray, other: np.ndarray, threshold: float = THRESHOLD,
           tolerance: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Those of the given pairs of members that may reach the threshold by their MinHash values."""
    values = signatures(shingles, starts, VALUES, 2)
    equal = np.zeros(len(one), np.int64)
    for place, needed in zip(range(0, VALUES, STEP), needed_matches(threshold, tolerance)):
        for column in values[:, place:place + STEP].T:
            equal += column[one] == column[other]
        alive = equal >= needed
        one, other, equal = one[alive], other[alive], equal[alive]
    return one, other


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs between ``left`` and ``right`` members whose sets reach the threshold."""
    sizes = np.array([len(one) for one in sets])
    shingles = np.concatenate(sets)
    one, other = likely_pairs(shingles, np.append(0, np.cumsum(sizes)[:-1]), left, right, threshold)
    if not len(one):
        return one, other
    common = _common(shingles, np.repeat(np.arange(len(sets)), sizes), np.unique(one), np.unique(other), one, other)
    similar = common >= threshold * (sizes[one] + sizes[other] - common) - 1e-6
    return one[similar], other[similar]


def _common(shingles, owners, left, right, one, other) -> np.ndarray:
    """Size of the intersection of each pair, by products of strips of the membership table."""
    wanted = np.isin(owners, np.union1d(left, right))
    codes, owners = np.unique(shingles[wanted], return_inverse=True)[1], owners[wanted]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(codes[-1]) + 1, STRIP):
        low, high = np.searchsorted(codes, [start, start + STRIP])
        sides = []
        for side in (left, right):
            member = np.isin(owners[low:high], side)
            table = np.zeros((len(side), STRIP), np.float32)
            table[np.searchsorted(side, owners[low:high][member]), codes[low:high][member] - start] = 1
            sides.append(table)
        total += sides[0] @ sides[1].T
    return total[np.searchsorted(left, one), np.searchsorted(right, other)]


def roots_of(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Smallest place linked to each place, directly or through others."""
    roots, before = np.arange(count), None
    while before is None or (before != roots).any():
        before = roots.copy()
        np.minimum.at(roots, one, before[other])
        np.minimum.at(roots, other, before[one])
        roots = roots[roots]
    return roots


def _compare(group: pa.Table) -> pa.Table:
    """Links of each member of two blocks of one group, and a member it is connected to."""
    table = group.combine_chunks()
    keys, blocks = table["key"].to_pylist(), table["block"].to_numpy()
    sets = [np.frombuffer(data.as_py(), np.uint32) for data in table["shingles"]]
    left = np.flatnonzero(blocks == table["one"][0].as_py())
    right = left if table["one"][0] == table["other"][0] else np.flatnonzero(blocks == table["other"][0].as_py())
    one, other = similar_pairs(sets, left, right) if len(left) and len(right) else (left[:0], left[:0])
    links = np.bincount(np.concatenate([one, other]), minlength=len(keys))
    roots, linked = roots_of(len(keys), one, other), np.flatnonzero(links)
    return pa.table({"key": pa.array([keys[place] for place in linked], pa.string()), "links": links[linked],
                     "root": pa.array([keys[place] for place in roots[linked]], pa.string())})


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def record_hash():
    """Identity of a row: rows with equal id and text count as one record."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def near_copies(documents: DataFrame) -> DataFrame:
    """The group of every document under links of at least 0.8 between sets of five-word n-grams.

    Returns ``doc_id``, ``class_id`` (smallest id of the group), ``links`` (other texts similar to
    this one), ``copies`` (rows with the same n-gram set, this one included), ``kept`` (one row of
    each group, also of repeated rows) and ``record``. Texts without any word, null ones too, count as
    copies of each other. An empty table gives an empty result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = _stored(documents.select("doc_id", "text", record_hash().alias("record"), F.monotonically_increasing_id().alias("place")).mapInArrow(
        words.per_slice("text", _sketch),
        f"doc_id {kind}, record long, place long, key string, node long, shingles binary, bands array<long>"), "sketches")
    banded = rows.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = connected_components(banded.join(shared, "band").where("node > least").select("node", "least"))
    members = rows.select("key", "node", "shingles").join(groups, "node").groupBy("key").agg(
        F.first("shingles").alias("shingles"), F.first("component").alias("component"))
    members = _stored(members, "members")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    meeting = placed.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "shingles", "component", "block", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"))
    found = _stored(meeting.groupBy("component", "one", "other").applyInArrow(_compare, "key string, links long, root string"), "links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("key", "root")).withColumnsRenamed({"node": "key", "component": "root"})
    return _with_classes(rows.select("doc_id", "record", "place", "key"), links.join(classes, "key"))


def _with_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "record", "place")
    texts = (rows.groupBy("key").agg(F.count("*").alias("copies"), F.min(rank).alias("first"))
             .join(classes, "key", "left").withColumn("root", F.coalesce("root", "key")))
    kept = texts.groupBy("root").agg(F.min("first").alias("kept"))
    texts = texts.join(kept, "root").select("key", "copies", F.coalesce("links", F.lit(0)).alias("links"), "kept")
    return rows.join(texts, "key").select(
        "doc_id", F.col("kept.doc_id").alias("class_id"), "links", "copies",
        (F.col("place") == F.col("kept.place")).alias("kept"), "record")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row of each group, the one with the smallest id; columns stay the same."""
    kept = near_copies(documents).where("kept").select("record").distinct()
    rows = documents.select(F.struct("*").alias("row"), record_hash().alias("record"))
    return rows.join(kept, "record", "left_semi").dropDuplicates(["record"]).select("row.*")

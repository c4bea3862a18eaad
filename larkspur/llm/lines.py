"""Fuzzy duplicate lines by MinHash over character shingles.

Each line gets a signature from the hashes of its shingles. Only lines that agree with another on a band of it
are looked at further. Those whose sketches are close too, directly or through others, form a group. Its lines
are compared on their whole sets of shingles, small groups many at a time, large ones in blocks that meet each
other in separate tasks. Tasks return a spanning forest, never all pairs.
Verified links join lines into components, of which one line stays.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from larkspur.llm import neardups, words
from larkspur.llm.components import connected_components
from larkspur.operators.joins import bounded_broadcast
from larkspur.session import cut_lineage

SHINGLE = 5
BANDS, BAND_ROWS = 16, 6
#: Lines are signed in parts of about so many bytes, which stay in the cache.
SIGN_BYTES = 1 << 16
#: A block of lines that one task compares with as many others holds about this many lines and bytes at most.
BLOCK_LINES, BLOCK_BYTES = 1024, 2 << 20
#: Codes of shingles held as bits at a time.
STRIP = 1 << 12
#: Bits of the sketches by which lines of one band are told apart before their texts meet.
SKETCH = 64


def _line_id() -> Column:
    return F.xxhash64("line")


def _characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each character as one number, and the number of characters of each line."""
    lines = pc.fill_null(lines, "").cast(pa.large_string())
    cuts = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8, int(cuts[-1] - cuts[0]), int(cuts[0]))
    if data.max(initial=0) < 0x80:
        return data.astype(np.uint64), np.diff(cuts)
    first = (data & 0xC0) != 0x80
    total = data.astype(np.uint64)
    for place in range(1, 4):
        inner = ~first[place:]
        for back in range(1, place):
            inner &= ~first[place - back:len(first) - back]
        total[:-place] += np.where(inner, data[place:], 0).astype(np.uint64) << np.uint64(8 * place)
    return total[first], np.diff(np.append(0, np.cumsum(first))[cuts - cuts[0]])


def shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line of every run of ``SHINGLE`` characters; a shorter line is one run, an empty one has none."""
    if not pc.sum(pc.binary_length(lines)).as_py():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, sizes = _characters(lines)
    count, ends = len(codes), np.cumsum(sizes)
    codes = np.append(codes, np.zeros(SHINGLE, np.uint64))
    total = codes[:count].copy()
    for place in range(1, SHINGLE):
        total *= np.uint64(words.BASE)
        total += codes[place:place + count]
    keep = np.ones(count, bool)
    for back in range(1, SHINGLE):
        keep[ends[sizes >= back] - back] = False
    for line in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        start, own = int(ends[line] - sizes[line]), 0
        for code in codes[start:start + SHINGLE].tolist()[:sizes[line]] + [0] * (SHINGLE - int(sizes[line])):
            own = (own * words.BASE + code) & 0xFFFFFFFFFFFFFFFF
        total[start], keep[start] = own, True
    return words.mix(total[keep]), np.repeat(np.arange(len(sizes)), np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0))


def _min_hashes(piece: pa.RecordBatch, count: int, seed: int) -> np.ndarray:
    """``count`` MinHash values of each line; no line is empty."""
    values = []
    for part in words.slices(piece, "line", SIGN_BYTES):
        hashes, rows = shingles(part["line"])
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        short, turned = (hashes >> np.uint64(32)).astype(np.uint32), np.empty(len(hashes), np.uint32)
        found = np.empty((count, len(starts)), np.uint32)
        for place, factor in enumerate(neardups.factors(count, seed)):
            np.minimum.reduceat(np.multiply(short, factor, out=turned), starts, out=found[place])
        values.append(found)
    return np.concatenate(values, axis=1)


def _sign(piece: pa.RecordBatch) -> pa.RecordBatch:
    """``id`` and ``bands`` of each different line; no line is empty.

    Two lines share each MinHash value with a probability equal to their similarity, independently of the
    others however short they are. At a similarity of 0.8, 99 % of pairs agree on a band.
    """
    piece = piece.take(np.sort(np.unique(piece["id"].to_numpy(), return_index=True)[1]))
    values = _min_hashes(piece, BANDS * BAND_ROWS, 3).astype(np.uint64).reshape(BAND_ROWS, BANDS, -1)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], piece.num_rows, axis=1)
    for place in range(BAND_ROWS):
        bands = words.mix(bands * np.uint64(words.BASE) + values[place])
    ends = np.arange(piece.num_rows + 1, dtype=np.int32) * BANDS
    return pa.record_batch({"id": piece["id"], "bands": pa.ListArray.from_arrays(ends, bands.T.ravel().view(np.int64))})


def _sketch(piece: pa.RecordBatch) -> pa.RecordBatch:
    """The lines with one bit from each of ``SKETCH`` further MinHash values: similar lines differ in few of them."""
    bits = words.mix(_min_hashes(piece, SKETCH, 5).astype(np.uint64)) & np.uint64(1)
    sketch = (bits << np.arange(SKETCH, dtype=np.uint64)[:, None]).sum(axis=0, dtype=np.uint64)
    return pa.record_batch({"id": piece["id"], "line": piece["line"], "sketch": sketch.view(np.int64)})


def most_apart(threshold: float, tolerance: float = 1e-6) -> int:
    """Most bits in which the sketches of two similar lines differ, but for a share of ``tolerance`` of the pairs."""
    odds, chance, bits = (1 - threshold) / 2, 1.0, -1
    while chance > tolerance:
        bits += 1
        chance -= comb(SKETCH, bits) * odds ** bits * (1 - odds) ** (SKETCH - bits)
    return bits


def _common(codes: np.ndarray, owners: np.ndarray, spans: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of codes that the two lines of each pair share, counted on bit sets of up to ``STRIP`` codes.

    The codes of a line lie below its span."""
    total = np.zeros(len(one), np.int64)
    for start in range(0, int(codes.max(initial=-1)) + 1, STRIP):
        here, met = (codes >= start) & (codes < start + STRIP), np.flatnonzero(spans[one] > start)
        lines = np.flatnonzero(spans > start)
        places, rows = codes[here] - start, np.searchsorted(lines, owners[here])
        width = (int(places.max(initial=0)) >> 6) + 1
        bits = np.zeros(len(lines) * width, np.uint64)
        np.add.at(bits, rows * width + (places >> 6), np.uint64(1) << (places & 63).astype(np.uint64))
        bits = bits.reshape(-1, width)
        for pair in range(0, len(met), 1024):
            some = met[pair:pair + 1024]
            left, right = (np.searchsorted(lines, side[some]) for side in (one, other))
            total[some] += np.bitwise_count(bits[left] & bits[right]).sum(axis=1, dtype=np.int64)
    return total


def _connect(hashes: np.ndarray, owners: np.ndarray, groups: np.ndarray, one: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """The smallest line that each line is similar to, directly or through others, by the given pairs.

    Both lines of a pair are in the same one of ``groups``; no line is empty."""
    count = len(groups)
    sizes = np.bincount(owners, minlength=count)
    # Codes count up from 0 in each group and leave out what only one line holds.
    keys, codes, held = np.unique((groups[owners].astype(np.uint64) << np.uint64(32)) | hashes, return_inverse=True, return_counts=True)
    numbers = np.append(0, np.cumsum(held > 1))
    edges = numbers[np.searchsorted(keys >> np.uint64(32), np.arange(groups.max(initial=0) + 2, dtype=np.uint64))]
    shared = held[codes] > 1
    codes, holders = numbers[codes[shared]] - edges[groups[owners[shared]]], owners[shared]
    spans = np.diff(edges)[groups]

    def link(one: np.ndarray, other: np.ndarray) -> None:
        common = _common(codes, holders, spans, one, other)
        reached = common >= threshold * (sizes[one] + sizes[other] - common) - 1e-6
        links.append((one[reached], other[reached]))

    def apart(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        roots = neardups.roots_of(count, *(np.concatenate(ends) for ends in zip(*links)))
        return one[roots[one] != roots[other]], other[roots[one] != roots[other]]

    close = np.minimum(sizes[one], sizes[other]) >= threshold * np.maximum(sizes[one], sizes[other]) - 1e-6
    one, other, links = one[close], other[close], []
    # One pair for each line connects most of them; what is connected already needs no further look.
    first = np.unique(other, return_index=True)[1]
    link(one[first], other[first])
    one, other = apart(one, other)
    if len(one):
        one, other = neardups.likely(hashes, np.append(0, np.cumsum(sizes)[:-1]), one, other, threshold)
        first = np.unique(other, return_index=True)[1]
        link(one[first], other[first])
        link(*apart(one, other))
    return neardups.roots_of(count, *(np.concatenate(ends) for ends in zip(*links)))


def _meetings(blocks: np.ndarray, ones: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each line's meeting of two blocks, and all pairs of lines between the blocks that meet."""
    order = np.lexsort((others, ones))
    new = np.append(True, (np.diff(ones[order]) != 0) | (np.diff(others[order]) != 0))[:len(order)]
    groups, pairs = np.empty(len(order), np.int64), []
    groups[order] = np.cumsum(new) - 1
    for rows in np.split(order, np.flatnonzero(new)[1:]):
        rows = np.sort(rows)
        left, right = rows[blocks[rows] == ones[rows[0]]], rows[blocks[rows] == others[rows[0]]]
        one, other = np.repeat(left, len(right)), np.tile(right, len(left))
        ahead = one < other if ones[rows[0]] == others[rows[0]] else slice(None)
        pairs.append((one[ahead], other[ahead]))
    return groups, *(np.concatenate(ends) for ends in zip(*pairs))


def _compare(threshold: float):
    """A function that links the similar lines of blocks that meet to the smallest line in reach."""
    def run(bundle: pa.Table) -> pa.Table:
        table = bundle.combine_chunks()
        ids = table["id"].to_numpy()
        groups, one, other = _meetings(*(table[name].to_numpy() for name in ("block", "one", "other")))
        hashes, rows = shingles(table["line"].combine_chunks())
        pairs = np.unique((rows.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
        roots = _connect(pairs.astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64), groups, one, other, threshold)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "root": ids[roots[linked]]})
    return run


def _likely_links(shared: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of lines in one band that may be similar by their sketches, enough of them to connect all such pairs.

    Most lines are close to the smallest of their band. Only those that are not meet all others.
    """
    rows = shared.join(members.select("id", "sketch"), "id")
    close = F.bit_count(F.col("sketch").bitwiseXOR(F.col("near_sketch"))) <= most_apart(threshold)
    other = rows.select("band", F.col("id").alias("near"), F.col("sketch").alias("near_sketch"))
    placed = cut_lineage(rows.join(other.withColumnRenamed("near", "least"), ["band", "least"])
                         .select("band", "id", "sketch", "least", close.alias("close")))
    rest = placed.where("not close").select("band", "id", "sketch").join(other, "band").where(close & (F.col("id") != F.col("near")))
    return placed.where("close and id <> least").select("id", "least").union(rest.select("id", "near"))


def line_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``node`` and ``component`` of the lines that have a near copy, over all texts."""
    lines = (documents.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''")
             .select(_line_id().alias("id"), "line"))
    banded = (lines.mapInArrow(words.per_slice("line", _sign), "id long, bands array<long>")
              .select("id", F.explode("bands").alias("band")))
    band = Window.partitionBy("band")
    shared = cut_lineage(banded.select("id", "band", F.min("id").over(band).alias("least"), F.max("id").over(band).alias("most"))
                         .where("least < most").drop("most").distinct())
    wanted, _ = bounded_broadcast(shared.select("id").distinct())
    members = cut_lineage(lines.join(wanted, "id").distinct().mapInArrow(
        words.per_slice("line", _sketch), "id long, line string, sketch long"))
    groups = connected_components(_likely_links(shared, members, threshold))
    members = cut_lineage(members.drop("sketch").join(groups.withColumnRenamed("node", "id"), "id"))
    share = F.greatest(F.count("*") / BLOCK_LINES, F.sum(F.octet_length("line")) / BLOCK_BYTES)
    sizes = members.groupBy("component").agg(F.ceil(share).cast("int").alias("blocks"))
    bundles = members.agg(F.ceil(share)).first()[0] or 1
    # A small group is one block, and many of them make up a bundle; each two blocks of a large one are a bundle of their own.
    whole, block = F.col("blocks") == 1, lambda number: F.xxhash64("component", number)
    placed = members.join(sizes, "component").withColumn("number", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meeting = placed.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "line", "component", whole.alias("whole"), block("number").alias("block"),
        block(F.least("number", "partner")).alias("one"), block(F.greatest("number", "partner")).alias("other"))
    bundle = F.when(F.col("whole"), F.pmod("component", F.lit(bundles))).otherwise(F.xxhash64("one", "other"))
    # Short rows stand for long work here; a stated count keeps them from being merged into few tasks.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = meeting.select("id", "line", "block", "one", "other", "whole", bundle.alias("bundle")).repartition(tasks, "whole", "bundle")
    return connected_components(meeting.groupBy("whole", "bundle").applyInArrow(_compare(threshold), "id long, root long"))


def mark_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every line that is not blank, and whether it stays.

    Returns ``doc_id``, ``line_no`` (from 0), ``group`` and ``kept``. Of equal and similar lines the
    one in the smallest id, then earliest, stays, also where whole rows repeat; null ids come last.
    Null and empty texts and an empty table have none.
    """
    lines = cut_lineage(
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("record"), F.monotonically_increasing_id().alias("row"),
                         F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where("trim(line) <> ''").select("doc_id", "record", "row", "line_no", _line_id().alias("id")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "record", "row", "line_no")
    groups = line_groups(documents, threshold).withColumnsRenamed({"node": "id", "component": "group"})
    firsts = cut_lineage(lines.groupBy("id").agg(F.min(place).alias("first")).join(groups, "id", "left")
                         .withColumn("group", F.coalesce("group", "id")))
    kept = firsts.groupBy("group").agg(F.min("first").alias("first"))
    return (lines.join(firsts.drop("first").join(kept, "group"), "id")
            .select("doc_id", "line_no", "group", place.eqNullSafe(F.col("first")).alias("kept")))

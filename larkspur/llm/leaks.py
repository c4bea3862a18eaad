"""Benchmark items inside documents, also reworded ones, by latent semantic retrieval.

Passages of the documents and the items are weighed by TF-IDF and projected into a latent space
from a randomised singular value decomposition. Passages close to an item are candidates, and so
are those with words of its answer in texts that hold half of it. A candidate is a leak if it holds most of the item's words in their order and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larkspur.llm import words

TERMS = 1 << 14
#: Blocks of terms in which tasks return their sums.
BLOCKS = 64
#: Words in half a passage; passages overlap by half.
STRIDE = 16


@dataclass(frozen=True)
class Space:
    """Latent vector and inverse document frequency of each hashed term, and the mean vector of all passages."""

    vectors: np.ndarray
    rarity: np.ndarray
    centre: np.ndarray


@dataclass(frozen=True)
class Items:
    """A block of benchmark items: ids, words, answers, and the latent vectors of their passages."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vectors: np.ndarray
    owners: np.ndarray


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(TERMS - 1)).astype(np.int64)


def term_rarity(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequency of every hashed term over all documents, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for piece in words.slices(batch, "text"):
                found = words.read(piece["text"])
                terms = _terms(found.hashes)
                order = np.argsort(terms.astype(np.uint16), kind="stable")
                terms, rows = terms[order], found.rows[order]
                first = np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[:len(terms)]
                seen[:TERMS] += np.bincount(terms[first], minlength=TERMS)
                seen[TERMS] += piece.num_rows
        yield pa.record_batch({"term": np.arange(TERMS + 1), "texts": seen})

    rows = documents.select("text").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    counts = np.zeros(TERMS + 1)
    for row in rows.collect():
        counts[row.term] = row.texts
    total = int(counts[TERMS])
    return np.log((total + 1) / (counts[:TERMS] + 1)).astype(np.float32), total


def passages(rows: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of the term vectors of each passage, with the row and first word of the passage.

    Passages are pairs of neighbouring half passages; a text of one half has one short passage.
    """
    if not len(rows):
        return np.zeros((0, vectors.shape[1]), np.float32), rows, rows
    begin = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    place = np.arange(len(rows)) - np.repeat(begin, np.diff(np.append(begin, len(rows))))
    cuts = np.flatnonzero(place % STRIDE == 0)
    sizes = np.diff(np.append(cuts, len(rows)))
    halves = vectors[terms[cuts]]
    for word in range(1, STRIDE):
        reached = np.flatnonzero(sizes > word)
        halves[reached] += vectors[terms[cuts[reached] + word]]
    follows = np.append(rows[cuts][1:] == rows[cuts][:-1], False)
    sums = halves.copy()
    sums[follows] += halves[np.flatnonzero(follows) + 1]
    keep = follows | (place[cuts] == 0)
    return sums[keep], rows[cuts[keep]], cuts[keep]


def latent_space(documents: DataFrame, size: int = 64, spare: int = 16) -> Space:
    """Randomised decomposition of the TF-IDF passages of all documents, around their mean.

    The passages are multiplied once, where they lie, with a thin random basis of ``spare`` more columns
    than directions are kept; the Nyström formula then gives the strongest directions without a second
    reading. What all passages have in common would make any two of them look close.
    """
    rarity, _ = term_rarity(documents)
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(TERMS, size + spare)))[0].astype(np.float32)
    product, mean = _multiply(documents, basis, rarity)
    inner = basis.T @ product
    strength, turn = np.linalg.eigh((inner + inner.T) / 2)
    sound = strength > 1e-6 * max(strength.max(), 1e-9)
    directions, spread, _ = np.linalg.svd(product @ (turn[:, sound] / np.sqrt(strength[sound])), full_matrices=False)
    vectors = directions[:, :size] / np.maximum(spread[:size], 1e-3 * spread.max(initial=1e-6))
    return Space((vectors * rarity[:, None]).astype(np.float32), rarity, (mean @ vectors).astype(np.float32))


def _multiply(documents: DataFrame, basis: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centred passages' Gram matrix times the basis, and the mean passage.

    Tasks return their sums in blocks of terms, which are added up before they reach the driver.
    """
    width = basis.shape[1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighed, count = np.zeros((TERMS, width), np.float32), basis * rarity[:, None], 0
        for batch in batches:
            for piece in words.slices(batch, "text", 1 << 19):
                found = words.read(piece["text"])
                if len(found.rows):
                    terms = _terms(found.hashes)
                    sums, _, firsts = passages(found.rows, terms, weighed)
                    _scatter(total, terms, found.rows, firsts, np.column_stack([sums, np.ones(len(sums), np.float32)]))
                    count += len(sums)
        blocks = total.reshape(BLOCKS, -1)
        yield pa.record_batch({"block": np.arange(BLOCKS), "passages": np.full(BLOCKS, count),
                               "part": pa.array([block.tobytes() for block in blocks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for block, count, part in zip(*(column.to_pylist() for column in batch.columns)):
                known = totals.setdefault(block, [0, np.zeros(len(part) // 4)])
                known[0] += count
                known[1] += np.frombuffer(part, np.float32)
        yield pa.record_batch({"block": pa.array(totals, pa.int64()), "passages": pa.array([count for count, _ in totals.values()], pa.int64()),
                               "part": pa.array([part.astype(np.float32).tobytes() for _, part in totals.values()], pa.binary())})

    schema = "block long, passages long, part binary"
    rows = documents.select("text").mapInArrow(run, schema).repartition("block").mapInArrow(add, schema).collect()
    total, count = np.zeros((BLOCKS, TERMS // BLOCKS * width)), 1
    for row in rows:
        total[row.block], count = np.frombuffer(row.part, np.float32), max(row.passages, 1)
    total = total.reshape(TERMS, width) * rarity[:, None]
    return total[:, :-1] - np.outer(total[:, -1], total[:, -1] @ basis) / count, total[:, -1] / count


def _scatter(total: np.ndarray, terms: np.ndarray, rows: np.ndarray, firsts: np.ndarray, sums: np.ndarray) -> None:
    """Add the vector of each passage to the terms of its two halves."""
    begin = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sizes = np.diff(np.append(begin, len(rows)))
    cuts = np.flatnonzero((np.arange(len(rows)) - np.repeat(begin, sizes)) % STRIDE == 0)
    halves = np.zeros((len(cuts), sums.shape[1]), np.float32)
    place = np.searchsorted(cuts, firsts)
    halves[place] = sums
    second = np.minimum(place + 1, len(cuts) - 1)
    follows = (second > place) & (rows[cuts[second]] == rows[firsts])
    halves[second[follows]] += sums[follows]
    sizes = np.diff(np.append(cuts, len(rows)))
    for column, values in enumerate(np.ascontiguousarray(halves.T, np.float64)):
        total[:, column] += np.bincount(terms, np.repeat(values, sizes), TERMS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def benchmark_blocks(benchmark: DataFrame, space: Space, size: int = 20_000, answer_words: int = 5) -> Iterator[Items]:
    """The items in blocks of about ``size``, which bounds what a pass over the documents carries.

    An item's answer is its ``answer`` column where the benchmark has one, else its rarest words.
    Items without any word are left out, as no document can leak them.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer"))
    blocks = max(1, -(-items.count() // size))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = words.read(pa.array([row.text for row in rows], pa.string()))
        cuts = np.searchsorted(texts.rows, np.arange(len(rows) + 1))
        parts = [texts.hashes[a:b] for a, b in zip(cuts, cuts[1:])]
        rarest = [part[np.argsort(-space.rarity[_terms(part)], kind="stable")[:answer_words]] for part in parts]
        answers = [words.read(pa.array([row.answer])).hashes if row.answer else rare for row, rare in zip(rows, rarest)]
        sums, owners, _ = passages(texts.rows, _terms(texts.hashes), space.vectors)
        yield Items([row.item_id for row in rows], parts, answers, _unit(sums - space.centre), owners)


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for place, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << place
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if match := places.get(word):
            shared = row & match
            row = (row + shared | row - shared) & full
    return len(item) - row.bit_count()


def _answered(found: words.Words, items: Items, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts hold half of which item's answer, and the place and item of each answer word in them."""
    sizes = np.array([len(answer) for answer in items.answers])
    answers, owners = np.concatenate(items.answers), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(answers, kind="stable")
    answers, owners = answers[order], owners[order]
    places = np.flatnonzero(np.isin(found.hashes >> np.uint64(44), answers >> np.uint64(44), kind="table"))
    places = places[np.isin(found.hashes[places], answers)]
    begin = np.searchsorted(answers, found.hashes[places])
    repeats = np.searchsorted(answers, found.hashes[places], side="right") - begin
    entries = np.repeat(begin - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
    places = np.repeat(places, repeats)
    rows, held = np.divmod(np.unique(found.rows[places] * max(len(answers), 1) + entries), max(len(answers), 1))
    enough = 2 * np.bincount(rows * len(sizes) + owners[held], minlength=count * len(sizes)).reshape(count, -1) >= sizes
    return enough, places, owners[entries]


def _leaks(texts: pa.Array, space: Space, items: Items, closeness: float, shared: float) -> list[tuple[int, int, float]]:
    """(row, item, share of the item's words found in order) of the leaks in some texts."""
    found = words.read(texts)
    if not len(found.rows) or not len(items.vectors):
        return []
    sums, rows, firsts = passages(found.rows, _terms(found.hashes), space.vectors)
    ends = np.searchsorted(found.rows, rows, side="right")
    begins = np.searchsorted(found.rows, rows, side="left")
    enough, places, named = _answered(found, items, len(texts))
    # An item may be too short or too reworded to turn its passage; the words of its answer show it then.
    held = enough[found.rows[places], named]
    candidates = [(np.searchsorted(firsts, places[held], side="right") - 1) * len(items.ids) + named[held]]
    for start in range(0, len(sums), 4096):
        near = _unit(sums[start:start + 4096] - space.centre) @ items.vectors.T >= closeness
        passage, part = np.nonzero(near & enough[rows[start:start + 4096]][:, items.owners])
        candidates.append((passage + start) * len(items.ids) + items.owners[part])
    best: dict[tuple[int, int], float] = {}
    for passage, item in zip(*(side.tolist() for side in np.divmod(np.unique(np.concatenate(candidates)), len(items.ids)))):
        key = (int(rows[passage]), item)
        wanted = items.words[item]
        if best.get(key, 0) == 1:
            continue
        text = found.hashes[max(begins[passage], firsts[passage] - len(wanted)):
                            min(ends[passage], firsts[passage] + 2 * STRIDE + len(wanted))]
        if np.isin(wanted, text).mean() < shared or np.isin(items.answers[item], text).mean() < 0.5:
            continue
        share = common_in_order(wanted, text) / len(wanted)
        if share >= shared:
            best[key] = max(share, best.get(key, 0))
    return [(row, item, share) for (row, item), share in sorted(best.items())]


def find_leaks(documents: DataFrame, benchmark: DataFrame, closeness: float = 0.45, shared: float = 0.7) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of every benchmark item found in a document.

    ``share`` is the part of the item's words that the document holds in the item's order. Null and
    empty texts have no leaks; repeated rows give repeated results; an empty benchmark gives none.
    """
    def search(items: Items):
        def run(piece: pa.RecordBatch) -> pa.RecordBatch:
            found = _leaks(piece["text"], space, items, closeness, shared)
            return pa.record_batch({
                "doc_id": piece["doc_id"].take(pa.array([row for row, _, _ in found], pa.int64())),
                "item_id": pa.array([items.ids[item] for _, item, _ in found], pa.int64()),
                "share": pa.array([share for _, _, share in found], pa.float64())})
        return words.per_slice("text", run)

    space, parts = latent_space(documents), None
    kind = documents.schema["doc_id"].dataType.simpleString()
    for items in benchmark_blocks(benchmark, space):
        part = documents.select("doc_id", "text").mapInArrow(search(items), f"doc_id {kind}, item_id long, share double")
        parts = part if parts is None else parts.union(part)
    return parts


def drop_leaks(documents: DataFrame, benchmark: DataFrame, closeness: float = 0.45, shared: float = 0.7) -> DataFrame:
    """The documents that hold no benchmark item, with unchanged columns."""
    def without(items: Items):
        def run(piece: pa.RecordBatch) -> pa.RecordBatch:
            clean = np.ones(piece.num_rows, bool)
            clean[[row for row, _, _ in _leaks(piece["text"], space, items, closeness, shared)]] = False
            return piece.filter(pa.array(clean))
        return words.per_slice("text", run)

    space = latent_space(documents)
    for items in benchmark_blocks(benchmark, space):
        documents = documents.mapInArrow(without(items), documents.schema)
    return documents

"""Log probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs. The counts are stored in the shared folder as sorted arrays,
cut into pieces by hash, which workers map into memory: a lookup touches only the pages it needs,
and all workers of a machine share them. The model grows with the corpus and nothing is pruned.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larkspur.llm import words
from larkspur.session import fresh_folder

#: Hash of the token that ends every text.
END = np.uint64(1)
#: Tokens counted in one task before they are handed on.
FLUSH = 1 << 21


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, the first word id of each piece, totals, and the discounts of pairs and words."""

    folder: str
    firsts: tuple[int, ...]
    tokens: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    pairs: int
    spare: float

    @property
    def size(self) -> int:
        """Number of distinct tokens; also the id of the state before the first word."""
        return self.firsts[-1]


def _save(folder: str, name: str, piece: int, array: np.ndarray) -> None:
    """Put a file in place in one step, so that a repeated task replaces it with an equal one."""
    draft = f"{folder}/{uuid.uuid4().hex}.draft"
    with open(draft, "wb") as file:
        np.save(file, array)
    os.replace(draft, f"{folder}/{name}-{piece}.npy")


def _map(folder: str, name: str, piece: int) -> np.ndarray:
    """A stored array, mapped; empty where no row fell into the piece."""
    path = f"{folder}/{name}-{piece}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of all tokens: the words between white space, then one end for each text."""
    found = words.read(texts, words.SPACE)
    every = np.arange(len(texts))
    ends = np.searchsorted(found.rows, every, side="right")
    return np.insert(found.hashes, ends, END), np.insert(found.rows, ends, every)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], starts)


def _look_up(folder: str, name: str, pieces: int, keys: np.ndarray, which: np.ndarray) -> Iterator[tuple]:
    """For each piece in use: its number, the places asked for, their positions in it, and whether they are there."""
    order = np.argsort(which, kind="stable")
    cuts = np.searchsorted(which[order], np.arange(pieces + 1))
    for piece in np.flatnonzero(np.diff(cuts)):
        asked, stored = order[cuts[piece]:cuts[piece + 1]], _map(folder, name, piece)
        if len(stored):
            place = np.minimum(np.searchsorted(stored, keys[asked]), len(stored) - 1)
            yield int(piece), asked, place, stored[place] == keys[asked]


def _word_ids(folder: str, firsts: tuple[int, ...], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and training count of each token; unknown ones have the id after the last and count 0."""
    distinct, back = np.unique(hashes, return_inverse=True)
    ids, counts = np.full(len(distinct), firsts[-1] + 1, np.uint64), np.zeros(len(distinct), np.int64)
    pieces = len(firsts) - 1
    for piece, asked, place, there in _look_up(folder, "words", pieces, distinct, distinct % np.uint64(pieces)):
        ids[asked[there]] = place[there] + firsts[piece]
        counts[asked[there]] = _map(folder, "seen", piece)[place[there]]
    return ids[back], counts[back]


def _pair_keys(ids: np.ndarray, rows: np.ndarray, start: int) -> np.ndarray:
    """Each token with the one before it, or the start of the text, in one number."""
    before = np.append(np.uint64(start), ids[:-1])[:len(ids)]
    before[np.append(True, rows[1:] != rows[:-1])[:len(ids)]] = start
    return before << np.uint64(32) | ids


def _parts(keys: np.ndarray, counts: np.ndarray, which: np.ndarray, pieces: int) -> pa.RecordBatch:
    """One row for each piece in use, with its keys and counts as bytes."""
    order = np.argsort(which, kind="stable")
    cuts = np.searchsorted(which[order], np.arange(pieces + 1))
    used = np.flatnonzero(np.diff(cuts))
    cut = lambda array: pa.array([array[order[cuts[p]:cuts[p + 1]]].tobytes() for p in used], pa.binary())
    return pa.record_batch({"piece": used.astype(np.int64), "keys": cut(keys), "counts": cut(counts)})


def _gathered(table: pa.Table, kind: type) -> tuple[int, np.ndarray, np.ndarray]:
    whole = lambda name, kind: np.concatenate([np.frombuffer(part.as_py(), kind) for part in table[name]])
    return table["piece"][0].as_py(), *_summed(whole("keys", kind), whole("counts", np.int64))


def _of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)] + [len(counts), int(counts.sum())]


TALLY = ["n1", "n2", "n3", "n4", "size", "total"]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What to take off counts of 0, 1, 2 and from 3 up; plain values where a corpus is too small to tell."""
    if not min(n1, n2, n3, n4):
        return 0.0, 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return 0.0, *(min(max(value, 0.05), limit) for value, limit in zip(found, (0.95, 1.95, 2.95)))


def fit(texts: DataFrame, piece_bytes: int = 32 << 20) -> Model:
    """Count the words and pairs of all ``text`` values and store them as sorted arrays.

    The shared folder must be mounted on the workers, as arrays are mapped from files.
    """
    folder = fresh_folder(texts.sparkSession, "bigrams")
    if "://" in folder:
        raise ValueError(f"the model is mapped from files: {folder} must be a mounted folder")
    os.makedirs(folder)
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = 1 << max(2, (size // piece_bytes).bit_length())

    def count_words(piece: pa.RecordBatch) -> pa.RecordBatch:
        hashes, seen = np.unique(_tokens(piece["text"])[0], return_counts=True)
        return pa.record_batch({"word": hashes.view(np.int64), "seen": seen})

    def store_words(table: pa.Table) -> pa.Table:
        hashes = table["word"].to_numpy().view(np.uint64)
        order, piece = np.argsort(hashes), int(hashes[0] % np.uint64(pieces))
        _save(folder, "words", piece, hashes[order])
        _save(folder, "seen", piece, table["seen"].to_numpy()[order])
        return pa.table({"piece": [piece], "size": [len(hashes)], "tokens": [int(table["seen"].to_numpy().sum())]})

    counted = texts.mapInArrow(words.per_slice("text", count_words), "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    stored = {row.piece: row for row in counted.groupBy(F.pmod("word", F.lit(pieces))).applyInArrow(
        store_words, "piece long, size long, tokens long").collect()}
    firsts = tuple(np.append(0, np.cumsum([stored[p].size if p in stored else 0 for p in range(pieces)])).tolist())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            for piece in words.slices(batch, "text"):
                hashes, rows = _tokens(piece["text"])
                held.append(_pair_keys(_word_ids(folder, firsts, hashes)[0], rows, firsts[-1]))
                tokens += len(hashes)
                if tokens >= FLUSH:
                    yield by_first(held)
                    held, tokens = [], 0
        if held:
            yield by_first(held)

    def by_first(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return _parts(keys, counts, (keys >> np.uint64(32)) % np.uint64(pieces), pieces)

    def store_pairs(table: pa.Table) -> pa.Table:
        piece, keys, counts = _gathered(table, np.uint64)
        contexts, starts = np.unique(keys >> np.uint64(32), return_index=True)
        _save(folder, "pairs", piece, keys)
        _save(folder, "times", piece, counts.astype(np.uint32))
        _save(folder, "contexts", piece, contexts)
        _save(folder, "spread", piece, np.stack([np.add.reduceat(values.astype(np.int64), starts) for values in (
            counts, counts == 1, counts == 2, counts >= 3)], axis=1))
        followers, firsts_seen = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        part = _parts(followers, firsts_seen, followers % np.uint64(pieces), pieces)
        tally = [pa.array([value] + [0] * (part.num_rows - 1)) for value in _of_counts(counts)]
        return pa.Table.from_arrays([*part.columns, *tally], names=["piece", "keys", "counts", *TALLY])

    def store_followers(table: pa.Table) -> pa.Table:
        piece, ids, counts = _gathered(table, np.uint64)
        _save(folder, "followers", piece, ids)
        _save(folder, "firsts", piece, counts.astype(np.uint32))
        return pa.table({name: [value] for name, value in zip(TALLY, _of_counts(counts))})

    numbers = ", ".join(f"{name} long" for name in TALLY)
    parts = "piece long, keys binary, counts binary"
    kept = f"{fresh_folder(texts.sparkSession, 'followers')}"
    texts.mapInArrow(count_pairs, parts).groupBy("piece").applyInArrow(store_pairs, f"{parts}, {numbers}").write.parquet(kept)
    followers = texts.sparkSession.read.parquet(kept)
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in TALLY]
    pairs = followers.agg(*sums).first()
    singles = followers.groupBy("piece").applyInArrow(store_followers, numbers).agg(*sums).first()
    word_discounts = discounts(*singles[:4])
    spare = word_discounts[1] * singles[0] + word_discounts[2] * singles[1] + word_discounts[3] * (singles[4] - singles[0] - singles[1])
    return Model(folder, firsts, sum(row.tokens for row in stored.values()), discounts(*pairs[:4]), word_discounts, singles[5], spare)


def _probability(model: Model, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Probability of each token after the one before it."""
    pieces = np.uint64(len(model.firsts) - 1)
    followed = np.zeros(len(keys))
    for piece, asked, place, there in _look_up(model.folder, "followers", int(pieces), ids, ids % pieces):
        followed[asked[there]] = _map(model.folder, "firsts", piece)[place[there]]
    taken = np.array(model.word_discounts)[np.minimum(followed, 3).astype(int)]
    single = (followed - taken + model.spare / (model.size + 1)) / model.pairs if model.pairs else np.full(len(keys), 1 / (model.size + 1))
    before = keys >> np.uint64(32)
    found, total, left = np.zeros(len(keys)), np.zeros(len(keys)), np.ones(len(keys))
    for piece, asked, place, there in _look_up(model.folder, "contexts", int(pieces), before, before % pieces):
        spread = _map(model.folder, "spread", piece)[place[there]]
        total[asked[there]], left[asked[there]] = spread[:, 0], spread[:, 1:] @ np.array(model.pair_discounts[1:])
    for piece, asked, place, there in _look_up(model.folder, "pairs", int(pieces), keys, before % pieces):
        found[asked[there]] = _map(model.folder, "times", piece)[place[there]]
    taken = np.array(model.pair_discounts)[np.minimum(found, 3).astype(int)]
    return np.where(total > 0, (found - taken + left * single) / np.maximum(total, 1), single)


def score(documents: DataFrame, model: Model, floor: float = 0.1) -> DataFrame:
    """Log10 probability of every text, beside that of a plain word-frequency model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    A null text counts as empty: its only token is the end.
    """
    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        hashes, rows = _tokens(piece["text"])
        ids, seen = _word_ids(model.folder, model.firsts, hashes)
        keys, back = np.unique(_pair_keys(ids, rows, model.size), return_inverse=True)
        chance = np.log10(_probability(model, keys & np.uint64(0xFFFFFFFF), keys))[back]
        base = np.log10((seen + floor) / (model.tokens + floor * (model.size + 1)))
        sums = lambda values: np.bincount(rows, values, piece.num_rows)
        return pa.record_batch({
            "doc_id": piece["doc_id"], "n_tokens": sums(None), "n_known": sums(seen > 0).astype(np.int64),
            "train_tokens": np.full(piece.num_rows, model.tokens), "base_score": sums(base), "score": sums(chance)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        words.per_slice("text", run),
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(folds: int = 10) -> Column:
    """Whether the crc32 of the id written as text is divisible by ``folds``; a null id is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def text_scores(documents: DataFrame) -> DataFrame:
    """Score all texts with a model of those that are not held out."""
    scored = score(documents, fit(documents.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])

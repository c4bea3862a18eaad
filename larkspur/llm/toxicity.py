"""Toxicity scores from a factorization machine over hashed terms.

A term is a word or the start of a word, so that inflected insults share a feature. Terms that
tell toxic from clean labelled texts are selected by a chi-square test, and so are pairs of common
words that do so only together. The machine then learns a weight for each term and a short vector
for each term whose products score pairs of terms, such as an insult next to the mention of a
group, that no sum of single weights can express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larkspur.llm import words
from larkspur.session import cut_lineage

STEMS = (4, 5)


@dataclass(frozen=True)
class Machine:
    """Sorted term hashes, their weights and vectors, and the bias."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, items: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Probability of toxicity of ``count`` texts from their (text row, term index) pairs."""
        return 1 / (1 + np.exp(-np.clip(_raw(self.bias, self.weights, self.vectors, items, rows, count)[0], -30, 30)))


def _sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, count) for column in values.T], axis=1)


def _raw(bias, weights, vectors, items, rows, count):
    own = vectors[items]
    total = _sums(own, rows, count)
    pairs = 0.5 * ((total ** 2).sum(1) - np.bincount(rows, (own ** 2).sum(1), count))
    return bias + np.bincount(rows, weights[items], count) + pairs, total


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all words with their rows: the words themselves, then their first four and their first five bytes."""
    found = words.read(texts)
    kinds = [found.hashes] + [found.heads(size) + np.uint64(size) for size in STEMS]
    return np.concatenate(kinds), np.tile(found.rows, len(kinds))


def _pairs(items: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (item, row) pairs in the order of rows."""
    rows, items = np.divmod(np.unique(rows * max(width, 1) + items), max(width, 1))
    return items, rows


def _count_terms(piece: pa.RecordBatch) -> pa.RecordBatch:
    terms, rows = _terms(piece["text"])
    whole = terms[:len(terms) // (1 + len(STEMS))]
    terms, place = np.unique(terms, return_inverse=True)
    items, rows = _pairs(place, rows, len(terms))
    toxic = piece["toxic"].to_numpy(zero_copy_only=False)[rows]
    return pa.record_batch({"term": terms.view(np.int64), "word": np.isin(terms, whole), "texts": np.bincount(items, minlength=len(terms)),
                            "hits": np.bincount(items, toxic, len(terms)).astype(np.int64)})


def _known(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(term index, row) of the selected terms that occur in the texts."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, rows = _terms(texts)
    maybe = np.flatnonzero(np.isin(found >> np.uint64(44), terms >> np.uint64(44), kind="table"))
    place = np.minimum(np.searchsorted(terms, found[maybe]), len(terms) - 1)
    hit = terms[place] == found[maybe]
    return _pairs(place[hit], rows[maybe][hit], len(terms))


def _hashes(counts: DataFrame) -> np.ndarray:
    return np.sort(np.array([row.term for row in counts.select("term").collect()], np.int64).view(np.uint64))


def interacting(labelled: DataFrame, common: np.ndarray, min_chi_square: float, max_pairs: int = 256, min_expected: float = 5.0) -> np.ndarray:
    """Those of the ``common`` words that tell toxic texts only together with another one.

    The toxic shares of texts with both, one or none of two words are compared: a pair counts where
    they do not add up. Each text is sent as one bit for each word, so that the sample stays small.
    """
    if not len(common):
        return common

    def present(piece: pa.RecordBatch) -> pa.RecordBatch:
        table = np.zeros((piece.num_rows, len(common)), bool)
        items, rows = _known(common, piece["text"])
        table[rows, items] = True
        return pa.record_batch({"toxic": piece["toxic"], "bits": pa.array([row.tobytes() for row in np.packbits(table, axis=1)], pa.binary())})

    sample = labelled.mapInArrow(words.per_slice("text", present), "toxic int, bits binary").toArrow()
    toxic, both, hits = sample["toxic"].to_numpy(), 0, 0
    for start in range(0, len(toxic), 4096):
        bits = np.frombuffer(b"".join(sample["bits"].slice(start, 4096).to_pylist()), np.uint8)
        table = np.unpackbits(bits.reshape(-1, -(-len(common) // 8)), axis=1, count=len(common)).astype(np.float32)
        bad = table[toxic[start:start + 4096] == 1]
        both, hits = both + table.T @ table, hits + bad.T @ bad
    share, pairs = toxic.mean(), []
    for one in range(len(common) - 1):
        texts, bad = both[one, one + 1:], hits[one, one + 1:]
        seen, seen_bad = both.diagonal()[one + 1:], hits.diagonal()[one + 1:]
        cells = np.stack([texts, both[one, one] - texts, seen - texts, len(toxic) - both[one, one] - seen + texts])
        counts = np.stack([bad, hits[one, one] - bad, seen_bad - bad, toxic.sum() - hits[one, one] - seen_bad + bad])
        enough = np.flatnonzero(cells.min(0) * min(share, 1 - share) >= min_expected)
        shares = counts[:, enough] / cells[:, enough]
        chi = (shares[0] - shares[1] - shares[2] + shares[3]) ** 2 / (share * (1 - share) * (1 / cells[:, enough]).sum(0))
        pairs += [(-value, one, one + 1 + other) for value, other in zip(chi.tolist(), enough.tolist()) if value >= min_chi_square]
    return common[np.unique([place for _, *pair in sorted(pairs)[:max_pairs] for place in pair]).astype(int)]


def fit(labelled: DataFrame, max_terms: int = 4096, min_texts: int = 5, min_chi_square: float = 30.0,
        factors: int = 8, steps: int = 400, max_common: int = 2048) -> Machine:
    """Fit on a bounded frame of ``text`` and ``toxic`` (0 or 1); see ``labelled_sample``.

    Terms that tell toxic texts alone are taken first; of the ``max_common`` words whose presence
    varies most, those that do so in pairs are added.
    Rows with a null label must be gone; without any row, or with one class only, the machine
    has no terms and scores every text alike.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    totals = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, positive = int(totals[0]), int(totals[1])
    nothing = Machine(np.zeros(0, np.uint64), float(np.log((positive + 1) / (n - positive + 1))), np.zeros(0), np.zeros((0, factors)))
    if not 0 < positive < n:
        return nothing
    counts = (labelled.mapInArrow(words.per_slice("text", _count_terms), "term long, word boolean, texts long, hits long")
              .groupBy("term").agg(F.max("word").alias("word"), F.sum("texts").alias("texts"), F.sum("hits").alias("hits")))
    seen, hits = F.col("texts").cast("double"), F.col("hits").cast("double")
    excess = hits - seen * (positive / n)
    counts = cut_lineage(counts.where(seen >= min_texts).where(seen < n))
    chosen = (counts.withColumn("chi", excess * excess / (seen * (positive / n) * (1 - positive / n) * (1 - seen / n)))
              .where(F.col("chi") >= min_chi_square).orderBy(F.desc("chi"), "term").limit(max_terms))
    common = counts.where("word").orderBy(F.desc(F.least(seen, n - seen)), "term").limit(max_common)
    terms = np.union1d(_hashes(chosen), interacting(labelled, _hashes(common), min_chi_square))
    if not len(terms):
        return nothing

    def encode(piece: pa.RecordBatch) -> pa.RecordBatch:
        items, rows = _known(terms, piece["text"])
        cuts = np.searchsorted(rows, np.arange(piece.num_rows + 1))
        return pa.record_batch({"toxic": piece["toxic"],
                                "items": pa.ListArray.from_arrays(cuts.astype(np.int32), items.astype(np.int32))})

    table = labelled.mapInArrow(words.per_slice("text", encode), "toxic int, items array<int>").toArrow().combine_chunks()
    lists = table["items"].combine_chunks()
    items = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return _descend(terms, items, np.repeat(np.arange(n), sizes), table["toxic"].to_numpy().astype(float), factors, steps)


def _descend(terms, items, rows, labels, factors, steps, rate=0.05, shrink=1e-5, batch=2048) -> Machine:
    """Adam on the logistic loss of one batch of texts after another, with a small penalty on all weights."""
    width = factors + 1
    firsts = np.arange(0, len(labels), batch)
    cuts = np.searchsorted(rows, np.append(firsts, len(labels)))
    parts = np.random.default_rng(7).normal(0, 0.01, (len(terms), width))
    parts[:, 0] = 0
    bias, mean, square = float(np.log(labels.mean() / (1 - labels.mean()))), np.zeros((len(terms), width)), np.zeros((len(terms), width))
    bias_mean = bias_square = 0.0
    for step in range(1, steps + 1):
        k = step % len(firsts)
        known, wanted = items[cuts[k]:cuts[k + 1]], labels[firsts[k]:firsts[k] + batch]
        own = rows[cuts[k]:cuts[k + 1]] - firsts[k]
        raw, total = _raw(bias, parts[:, 0], parts[:, 1:], known, own, len(wanted))
        off = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted) / len(wanted)
        pull = off[own][:, None]
        slope = np.concatenate([pull, pull * (total[own] - parts[known, 1:])], axis=1)
        slope = _sums(slope, known, len(terms)) + shrink * parts
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        parts = parts - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        bias_mean, bias_square = 0.9 * bias_mean + 0.1 * off.sum(), 0.999 * bias_square + 0.001 * off.sum() ** 2
        bias -= rate * (bias_mean / (1 - 0.9 ** step)) / (np.sqrt(bias_square / (1 - 0.999 ** step)) + 1e-8)
    return Machine(terms, float(bias), parts[:, 0], parts[:, 1:])


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int = 50_000, folds: int = 5) -> DataFrame:
    """Texts with their ``toxic`` label, at most ``max_rows`` labelled ids, without the held-out fold.

    Ids whose crc32 is divisible by ``folds`` are never learned from. The bounded list of ids is
    what makes broadcasting it safe. An id labelled twice counts as toxic if either label says so.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).where(~held_out("doc_id", folds))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(column: str, folds: int) -> F.Column:
    """Whether the crc32 of the id written as text is divisible by ``folds``; a null id is held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == 0, F.lit(True))


def score(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; the whole text counts, a null text as empty."""
    def judge(piece: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": piece["doc_id"], "score": _scores(machine, piece)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(words.per_slice("text", judge), f"doc_id {kind}, score double")


def _scores(machine: Machine, piece: pa.RecordBatch) -> np.ndarray:
    items, rows = _known(machine.terms, piece["text"])
    return machine.probability(items, rows, piece.num_rows)


def reject_toxic(documents: DataFrame, machine: Machine, threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    def keep(piece: pa.RecordBatch) -> pa.RecordBatch:
        return piece.filter(pa.array(_scores(machine, piece) < threshold))

    return documents.mapInArrow(words.per_slice("text", keep), documents.schema)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a machine learned from the labelled ones outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    machine = fit(labelled_sample(documents, labels))
    return score(documents, machine).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

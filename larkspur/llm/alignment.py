"""How the tokens of two tokenizers overlap: a byte-level one (A) and one of word pieces (B).

Both cut the same bytes, so tokens meet where both lists of token ends hold the same offset. The
shorter list is searched in the longer one by galloping. Common ends cut the tokens into groups, and the
difference of two ranks is the number of tokens that one token overlaps.

Spark counts id pairs over the whole corpus. Texts go through in chunks with a dictionary each, so that only
the distinct pairs of a chunk, not all links of its texts, are joined with the counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from larkspur.llm import words
from larkspur.session import fresh_folder

#: Links of the texts that share one dictionary.
CHUNK = 1 << 22
#: What a byte-level tokenizer cuts a text into before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from which on a text is left to the slower encoder, which no run of white space is too long for.
LONG = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every token, and their number."""

    tokens: pa.Array
    sizes: np.ndarray


@dataclass(frozen=True)
class Aligned:
    """Tokens of some texts that follow one another, with the groups and links between them.

    ``a_cuts`` and ``b_cuts`` hold where the groups end, ``a_rows`` and ``b_rows`` the text of each token, and
    ``links`` the places of each pair of overlapping tokens.
    """

    a: np.ndarray
    b: np.ndarray
    a_rows: np.ndarray
    b_rows: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(pa.array(tokens, pa.binary()), np.array([len(token) for token in tokens]))


@lru_cache(maxsize=2)
def byte_coder(path: str) -> tuple[Callable[[str], np.ndarray], Vocabulary]:
    """An encoder for the byte-level vocabulary of a file, and the vocabulary.

    Its ids must rank the merges, as is usual: then the ranks alone encode a text, in half the time.
    """
    import tiktoken
    from tokenizers import Tokenizer
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    # Visible Latin-1 characters stand for their own byte, the others follow from code 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    letters = {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
    names = [slow.id_to_token(number) or "" for number in range(slow.get_vocab_size())]
    tokens = [bytes(letters.get(letter, 0) for letter in name) for name in names]
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {token["id"] for token in content["added_tokens"]}
    merged = [model["vocab"]["".join(merge) if isinstance(merge, list) else merge.replace(" ", "")] for merge in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: the ids of merged tokens do not follow the order of the merges")
    fast = tiktoken.Encoding(path, pat_str=PARTS, special_tokens={}, mergeable_ranks={
        token: number for number, token in enumerate(tokens) if token and number not in added})

    def encode(text: str) -> np.ndarray:
        if len(text) < LONG:
            return fast.encode_to_numpy(text)
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
    return encode, _vocabulary(tokens)


@lru_cache(maxsize=2)
def piece_coder(path: str):
    """The word-piece tokenizer of a file and its vocabulary."""
    from sentencepiece import SentencePieceProcessor
    coder = SentencePieceProcessor(model_file=path)
    names = [coder.id_to_piece(number) for number in range(coder.get_piece_size())]
    return coder, _vocabulary([bytes([int(name[3:-1], 16)]) if coder.is_byte(number) else name.replace("▁", " ").encode()
                               for number, name in enumerate(names)])


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many values of ``long`` are below each of ``short``; both are sorted.

    Every search begins at its ``start``, doubles its steps until it has passed the value, and halves the rest.
    """
    low, high = start.copy(), start.copy()
    step, left = 1, np.flatnonzero((low > 0) & (long[low - 1] >= short))
    while len(left):
        high[left], low[left] = low[left] - 1, np.maximum(low[left] - step, 0)
        left, step = left[(low[left] > 0) & (long[low[left] - 1] >= short[left])], 2 * step
    size = len(long)
    step, left = 1, np.flatnonzero((high < size) & (long[np.minimum(high, size - 1)] < short))
    while len(left):
        low[left], high[left] = high[left] + 1, np.minimum(high[left] + step, size)
        left, step = left[(high[left] < size) & (long[np.minimum(high[left], size - 1)] < short[left])], 2 * step
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = long[middle] < short[left]
        low[left], high[left] = np.where(below, middle + 1, low[left]), np.where(below, high[left], middle)
        left = left[low[left] < high[left]]
    return low


def overlaps(short: np.ndarray, long: np.ndarray, short_rows: np.ndarray, long_rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where tokens given by their ends meet: the last tokens of each group, then both places of every link."""
    # A token probably lies as far into its text in one list as in the other.
    texts = np.arange(short_rows[-1] + 2)
    short_first, long_first = np.searchsorted(short_rows, texts), np.searchsorted(long_rows, texts)
    ratio = np.diff(long_first) / np.maximum(np.diff(short_first), 1)
    guess = long_first[short_rows] + ((np.arange(len(short)) - short_first[short_rows]) * ratio[short_rows]).astype(np.int64)
    ranks = gallop(short, long, guess)
    common = long[ranks] == short
    firsts = np.append(0, ranks[:-1] + common[:-1])
    counts = ranks - firsts + 1
    before = np.cumsum(counts) - counts
    return (np.flatnonzero(common), ranks[common], np.repeat(np.arange(len(short)), counts),
            np.arange(counts.sum()) + np.repeat(firsts - before, counts))


def align(texts: list[str | None], byte_file: str, piece_file: str) -> Aligned | None:
    """Encode texts, each after a space, and align their tokens.

    A text has no tokens if it is null or empty, or if either tokenizer changes its bytes. None has any: no result.
    """
    (a_coder, a_words), (b_coder, b_words) = byte_coder(byte_file), piece_coder(piece_file)
    rows = np.array([row for row, text in enumerate(texts) if text], np.int64)
    spaced = [" " + texts[row] for row in rows]
    if not spaced:
        return None
    a_found = [a_coder(text) for text in spaced]
    b_found = b_coder.encode([text[1:] for text in spaced], num_threads=1)

    def joined(ids: np.ndarray, counts: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        cuts = np.append(0, np.cumsum(known.sizes[ids]))[np.append(0, np.cumsum(counts))]
        content = memoryview(known.tokens.take(pa.array(ids)).buffers()[2] or b"").cast("B")
        return ids, counts, [content[cuts[place]:cuts[place + 1]] == text.encode() for place, text in enumerate(spaced)]

    sizes = lambda found: np.array([len(ids) for ids in found], np.int64)
    a, a_counts, a_same = joined(np.concatenate(a_found).astype(np.int64), sizes(a_found), a_words)
    b, b_counts, b_same = joined(np.fromiter(chain.from_iterable(b_found), np.int64), sizes(b_found), b_words)
    same = np.array(a_same, bool) & np.array(b_same, bool)
    if not same.any():
        return None
    a, b = a[np.repeat(same, a_counts)], b[np.repeat(same, b_counts)]
    places = np.arange(same.sum())
    a_texts, b_texts = np.repeat(places, a_counts[same]), np.repeat(places, b_counts[same])
    a_ends, b_ends = np.cumsum(a_words.sizes[a]), np.cumsum(b_words.sizes[b])
    if len(a) <= len(b):
        a_cuts, b_cuts, *links = overlaps(a_ends, b_ends, a_texts, b_texts)
    else:
        b_cuts, a_cuts, *links = overlaps(b_ends, a_ends, b_texts, a_texts)
        links.reverse()
    return Aligned(a, b, rows[same][a_texts], rows[same][b_texts], a_cuts + 1, b_cuts + 1, tuple(links))


@lru_cache(maxsize=1)
def _decimals(size: int) -> pa.Array:
    """Every id as text with each of the marks that may follow it."""
    return pa.array([f"{number}{mark}" for number in range(size) for mark in (",", "|", ";", "")])


def group_texts(found: Aligned, rows: int) -> list[str]:
    """The groups of each text: ``a1,a2|b1;a3|b2,b3``, empty where a text has no tokens."""
    a_firsts, b_firsts = np.append(0, found.a_cuts[:-1]), np.append(0, found.b_cuts[:-1])
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    a_marks, b_marks = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    a_marks[found.a_cuts - 1], b_marks[found.b_cuts - 1] = 1, 2
    b_marks[np.append(found.b_rows[1:] != found.b_rows[:-1], True)] = 3
    codes[np.arange(len(found.a)) + np.repeat(b_firsts, found.a_cuts - a_firsts)] = found.a * 4 + a_marks
    codes[np.arange(len(found.b)) + np.repeat(found.a_cuts, found.b_cuts - b_firsts)] = found.b * 4 + b_marks
    written = _decimals(int(codes.max()) // 4 // 65536 * 65536 + 65536).take(pa.array(codes))
    ends = np.frombuffer(written.buffers()[1], np.int32)
    cuts = ends[np.searchsorted(found.a_rows, np.arange(rows + 1)) + np.searchsorted(found.b_rows, np.arange(rows + 1))]
    content = memoryview(written.buffers()[2])
    return [str(content[cuts[row]:cuts[row + 1]], "ascii") for row in range(rows)]


def token_groups(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id`` and ``groups``: the ids of the smallest groups of tokens that cover the same bytes."""
    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        found = align(piece["text"].to_pylist(), byte_file, piece_file)
        groups = group_texts(found, piece.num_rows) if found else [""] * piece.num_rows
        return pa.record_batch({"doc_id": piece["doc_id"], "groups": groups})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(words.per_slice("text", run), f"doc_id {kind}, groups string")


def _counted(piece: pa.RecordBatch, byte_file: str, piece_file: str) -> tuple[dict, np.ndarray, np.ndarray]:
    """Columns of one piece of texts, the id pair of each link, and the number of links of each text."""
    rows = piece.num_rows
    found = align(piece["text"].to_pylist(), byte_file, piece_file)
    if not found:
        none = np.zeros(rows, np.int64)
        return {"doc_id": piece["doc_id"], "n_a": none, "n_b": none, "n_groups": none, "groups_sha256": [""] * rows}, none[:0], none
    tally = lambda of: np.bincount(of, minlength=rows)
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in group_texts(found, rows)]
    columns = {"doc_id": piece["doc_id"], "n_a": tally(found.a_rows), "n_b": tally(found.b_rows),
               "n_groups": tally(found.a_rows[found.a_cuts - 1]), "groups_sha256": digests}
    a_places, b_places = found.links
    return columns, found.a[a_places] << 32 | found.b[b_places], tally(found.a_rows[a_places])


def link_counts(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How well the tokens of each text fit together, judged by how often their ids meet in the whole corpus.

    A link is a pair of tokens that share bytes; its count is the number of links with the same two ids. Returns
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count no other partner of their B id
    exceeds), ``count_sum`` over the links, and ``groups_sha256`` of the text that ``token_groups`` gives.

    Null, empty and changed texts have zeros and an empty digest. Repeated rows count, and come back, each time.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
    schema = pa.schema([("chunk", pa.int64()), ("place", pa.int32()), ("pair", pa.int64()), ("times", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, links = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for piece in words.slices(batch, "text"):
                held.append(_counted(piece, byte_file, piece_file))
                links += len(held[-1][1])
                if links >= CHUNK:
                    yield from emit(held, chunk)
                    chunk, held, links = chunk + 1, [], 0
        if held:
            yield from emit(held, chunk)

    def emit(held: list[tuple], chunk: int) -> Iterator[pa.RecordBatch]:
        """The texts of a chunk with links as places in its dictionary, and the dictionary."""
        pairs, places, times = np.unique(np.concatenate([keys for _, keys, _ in held]), return_inverse=True, return_counts=True)
        start = 0
        for columns, keys, counts in held:
            rows = len(counts)
            cuts = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            linked = pa.ListArray.from_arrays(cuts, pa.array(places[start:start + len(keys)], pa.int32()))
            none = [pa.nulls(rows, field.type) for field in schema][1:]
            yield pa.record_batch([pa.array(np.full(rows, chunk)), *none, *[
                column if isinstance(column, pa.Array) else pa.array(column) for column in columns.values()], linked],
                names=[*schema.names, *columns, "links"])
            start += len(keys)
        empty = [pa.nulls(len(pairs), column.type) for column in (held[0][0]["doc_id"], *[pa.array([0])] * 3, pa.array([""]), linked)]
        yield pa.record_batch([pa.array(np.full(len(pairs), chunk)), pa.array(np.arange(len(pairs)), pa.int32()),
                               pa.array(pairs), pa.array(times), *empty], names=[*schema.names, *columns, "links"])

    folder = fresh_folder(spark, "alignment")
    documents.select("doc_id", "text").mapInArrow(encode, f"chunk long, place int, pair long, times long, {texts}").write.parquet(folder)
    stored = spark.read.parquet(folder)
    entries = stored.where("place is not null").select("chunk", "place", "pair", "times")
    totals = entries.groupBy("pair").agg(F.sum("times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    judged = entries.join(totals.select("*", (F.col("total") == most).alias("best")), "pair").select("chunk", "place", "total", "best")
    rows = stored.where("place is null").drop("place", "pair", "times").unionByName(judged, allowMissingColumns=True)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts come after the dictionary of their chunk."""
        chunk, totals, best = None, [], []
        for batch in batches:
            chunks = batch["chunk"].to_numpy()
            cuts = np.flatnonzero(np.diff(chunks)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(chunks)]):
                part = batch.slice(start, end - start)
                if chunks[start] != chunk:
                    chunk, totals, best = chunks[start], [], []
                known = part.num_rows - part["place"].null_count
                if known:
                    totals.append(part["total"].slice(0, known).to_numpy())
                    best.append(part["best"].slice(0, known).to_numpy(zero_copy_only=False))
                if known < part.num_rows:
                    totals, best = [np.concatenate(totals)] if totals else [], [np.concatenate(best)] if best else []
                    yield judge(part.slice(known), *(totals or [np.zeros(0, np.int64)]), *(best or [np.zeros(0, bool)]))

    def judge(part: pa.RecordBatch, totals: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
        counts = part["links"].value_lengths().to_numpy()
        places, of = part["links"].flatten().to_numpy(), np.repeat(np.arange(part.num_rows), counts)
        sums = np.append(0, np.cumsum(totals[places]))[np.append(0, np.cumsum(counts))]
        found = {name: part[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}
        return pa.record_batch(found | {
            "n_links": counts.astype(np.int64), "n_best": np.bincount(of[best[places]], minlength=part.num_rows),
            "count_sum": np.diff(sums), "groups_sha256": part["groups_sha256"]})

    return rows.repartition("chunk").sortWithinPartitions("chunk", F.col("place").asc_nulls_last()).mapInArrow(
        add_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

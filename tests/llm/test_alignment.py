"""Token alignment against comparing the byte ranges of all tokens. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larkspur.llm import alignment

TEXTS = ["Plain words, plain tokens.", "Größe und Übermut", "日本語 text 🙂🙂", " two  spaces\n\n\tand tabs ", "<|endoftext|> </s> <s>",
         "12345.678 it's they'll", "a▁b", None, "", " ", "x" * 3000, "ﬁne ½ print", "\x00\x01 control", "Plain words, plain tokens."]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts, files):
    """Ids, groups and links of each text, from the byte range of every token."""
    a_coder, b_coder = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_coder.encode_special_tokens = True
    a_bytes, b_bytes = (load(path)[1].tokens.to_pylist() for load, path in zip((alignment.byte_coder, alignment.piece_coder), files))
    for text in texts:
        a, b = ([], []) if not text else (a_coder.encode(" " + text, add_special_tokens=False).ids, b_coder.encode(text))
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes[n] for n in a) != whole or b"".join(b_bytes[n] for n in b) != whole:
            yield [], [], [], []
            continue
        a_ends, b_ends = np.cumsum([len(a_bytes[n]) for n in a]), np.cumsum([len(b_bytes[n]) for n in b])
        a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
        links = [(a[i], b[j]) for i in range(len(a)) for j in np.flatnonzero((b_starts < a_ends[i]) & (b_ends > a_starts[i]))]
        cuts = [0, *sorted({*a_ends.tolist()} & {*b_ends.tolist()})]
        inside = lambda ids, ends, low, high: ",".join(str(n) for n, end in zip(ids, ends) if low < end <= high)
        yield a, b, [f"{inside(a, a_ends, low, high)}|{inside(b, b_ends, low, high)}" for low, high in zip(cuts, cuts[1:])], links


def test_counts_equal_comparing_all_byte_ranges(spark, files, monkeypatch):
    expected = list(by_hand(TEXTS, files))
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {row.doc_id: tuple(row)[1:] for row in alignment.link_counts(documents, *files).collect()}
    assert found == {doc_id: (
        len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
        hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, (a, b, groups, links) in enumerate(expected)}
    groups = {row.doc_id: row.groups for row in alignment.token_groups(documents, *files).collect()}
    assert groups == {doc_id: ";".join(row[2]) for doc_id, row in enumerate(expected)}


def test_long_runs_have_the_same_tokens(files):
    coder = Tokenizer.from_file(files[0])
    for text in (" " * 90_000 + "near", " " * 3_000_000 + "far", "x" * 200_000):
        assert alignment.byte_coder(files[0])[0](text).tolist() == coder.encode(text, add_special_tokens=False).ids


def test_galloping_finds_ranks_from_any_start():
    draw = np.random.default_rng(5)
    long, short = np.unique(draw.integers(0, 5000, 800)), np.unique(draw.integers(0, 5000, 60))
    short = short[short <= long[-1]]
    for start in (np.zeros(len(short), np.int64), np.full(len(short), len(long) - 1), draw.integers(0, len(long), len(short))):
        assert (alignment.gallop(short, long, start) == np.searchsorted(long, short)).all()


def test_no_documents(spark, files):
    assert alignment.link_counts(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0

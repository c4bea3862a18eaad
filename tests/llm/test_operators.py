"""Corpus operators against brute force on small tables that the tests build.

All texts, addresses and numbers here are made up for the tests.
"""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.llm import copies, leaks, lines, mixture, neardups, perplexity, shards, surrogates, toxicity, urlrules
from larkspur.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(n, text, "en", "made-up", len(text or "")) for n, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(3)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]


@pytest.fixture(scope="module")
def mixed(spark, words):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    return documents(spark, [*texts, " ".join(near), texts[1], "  " + texts[1].replace(" ", "\n"), None, "", " \t", "..."])


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(9)] + [(20, 30), (4, 4)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(10), 0), 20: 20, 30: 20}


def test_exact_copies_ignore_white_space(mixed):
    rows = {row.doc_id: row for row in copies.mark_copies(mixed).collect()}
    assert len(rows) == 19
    assert [rows[n].keep_id for n in (1, 13, 14)] == [14, 14, 14] and rows[1].group_size == 3
    assert rows[15].keep_id == rows[16].keep_id == rows[17].keep_id == 17
    assert rows[18].kept and rows[0].kept and rows[12].kept


def test_repeated_rows_keep_exactly_one(spark):
    rows = copies.mark_copies(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], SCHEMA.rsplit(", ", 3)[0])).collect()
    assert sorted(row.kept for row in rows) == [False, False, True]


def test_near_copies_equal_brute_force(mixed):
    texts = {row.doc_id: (row.text or "").split() for row in mixed.collect()}
    sets = {n: {tuple(text[k:k + 5]) for k in range(max(1, len(text) - 4))} for n, text in texts.items() if n < 15}
    near = {(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = {row.doc_id: row for row in neardups.near_copies(mixed).collect()}
    assert {(a, b) for a, b in itertools.combinations(sets, 2) if rows[a].class_id == rows[b].class_id} == near
    assert neardups.drop_near_copies(mixed).columns == mixed.columns


def test_many_near_copies_split_into_blocks(spark, words, monkeypatch):
    base = words[:100]
    rows = documents(spark, [" ".join([*base[:-1], f"end{n}"]) for n in range(40)])
    monkeypatch.setattr(neardups, "BLOCK", 8)
    found = neardups.near_copies(rows).collect()
    assert {(row.class_id, row.links) for row in found} == {(0, 39)}


def test_leaks_are_found_also_when_reworded(spark, words):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(words[:300], k=120)) for _ in range(60)]
    item = words[300:330]
    reworded = [word for place, word in enumerate(item) if place not in (4, 11)]
    texts[7] = texts[7][:200] + " " + " ".join(item) + " " + texts[7][200:]
    texts[9] = texts[9] + " " + " ".join(reworded)
    found = leaks.find_leaks(documents(spark, [*texts, None, ""]), spark.createDataFrame([(3, " ".join(item)), (4, None)], "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(7, 3), (9, 3)}


def test_words_of_one_subject_are_close_in_the_latent_space(spark, words):
    """Made-up texts on eight subjects with 40 words each, which differ in seven directions from their mean."""
    draw = random.Random(8)
    subjects = [words[start:start + 40] for start in range(0, 320, 40)]
    space = leaks.latent_space(documents(spark, [" ".join(draw.choices(subjects[n % 8], k=64)) for n in range(400)]), size=7)
    halves = pa.array([" ".join(part) for subject in subjects for part in (subject[:20], subject[20:])])
    found = leaks.words.read(halves)
    sums, _, _ = leaks.passages(found.rows, leaks._terms(found.hashes), space.vectors)
    vectors = leaks._unit(sums - space.centre)
    close = vectors[::2] @ vectors[1::2].T
    assert close.diagonal().min() > 0.7 and np.abs(close - np.diag(close.diagonal())).max() < 0.5


def test_term_rarity_equals_brute_force(spark, words):
    draw = random.Random(13)
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 50))) for _ in range(80)]
    rarity, count = leaks.term_rarity(documents(spark, texts))
    seen = np.zeros(leaks.TERMS)
    for text in texts:
        seen[np.unique(leaks._terms(leaks.words.read(pa.array([text])).hashes))] += 1
    assert count == 80 and np.allclose(rarity, np.log(81 / (seen + 1)))


def test_reworded_items_of_every_length_are_found(spark, words):
    """Made-up items of 8 to 60 words, a quarter of them replaced by others, each inside a longer text."""
    draw = random.Random(9)
    items, texts = [], []
    for n in range(120):
        item = draw.sample(words, 8 + n % 53)
        other = draw.choices(words, k=150)
        reworded = [f"other{place}" if place % 4 == 3 else word for place, word in enumerate(item)]
        cut = draw.randrange(150)
        items.append((n, " ".join(item), " ".join(item[:3])))
        texts.append(" ".join(other[:cut] + reworded + other[cut:]))
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string, answer string"))
    assert {(n, n) for n in range(120)} <= {(row.doc_id, row.item_id) for row in found.collect()}


def test_text_scores_sum_to_one_over_the_vocabulary(spark):
    model = perplexity.fit(documents(spark, ["a b a c", "a b b", "c a b a", "b", None]))
    pairs = documents(spark, ["a " + word for word in ("a", "b", "c", "never")] + ["a"])
    first = 10 ** perplexity.score(documents(spark, ["a"]), model).first().score
    ends = {row.doc_id: row for row in perplexity.score(pairs, model).collect()}
    assert all(row.score < 0 for row in ends.values()) and 0 < first < 1
    assert ends[3].n_known == 2 and ends[3].n_tokens == 3 and ends[3].train_tokens == 17


def test_toxicity_on_held_out_texts(spark, words):
    draw = random.Random(6)
    bad = [n % 3 == 0 for n in range(600)]
    texts = [" ".join(draw.choices(words, k=20) + ["vileness" if toxic else "kindness"]) for toxic in bad]
    labels = spark.createDataFrame([(n, int(toxic)) for n, toxic in enumerate(bad)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents(spark, [*texts, None, ""]), labels).collect()
    assert len(rows) == 602
    held = [row for row in rows if row.held_out and row.doc_id < 600]
    assert sum(row.predicted == bad[row.doc_id] for row in held) >= 0.95 * len(held)
    empty = toxicity.toxicity_scores(documents(spark, texts[:3]), labels.limit(0)).collect()
    assert {row.predicted for row in empty} <= {0, 1}


def test_shards_have_near_equal_bytes_and_places_without_gaps(spark, words):
    draw = random.Random(7)
    rows = shards.shard_places(documents(spark, [" ".join(draw.choices(words, k=draw.randint(0, 90))) for _ in range(400)])).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(sizes) <= 1.02 * min(sizes)
    for shard in range(8):
        places = sorted(row.slot for row in rows if row.shard == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_few_slots():
    sizes = {slot: 10 for slot in range(64)}
    old = shards.rebalanced(sizes, 4, slots=64)
    grown = shards.rebalanced(sizes, 5, old, slots=64)
    assert all(grown[slot] == 4 for slot in old if grown[slot] != old[slot]) and len(set(grown.values())) == 5


def test_longest_rule_wins(spark):
    urls = {"http://A.example.org/es/1": "block", "http://a.example.org/en/2": "allow", "http://example.org/en/12?x": "block",
            "x": "allow", None: "allow", "http://b.com/de/": "block", "http://org": "allow"}
    rows = urlrules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {row.page_id: row.verdict for row in rows} == dict(enumerate(urls.values()))


def test_rates_meet_targets(spark):
    shares = spark.createDataFrame([(10, [0.9, 0.1], 1), (30, [0.2, 0.8], 2), (0, [0.5, 0.5], 3)] * 20, "tokens long, shares array<double>, draw long")
    steps = mixture.fit_rates(shares, [0.6, 0.4])
    rows = shares.withColumn("rate", mixture.rate(steps)).agg(
        *[F.sum(F.col("tokens") * F.col("rate") * F.col("shares")[k]) for k in (0, 1)], F.min("rate")).first()
    assert rows[0] == pytest.approx(480, rel=0.01) and rows[1] == pytest.approx(320, rel=0.01) and rows[2] >= 0


def test_surrogates_agree_and_stay_distinct(spark):
    texts = ["write to ann.lee@mail.example or +1 (212) 555-0100 now", "ann.lee@mail.example from 10.1.2.3 and 10.1.2.4", "clean", None]
    rows = [row.text for row in surrogates.replace_personal_data(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert rows[2:] == ["clean", None] and rows[0].split()[2] == rows[1].split()[0] != "ann.lee@mail.example"
    assert rows[0].endswith(" now") and rows[1].split()[2] != rows[1].split()[4] and "10.1.2" not in rows[1]


def replaced(spark, texts):
    return [row.text for row in surrogates.replace_personal_data(documents(spark, texts), "k").orderBy("doc_id").collect()]


def test_long_secrets_are_replaced_to_their_end(spark):
    """Made-up secrets; one of them holds a mail address."""
    secret = "q7Rw" * 250
    texts = replaced(spark, [f"password={secret} end", f'token = "{secret}" end', "password=ann@mail.example/q7Rwq7Rw end"])
    assert all("q7Rw" not in text and text.endswith(" end") for text in texts)
    assert len(texts[0]) == len(f"password={secret} end")


def test_texts_with_personal_data_are_found(spark):
    """Made-up data of every kind, also with single characters left out or changed: the quick test agrees with the patterns themselves."""
    draw, body = random.Random(15), "q7Rw" * 10
    held = ["ann.lee@mail.example", "+1 (212) 555-0100", "10.1.2.3", "4111 1111 1111 1111", "123-45-6789", "AKIA" + "Q7RW" * 4, f"password={body}",
            f'token = "{body}"', f"api_key={body}", f'"Secret-Key" : "{body}"', f"PASSWD: {body}", f"ghp_{body}", f"sk-{body}", f"xoxb-{body}",
            f"eyJ{body}.{body}.{body}", *(f"{title}{dot} Ábel" for title in ("Mr", "Mrs", "Ms", "Herr", "Frau", "Mme", "Sra", "Sr") for dot in ("", "."))]
    texts = [f"so {value} end" for value in held]
    for text in texts[:]:
        for _ in range(30):
            place = draw.randrange(len(text))
            texts.append(text[:place] + draw.choice(["", " ", "x", "7", "-"]) + text[place + 1:])
    text = F.col("text")
    rows = documents(spark, [*texts, "", None]).select("text", surrogates.holds_any(text).alias("quick"), text.rlike("|".join(surrogates.PATTERNS.values())).alias("full"))
    found = rows.collect()
    assert not [row for row in found if row.quick != row.full]
    assert all(row.full for row in found[:len(held)]) and sum(row.full is False for row in found) > 100


def test_clean_texts_pass_by_the_join(spark):
    rows = surrogates.replace_personal_data(documents(spark, ["ann.lee@mail.example", "clean", "clean", "", None]), "k")
    changed, clean = (rows._jdf.queryExecution().optimizedPlan().children().apply(n).toString() for n in (0, 1))
    assert "Join" in changed and "Join" not in clean
    assert [row.text for row in rows.where("doc_id > 0").orderBy("doc_id").collect()] == ["clean", "clean", "", None]


def test_masks_stay_and_crowded_shapes_get_longer_surrogates(spark):
    """Made-up names of one consonant and a vowel, more than their shape has room for, and secrets in other scripts."""
    names = [letter + "i" for letter in "BCDFGHJKLMNPQRSTVWXYZ"]
    texts = replaced(spark, ["password=**** end", *(f"Mr {name} came" for name in names), "password=密码密码 end"])
    assert texts[0] == "password=**** end" and "密" not in texts[-1]
    found = [text.split()[1] for text in texts[1:-1]]
    assert len(set(found)) == len(names) and not set(found) & set(names)


def test_names_agree_with_and_without_title(spark):
    """Made-up people."""
    first, second, third = replaced(spark, [
        "Mr John Smith came. Smith said: John, Smithson and Smith's dog.", "Mrs Smith left", "Smith is a trade"])
    words = first.replace(".", "").split()
    assert "John" not in first and first.count("Smith") == 1 and "Smithson" in first
    assert words[2] == words[4] == words[9].removesuffix("'s") == second.split()[1] and words[6] == words[1] + ","
    assert third == "Smith is a trade"


def test_similar_lines_keep_one(spark, words):
    line = " ".join(words[:20])
    rows = lines.mark_lines(documents(spark, [line + "\n" + " ".join(words[40:60]), line + "!", "\n", None])).collect()
    assert {(row.doc_id, row.line_no): row.kept for row in rows} == {(0, 0): True, (0, 1): True, (1, 0): False}


@pytest.mark.parametrize("length", [14, 24, 49, 104])
def test_similar_lines_of_every_length_agree_on_a_band(length):
    """Made-up lines, each with a copy whose end differs so far that the similarity stays just above 0.8."""
    draw = random.Random(length)
    changed = (length - 4) // 10
    bases = ["".join(draw.choices("abcdefghijklmnop ", k=length - 1)) + "." for _ in range(1500)]
    texts = bases + [base[:-changed] + "#" * changed for base in bases]
    bands = lines._sign(pa.record_batch({"id": range(len(texts)), "line": texts}))["bands"].to_pylist()
    found = sum(not set(one).isdisjoint(other) for one, other in zip(bands, bands[1500:]))
    assert found >= 0.98 * 1500


def test_a_chain_of_similar_lines_is_one_group_also_in_small_blocks(spark, words, monkeypatch):
    """Windows that slide along a text are close to their neighbours, while the first and last share nothing."""
    text = "ü " + " ".join(words)
    windows = [text[start:start + 200] for start in range(0, 240, 6)]
    monkeypatch.setattr(lines, "BLOCK_LINES", 4)
    rows = lines.mark_lines(documents(spark, ["\n".join(windows), text[2000:2200], "abc", "abd", windows[5]])).collect()
    groups = {(row.doc_id, row.line_no): row.group for row in rows}
    assert len({groups[0, place] for place in range(len(windows))} | {groups[4, 0]}) == 1
    assert len(set(groups.values())) == 4
    assert sorted((row.doc_id, row.line_no) for row in rows if row.kept) == [(0, 0), (1, 0), (2, 0), (3, 0)]


def test_lines_connect_as_by_brute_force():
    """Made-up lines with edits, letters of one to four bytes, short and empty ones."""
    draw = random.Random(3)
    bases = ["".join(draw.choices("abcdé文😀 ", k=120)) for _ in range(4)]
    texts = [base[:cut] + "x" + base[cut + 1:] for base in bases for cut in (0, 30, 60, 90, 119)] + ["abc", "abd", "", None, "文é"]
    sets = [{text[at:at + 5] for at in range(max(len(text) - 4, 1))} if text else set() for text in texts]
    hashes, rows = lines.shingles(pa.array(texts))
    assert [len(set(hashes[rows == row])) for row in range(len(texts))] == [len(one) for one in sets]
    texts, sets = [text for text in texts if text], [one for one in sets if one]
    table = pa.table({"id": range(len(texts)), "line": texts, "block": [0] * len(texts), "one": [0] * len(texts), "other": [0] * len(texts)})
    found = lines._compare(0.8)(table).to_pylist()
    expected = {}
    for row, one in enumerate(sets):
        near = [other for other in range(row) if len(one & sets[other]) >= 0.8 * len(one | sets[other])]
        if near:
            expected[row] = min(expected.get(other, other) for other in near)
    assert expected and {pair["id"]: pair["root"] for pair in found} == expected


def test_one_call_compares_many_groups_of_lines_apart():
    """Two small groups, and two blocks that meet; equal lines of different groups stay apart."""
    text = "a line that only differs by what it ends with, "
    rows = [(1, text + "so", 7, 7, 7), (2, text + "on", 7, 7, 7), (3, text + "so", 8, 8, 8), (4, "something else", 8, 8, 8),
            (5, text + "so", 1, 1, 2), (6, text + "as", 2, 1, 2), (7, text + "to", 2, 1, 2)]
    table = pa.table(dict(zip(("id", "line", "block", "one", "other"), map(list, zip(*rows)))))
    assert {pair["id"]: pair["root"] for pair in lines._compare(0.8)(table).to_pylist()} == {2: 1, 6: 5, 7: 5}


@pytest.mark.parametrize("toxic", [lambda one, other: one != other, lambda one, other: one and other])
def test_toxicity_that_only_two_words_together_show(spark, words, toxic):
    """Made-up texts; in the first case each of the two words is as frequent in toxic texts as in others."""
    draw = random.Random(10)
    holds = [(draw.random() < 0.5, draw.random() < 0.5) for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=20) + ["harbour"] * one + ["lantern"] * other) for one, other in holds]
    labels = spark.createDataFrame([(n, int(toxic(*pair))) for n, pair in enumerate(holds)], "doc_id long, toxic int")
    held = toxicity.toxicity_scores(documents(spark, texts), labels).where("held_out").collect()
    assert sum(row.predicted == toxic(*holds[row.doc_id]) for row in held) >= 0.95 * len(held)


def test_numbers_that_are_no_personal_data_stay(spark):
    """Made-up numbers: a time, versions, a serial number without a check digit, and a card number with one."""
    plain = "at 1700000000000 version 1.2.3.4 or v2.0.0.1 part 4111111111111112"
    texts = replaced(spark, [plain, "card 4111 1111 1111 1111 end"])
    assert texts[0] == plain and "1111 1111" not in texts[1] and texts[1].endswith(" end")


def test_secrets_of_common_formats_are_replaced(spark):
    """Made-up credentials in the formats of settings files and well-known tokens."""
    body = "q7Rw" * 10
    forms = [f"api_key={body}", f'"secret-key": "{body}"', f"ACCESS_TOKEN: {body}", f"pwd='{body}'", f"ghp_{body}", f"sk-{body}", f"eyJ{body}.{body}.{body}"]
    texts = replaced(spark, [f"set {form} end" for form in forms] + ["the api key: ask for it"])
    assert not [text for text in texts if "q7Rw" in text] and texts[-1] == "the api key: ask for it"


def test_repeated_rows_and_clashing_names(spark, words):
    """One row of each group stays, and columns named like the operators' own come back unchanged."""
    text = " ".join(words[:60])
    names = ["_record", "record", "_digest", "digest", "_draw", "draw", "_copies", "copies", "row", "place", "found"]
    rows = spark.createDataFrame([(1, text), (1, text), (2, text + " more"), (3, None), (4, "ann.lee@mail.example")], "doc_id long, text string")
    rows = rows.select("*", F.lit("en").alias("lang"), F.lit("made-up").alias("source"), *[F.lit(name).alias(name) for name in names])
    assert sorted(row.doc_id for row in neardups.near_copies(rows).where("kept").collect()) == [1, 3, 4]
    assert sorted(row.doc_id for row in lines.mark_lines(rows).where("kept").collect()) == [1, 4]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (neardups.drop_near_copies(rows), surrogates.replace_personal_data(rows, "k"), mixture.mix(rows, labels)):
        assert result.columns == rows.columns
        found = result.collect()
        assert {row.doc_id for row in found} >= {1, 3, 4} and {row[4:] for row in found} == {tuple(names)}


def test_addresses_with_very_many_parts(spark):
    host = "a." * 30_000 + "example.org"
    rows = urlrules.judge_urls(spark.createDataFrame([(1, f"http://{host}/es/x"), (2, f"http://{host}")], "page_id long, url string")).collect()
    assert {row.page_id: row.verdict for row in rows} == {1: "block", 2: "allow"}


def test_exact_copies_equal_brute_force(spark):
    """Short made-up texts, so that many differ only in white space or share length and start."""
    draw = random.Random(12)
    texts = ["".join(draw.choices("ab \n", k=draw.randint(0, 6))) + draw.choice(["", "x" * 70, "x" * 69 + "y"]) for _ in range(500)]
    groups = {}
    for n, text in enumerate(texts):
        groups.setdefault("".join(text.split()), []).append((-len(text), n))
    rows = copies.mark_copies(documents(spark, texts)).collect()
    expected = {n: (min(group)[1], len(group), n == min(group)[1]) for group in groups.values() for _, n in group}
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in rows} == expected

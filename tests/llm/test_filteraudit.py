"""The filter audit against removing documents one filter after another. All texts are made up for the tests."""

import re
from itertools import permutations

from larkspur.llm import filteraudit

DOCUMENTS = "doc_id long, text string, lang string, text_length int"
LABELS = "doc_id long, quality int, toxic int"


def failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
    return {name for name, holds in found.items() if holds}


def by_hand(rows, labels):
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault(text or "", []).append(doc_id)
    documents = [(lang or "", failed(text or "", min(texts[text or ""]) < doc_id), doc_id) for doc_id, text, lang in rows]
    good, toxic = ({row[0] for row in labels if row[place] == 1} for place in (1, 2))
    found, totals = {}, {}
    for part in {row[0] for row in documents}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [row for row in documents if row[0] == part], []
            for step, name in enumerate(order, 1):
                out = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                found[part, order, step] = (
                    len(left), len(out), sum(name in row[1] for row in gone),
                    sum(row[0] == part and row[1] == {name} for row in documents),
                    sum(row[2] in good for row in out), sum(row[2] in toxic for row in out))
                gone += out
                totals[part, name] = totals.get((part, name), 0) + len(out)
    return {key: counts + (totals[key[0], key[1][key[2] - 1]],) for key, counts in found.items()}


def test_every_order_equals_removing_documents_by_hand(spark):
    various = " ".join(f"w{n}" for n in range(120))
    rows = [(1, various, "en"), (2, various, "en"), (3, various, "fr"), (4, "same " * 150, "en"), (5, various.upper(), "en"),
            (6, "50% off", None), (7, None, "fr"), (8, "", "fr"), (9, " \t\n", "fr"), (10, " " + various, "en"),
            (11, "SHOUT " * 200 + "#", "en"), (12, "50% off", "en"), (13, various, None)]
    labels = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (12, None, 1), (99, 1, 1), (4, 1, None)]
    documents = spark.createDataFrame([(*row, 0) for row in rows], DOCUMENTS)
    found = filteraudit.audit(documents, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == by_hand(rows, labels) and len(found) == 3 * 600


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a", "en", 0)] * 3 + [(None, "a", "en", 0), (None, "b", "en", 0), (None, "b", "en", 0)]
    first = filteraudit.audit(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], LABELS)).where(
        "filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept) == (1, 5)


def test_no_documents_give_no_rows(spark):
    assert filteraudit.audit(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0

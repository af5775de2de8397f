"""The filter audit against applying every order of filters to small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from ganache.llm import filter_audit

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, failed int, digest string"


def fails(text: str, copy: bool) -> set[str]:
    words = re.findall(WORD, text)
    return {name for name, failed in {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": copy}.items() if failed}


def audit_by_hand(rows: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    texts = [(i, text or "", lang or "") for i, text, lang, *_ in rows]
    failed = [(lang, fails(text, any(j < i and text == other for j, other, _ in texts)), labels.get(i, (None, None)))
              for i, text, lang in texts]
    result = []
    for part in {lang for lang, *_ in failed}:
        own = [(bad, marks) for lang, bad, marks in failed if lang == part]
        removals, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(bad, marks) for bad, marks in left if name in bad]
                left = [(bad, marks) for bad, marks in left if name not in bad]
                removals[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(name in bad for bad, _ in own) - len(gone), sum(bad == {name} for bad, _ in own),
                              sum(marks[0] == 1 for _, marks in gone), sum(marks[1] == 1 for _, marks in gone)))
        result += [(*row, removals[row[1][row[2] - 1]]) for row in steps]
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rand = random.Random(5)
    texts = [None, "", "UP", "a # b", "x" * 50_000, "é " * 120, "ÀÉ " * 101]
    for _ in range(150):
        words = [rand.choice([f"w{rand.randrange(400)}", f"w{rand.randrange(40)}", "LOUD"]) for _ in range(rand.randint(80, 140))]
        texts.append(rand.choice([" ", "\n", "\x0b"]).join(words) + rand.choice(["", "", " 5 % |"]))
    texts += rand.choices(texts, k=60)
    return [(i, text, rand.choice(["en", "de", "", None]), 1, "extra") for i, text in enumerate(texts)]


def test_every_order_and_step(spark, rows):
    rand = random.Random(6)
    labels = {i: (rand.choice([0, 1, None]), rand.choice([0, 1, None])) for i, *_ in rows if rand.random() < 0.7}
    marks = spark.createDataFrame([(i, *pair, "x") for i, pair in labels.items()] + [(None, 1, 1, "x")],
                                  "doc_id long, quality int, toxic int, lang string")
    got = filter_audit.audit(spark.createDataFrame(rows, DOCS).repartition(4), marks)
    assert got.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert sorted(map(tuple, got.collect())) == audit_by_hand(rows, labels)


def test_repeated_rows_and_missing_ids_are_counted(spark):
    rows = [(7, "same", "en", 0, ""), (7, "same", "en", 0, ""), (None, "same", "en", 0, ""), (None, "other", "en", 0, "")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit(spark.createDataFrame(rows, DOCS), labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.removed, first.kept) == (1, 3)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], DOCS), labels).count() == 0

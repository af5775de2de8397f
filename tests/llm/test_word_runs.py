"""Periodic runs against a search of every period, on small made-up sequences."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from ganache.llm import word_runs


def runs_by_period(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def sequences(count: int):
    rand = random.Random(3)
    for _ in range(count):
        size = rand.randint(0, 80)
        words = rand.choices(range(rand.choice([1, 2, 3, 6])), k=size)
        if size and rand.random() < 0.6:
            start = rand.randrange(size)
            period = rand.randint(1, size - start)
            words = [words[start + (i - start) % period] if i >= start else word for i, word in enumerate(words)]
        yield words


def test_all_runs_are_found():
    for place, words in enumerate(sequences(1500)):
        limits = [(24, 3), (6, 2), (2, 2), (9, 3), (5, 4)][place % 5]
        assert word_runs.runs_in(np.array([*words, -1]), *limits) == runs_by_period(words, *limits)


def test_report_of_whole_texts(spark):
    texts = [" ".join(f"w{word}" for word in words) for words in sequences(300)]
    texts += [("a b c " * n + "d " * 30 + "e f " * 15) * 3 for n in (8, 9, 30, 31)]
    texts += [None, "", "\x0b \n", "a\xa0b " * 30, ("x " * 24 + "y ") * 4, "la " * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = word_runs.run_report(docs).collect()
    assert len(rows) == len(texts)
    assert sum(row.n_runs > 1 for row in rows) > 1
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = [(0, 100_000, 1)] if len(words) == 100_000 else runs_by_period(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_long_periods_and_many_texts_in_a_block(spark, monkeypatch):
    passage = [f"w{i}" for i in range(700)]
    docs = spark.createDataFrame([(i, " ".join([*passage[i:], *passage * 3])) for i in range(5)] * 2,
                                 "doc_id long, text string").coalesce(1)
    rows = word_runs.find_runs(docs).collect()
    assert sorted((row.doc_id, [tuple(run) for run in row.runs]) for row in rows) == sorted(
        [(i, [(0, 2800 - i, 700)]) for i in range(5)] * 2)


def test_empty_table(spark):
    assert word_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0

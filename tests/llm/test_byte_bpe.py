"""Byte-level BPE against the tiktoken library, with made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from ganache.llm import byte_bpe

PARTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "é", "der", "the", "9", "½", "'s", "'", "=", "==", "的",
         "<|endoftext|>", "​", "😀", "A", "ß", "\x00", "Ⅷ"]


@pytest.fixture(scope="module")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    with open(ranks, "rb") as file:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rand = random.Random(7)
    texts = ["".join(rand.choices(PARTS, k=rand.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", " " * 50_001, "a" * 20_000, "ab" * 9_999, "=" * 777 + "x", "".join(rand.choices("abcdé的是", k=9_000))]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    rows = byte_bpe.encode_documents(docs, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_digests_and_repeated_rows(spark, ranks, library):
    text = "The  café's menu: 12,50 €\n"
    rows = byte_bpe.encoding_digests(spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string"),
                                     ranks).collect()
    ids = library.encode_ordinary(text)
    expected = (1, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest())
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, rows)) == [expected, expected, (2, 0, nothing, nothing)]


def test_a_worker_forgets_and_encodes_the_same(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMORY_WORDS", 3)
    codec = byte_bpe.ByteCodec(ranks, byte_bpe.SPLIT_PATTERN)
    for text in ("one two three four five", "five four three two one", "x" * 100):
        assert codec.encode([text, text]).to_pylist() == [library.encode_ordinary(text)] * 2
    assert len(codec.memory) <= 3


def test_empty_table(spark, ranks):
    assert byte_bpe.encoding_digests(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0

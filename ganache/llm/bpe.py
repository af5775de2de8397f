"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word's symbols form a doubly linked list.  Every neighbouring pair that the
vocabulary can merge waits in a priority queue by merge rank; the best pair is
merged, its two new neighbours are queued, and entries whose symbols have
changed meanwhile are skipped as stale.  The vocabulary file is a
``tokenizers`` JSON file whose model is BPE; the text normaliser and word
splitter it declares are applied by that library, word by word.

Words repeat, so every task remembers the ids of words it has seen, in a
memory of bounded size.  Encoding needs no shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

MEMORY_WORDS = 300_000

PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")


class WordMemory(dict):
    """``word -> value`` computed on first use; holds at most two generations of ``size`` words."""

    def __init__(self, compute: Callable[[str], object], size: int = MEMORY_WORDS):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, word: str) -> object:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path} holds a {model['type']} model, not BPE")
        self.vocab: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        # Whether this vocabulary lower-cases words and splits off their punctuation.
        self.simple = [p for p, _ in self.pieces(self.normalize("Word,"))] == ["word", ","]
        self.forget()

    def forget(self) -> None:
        """Starts to remember words anew; workers outlive their tasks and would keep the memory."""
        self.of_piece = WordMemory(self.merge)
        self.of_word = WordMemory(self.encode_word)

    def merge(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece: merges by rank over a linked list of symbols."""
        symbols: list[str | None] = list(piece)
        symbols[-1] += self.suffix
        n, rank_of, queue = len(symbols), self.ranks.get, []
        left, right = list(range(-1, n)), list(range(1, n + 1))
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if (rank := rank_of(pair)) is not None:
                queue.append((rank, i))
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = right[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # stale: one of the two symbols has been merged since
            symbols[i] = merged = symbols[i] + symbols[j]
            symbols[j] = None
            right[i] = after = right[j]
            left[after] = i
            if after < n and (rank := rank_of((merged, symbols[after]))) is not None:
                heapq.heappush(queue, (rank, i))
            if (before := left[i]) >= 0 and (rank := rank_of((symbols[before], merged))) is not None:
                heapq.heappush(queue, (rank, before))
        vocab = self.vocab
        return tuple([vocab[s] for s in symbols if s in vocab])

    def split_pieces(self, word: str) -> list[str]:
        """The pieces that are merged on their own; plain English words need no library call."""
        if self.simple and (plain := PLAIN_WORD.fullmatch(word)):
            return [p for p in plain[0].lower().partition(plain[2]) if p] if plain[2] else [plain[0].lower()]
        return [piece for piece, _ in self.pieces(self.normalize(word))]

    def encode_word(self, word: str) -> tuple[int, str, str]:
        """Token count, ids and decoded strings of a word; a blank follows each id and string."""
        ids: list[int] = []
        for part in self.splitter.split(word) if self.splitter else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self.split_pieces(part):
                    ids += self.of_piece[piece]
        return len(ids), "".join([f"{i} " for i in ids]), "".join([self.strings[i] + " " for i in ids])

    def words(self, text: str | None) -> tuple[tuple[int, ...], tuple[str, ...], tuple[str, ...]]:
        """Token counts, ids and decoded strings of the words of a text."""
        return tuple(zip(*map(self.of_word.__getitem__, (text or "").replace("\n", " ").split(" "))))

    def encode(self, text: str | None) -> list[int]:
        """All token ids of a text."""
        return [int(i) for i in "".join(self.words(text)[1]).split()]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined as the vocabulary's own decoder does: by blanks."""
        return " ".join(self.strings[i] for i in ids)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, kept by each worker between tasks."""
    return Codec(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, token ids and the text decoded from them.

    A null text encodes like an empty one, to no tokens.  ``vocabulary`` is a
    file that every executor can open at the same path.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for part in slices(batch):
                texts = part.column(1).to_pylist()
                ids = [own.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(own.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])
        own.forget()

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, ids array<int>, decoded string") \
        .withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count and SHA-256 digests of its ids and of the text decoded from them.

    The digests are built from the remembered words directly, so no list of
    ids leaves the worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for part in slices(batch):
                counts, ids, texts = [], [], []
                for text in part.column(1):
                    numbers, names, strings = own.words(text.as_py())
                    counts.append(sum(numbers))
                    ids.append(hashlib.sha256("".join(names)[:-1].encode()).hexdigest())
                    texts.append(hashlib.sha256("".join(strings)[:-1].encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        own.forget()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``rows`` rows, which bounds what a worker holds as Python objects."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)

"""Hashed sparse text features and follow-the-regularised-leader updates for linear models.

A document is the set of its hashed features.  All of them have one value,
smaller in a long text, so that its many features do not drown the telling
ones.  Weights live in an array of ``2 ** BITS`` numbers, whatever the corpus size.

A model is fitted on the driver from a sample of at most ``MAX_EXAMPLES``
labelled documents; scoring reads every document where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.llm.bpe import slices
from ganache.llm.word_hash import BLANKS, Tokenizer, Tokens, joined

BITS = 20
MAX_EXAMPLES = 20_000
# Small samples are gone through several times, up to about this many updates.
UPDATES = 40_000

# Byte classes: letters (all bytes above ASCII included), digits, everything else.
CLASSES = np.full(256, 3)
CLASSES[BLANKS] = 0
CLASSES[48:58] = 2
CLASSES[65:91] = CLASSES[97:123] = CLASSES[128:] = 1

# From the tokens of a block and the document of each, arrays of hashed features.
Features = Callable[[Tokens, np.ndarray], list[np.ndarray]]


def feature_sets(texts: pa.Array, split: Tokenizer, features: Features) -> Iterator[np.ndarray]:
    """The distinct hashed features of each text.

    ``features`` gives per block of tokens arrays as long as the tokens, with
    0 where a token has no such feature.
    """
    data, starts = joined(texts)
    owners, hashed = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for block in split.blocks(data):
        owner = np.searchsorted(starts, block.starts + block.offset, "right") - 1
        for values in features(block, owner):
            owners.append(owner[values != 0])
            hashed.append(values[values != 0] >> np.uint64(64 - BITS))
    keys = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(BITS)) | np.concatenate(hashed))
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    ids = (keys & np.uint64((1 << BITS) - 1)).astype(np.int32)
    return (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


class Leader:
    """Weights under follow-the-regularised-leader updates with per-feature step sizes.

    With ``lowest=0.0`` no feature can speak against the positive class.
    """

    def __init__(self, rate: float, l1: float, lowest: float = -np.inf):
        self.rate, self.l1, self.lowest = rate, l1, lowest
        self.pull = np.zeros(1 << BITS)
        self.seen = np.zeros(1 << BITS)

    def weights(self, ids: np.ndarray | slice) -> np.ndarray:
        """The current weights of some features; weak ones are exactly 0."""
        pull = self.pull[ids]
        over = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0.0)
        return np.maximum(-over * self.rate / (1.0 + np.sqrt(self.seen[ids])), self.lowest)

    def update(self, ids: np.ndarray, weights: np.ndarray, slope: float) -> None:
        """Moves the features' weights against ``slope``, the same for all of them."""
        seen = self.seen[ids]
        grown = seen + slope * slope
        self.pull[ids] += slope - (np.sqrt(grown) - np.sqrt(seen)) / self.rate * weights
        self.seen[ids] = grown


def value(ids: np.ndarray) -> float:
    """The value of each feature of a document."""
    return max(len(ids), 1) ** -0.25


def passes(examples: int) -> int:
    """How often to go through the examples."""
    return int(np.clip(-(-UPDATES // max(examples, 1)), 1, 20))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = MAX_EXAMPLES) -> DataFrame:
    """Texts and ``label`` of ``size`` labelled documents, drawn by a hash of their id, in its order.

    The sample's ids are broadcast; their number is bounded by ``size``.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(order, "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def example_features(sample: DataFrame, fold_case: bool, features: Features) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature sets and labels of a bounded sample, in a fixed order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Tokenizer(CLASSES, fold_case)
        for part in (p for batch in batches for p in slices(batch, 200)):
            sets = [ids.tobytes() for ids in feature_sets(part.column(1), split, features)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(sets, pa.binary())],
                                             ["doc_id", "label", "ids"])

    rows = sample.select("doc_id", "text", "label").mapInArrow(run, "doc_id long, label int, ids binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    order = np.random.default_rng(1).permutation(rows.num_rows)
    ids, labels = rows["ids"].to_pylist(), rows["label"].to_numpy()
    return [np.frombuffer(ids[i], np.int32) for i in order], labels[order]


def score(text: Column, weights: np.ndarray, fold_case: bool, features: Features) -> Column:
    """The sparse dot product of a text column with ``weights``."""
    shared = SparkSession.active().sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        split, own = Tokenizer(CLASSES, fold_case), shared.value
        return pa.array([value(ids) * float(own[ids].sum()) for start in range(0, len(texts), 200)
                         for ids in feature_sets(texts[start:start + 200], split, features)], pa.float64())

    return run(text)

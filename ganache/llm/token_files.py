"""Token ids as flat binary files that a training job can memory-map.

A data set is a folder of parts in ascending document order.  Each part has

* ``<part>.ids``: all token ids one after another, unsigned little-endian
  integers, 2 bytes wide if the vocabulary allows, else 4;
* ``<part>.offsets``: where each document starts in it, and the end of the
  last one, as unsigned 64-bit integers;
* ``<part>.docs``: the document ids as signed 64-bit integers, null ids first.

The manifest, one row per part, holds the counts.  A part's position in the
whole data set is the sum of the token counts of the parts before it, so no
task has to know the others while it writes.  A retried task writes new
files; only those of the attempt whose row is in the manifest count.
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ganache.llm.bpe import slices
from ganache.session import materialize

MANIFEST = "part string, place long, n_docs long, n_null_ids long, n_tokens long, width int"
READ_ROWS = 10_000
MEMORY_WORDS = 1_500_000


class LibraryEncoder:
    """Token ids by the ``tokenizers`` library, which is asked once per distinct word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if max(self.tokenizer.get_vocab(with_added_tokens=True).values()) < 2 ** 16 else 4
        self.kind = "H" if self.width == 2 else "I"
        self.memory: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers.

        Blanks and line feeds never lie inside a token of a word-based
        vocabulary, so words can be encoded apart; new ones go to the library together.
        """
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        memory = self.memory
        if len(memory) > MEMORY_WORDS:
            memory.clear()
        new = list(set().union(*split).difference(memory))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = array(self.kind, found.ids)
            if sys.byteorder == "big":
                ids.byteswap()
            memory[word] = ids.tobytes()
        return [b"".join(map(memory.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> LibraryEncoder:
    """The encoder of a file, kept by each worker between tasks, which use one core each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return LibraryEncoder(path)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Writes ``docs`` (doc_id, text) to ``folder`` and returns the manifest.

    Documents are ordered by id, nulls first; rows with equal ids by a hash of
    their text.  A null text has no tokens but the end id.  ``folder`` is a
    path or URI of storage that all executors share and must be new.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        end = np.array([end_id], f"<u{own.width}").tobytes()
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        part, place, nulls, at, ids, starts = uuid.uuid4().hex, None, 0, 0, [], [0]
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{part}.ids") as out:
            for batch in batches:
                for rows in slices(batch):
                    if place is None:
                        place = rows.column(2)[0].as_py()
                    nulls += rows.column(0).null_count
                    ids.append(rows.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
                    for tokens in own.encode(rows.column(1).to_pylist()):
                        tokens += end
                        out.write(tokens)
                        at += len(tokens) // own.width
                        starts.append(at)
        if place is None:
            store.delete_file(f"{root}/{part}.ids")
            return
        for name, data in (("offsets", np.array(starts, "<u8")), ("docs", np.concatenate(ids))):
            with store.open_output_stream(f"{root}/{part}.{name}") as out:
                out.write(data.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "place": place, "n_docs": len(starts) - 1, "n_null_ids": nulls, "n_tokens": at,
            "width": own.width}], pa.schema([
                ("part", pa.string()), ("place", pa.int64()), ("n_docs", pa.int64()), ("n_null_ids", pa.int64()),
                ("n_tokens", pa.int64()), ("width", pa.int32())]))

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text", F.spark_partition_id().cast("long").alias("place")))
    return materialize(ordered.mapInArrow(run, MANIFEST))


def with_bases(manifest: DataFrame) -> DataFrame:
    """The manifest with ``base``, the tokens in all parts before each; it has one row per part written."""
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_flat(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted file system, else read from its store."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}") if ":" in folder.split("/")[0] \
        else (fs.LocalFileSystem(), f"{folder}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document: its id, ``start`` in the whole data set, ``n_tokens`` and the CRC-32 of its 32-bit ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = open_flat(folder, f"{part['part']}.ids", f"<u{part['width']}")
            starts = open_flat(folder, f"{part['part']}.offsets", "<u8").astype(np.int64)
            ids = open_flat(folder, f"{part['part']}.docs", "<i8")
            for a in range(0, len(ids), READ_ROWS):
                b = min(a + READ_ROWS, len(ids))
                sums = [zlib.crc32(tokens[starts[i]:starts[i + 1]].astype("<u4").tobytes()) for i in range(a, b)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.asarray(ids[a:b]), pa.int64(), mask=np.arange(a, b) < part["n_null_ids"]),
                    pa.array(starts[a:b] + part["base"], pa.int64()),
                    pa.array(np.diff(starts[a:b + 1]), pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The number is stated so that Spark does not merge these few rows, and the files behind them, into one task.
    return with_bases(manifest).repartition(max(manifest.count(), 1), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")

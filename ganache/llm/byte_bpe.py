"""Byte-level BPE encoding and decoding, with the merging done by recursive SQL in every task.

A vocabulary is a file of ranks: each line holds a token's bytes in base64 and
its rank, which is also its id.  A text is cut into words by the vocabulary's
split pattern, and each word is merged on its own.  The words a worker has not
met yet become rows of (word, position, token) in an in-process DuckDB.  One
recursive query joins neighbouring rows with the merge table and contracts
each word's leftmost pair of lowest rank, until no word has a pair left.  Decoding joins the ids with the vocabulary and strings the
tokens' bytes together in an ordered aggregation.

Spark deals the documents over the tasks; nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ganache.llm.bpe import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker remembers so many words between batches, and no long ones.
MEMORY_WORDS = 300_000
LONG_WORD = 40

#: Merge steps of one recursive query.  A query holds the rows of all its steps,
#: so this bounds its memory; words that need more steps go through it again.
STEPS = 32

# Each step contracts every word's leftmost pair of lowest rank; rank and position are packed into one number.
# Positions count on from word to word.
MERGE_SQL = f"""
WITH RECURSIVE merging AS (
    SELECT word, position, token, 0 AS step, false AS finished FROM symbols
    UNION ALL
    (WITH neighbours AS (
        SELECT word, position, token, step, lag(position) OVER line AS last_position,
               CASE WHEN word = lead(word) OVER line THEN lead(token) OVER line END AS next_token
        FROM merging WHERE NOT finished AND step < {STEPS}
        WINDOW line AS (ORDER BY position)
    ), pairs AS MATERIALIZED (
        SELECT n.*, merged FROM neighbours n LEFT JOIN merges USING (token, next_token)
    ), lowest AS (
        SELECT word, min(merged::BIGINT << 32 | position) AS best FROM pairs GROUP BY word
    )
    SELECT word, position, CASE WHEN position = best & {2**32 - 1} THEN (best >> 32)::INTEGER ELSE token END,
           step + 1, best IS NULL
    FROM pairs JOIN lowest USING (word)
    WHERE best IS NULL OR last_position IS DISTINCT FROM best & {2**32 - 1})
)
SELECT word, position, token, finished FROM merging WHERE finished OR step = {STEPS}
"""

# The same for long words, where one pair a step would take too many steps: all pairs of the lowest rank are
# contracted at once.  In a run of one repeated token that is every second pair, counted from the run's start;
# its tokens are equally long, so positions tell a pair's place in the run.
LONG_MERGE_SQL = f"""
WITH RECURSIVE merging AS (
    SELECT word, position, token, 0 AS step, false AS finished FROM symbols
    UNION ALL
    (WITH neighbours AS (
        SELECT word, position, token, step, lead(token) OVER line AS next_token,
               lag(token) OVER line AS last_token, position - lag(position) OVER line AS width
        FROM merging WHERE NOT finished AND step < {STEPS}
        WINDOW line AS (PARTITION BY word ORDER BY position)
    ), ranked AS (
        SELECT word, position, token, step, next_token, last_token, width, merged,
               min(merged) OVER (PARTITION BY word) AS best,
               lag(merged) OVER line AS last_merged,
               max(CASE WHEN token IS DISTINCT FROM last_token THEN position END) OVER line AS run_start
        FROM neighbours LEFT JOIN merges USING (token, next_token)
        WINDOW line AS (PARTITION BY word ORDER BY position)
    ), placed AS (
        SELECT *, CASE WHEN position = run_start THEN 0 ELSE (position - run_start) // width % 2 END AS odd FROM ranked
    )
    SELECT word, position,
           CASE WHEN merged = best AND (token <> next_token OR odd = 0) THEN merged ELSE token END,
           step + 1, best IS NULL
    FROM placed
    WHERE best IS NULL OR last_merged IS DISTINCT FROM best OR (last_token = token AND odd = 0))
)
SELECT word, position, token, finished FROM merging WHERE finished OR step = {STEPS}
"""

DECODE_SQL = """
SELECT row, unhex(string_agg(hex_bytes, '' ORDER BY position)) AS decoded
FROM tokens JOIN vocabulary USING (token) GROUP BY row ORDER BY row
"""


class ByteCodec:
    """Encoder and decoder for one file of ranks, with its tables in an in-process DuckDB."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.split = regex.compile(pattern).findall
        self.byte_tokens = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.memory: dict[str, bytes] = {}
        halves = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.create("merges", dict(zip(("token", "next_token", "merged"), np.array(halves, np.int32).reshape(-1, 3).T)))
        self.create("vocabulary", {"token": np.array(list(ranks.values()), np.int32),
                                   "hex_bytes": [token.hex() for token in ranks]})

    def create(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        result = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return result

    def merge(self, words: list[str], sql: str) -> list[bytes]:
        """Each word's ids, as 32-bit integers in a row."""
        coded = [word.encode() for word in words]
        lengths = np.fromiter(map(len, coded), np.int32, len(coded))
        symbols = pa.table({
            "word": np.repeat(np.arange(len(coded), dtype=np.int32), lengths),
            "position": np.arange(lengths.sum(), dtype=np.int32),
            "token": self.byte_tokens[np.frombuffer(b"".join(coded), np.uint8)],
        })
        merged = []
        while symbols.num_rows:
            rows = self.query(sql, "symbols", symbols)
            merged.append(rows.filter(rows["finished"]))
            symbols = rows.filter(pc.invert(rows["finished"])).drop(["finished"])
        if not merged:
            return []
        rows = pa.concat_tables(merged)
        order = np.argsort(rows["position"].to_numpy())
        ids = rows["token"].to_numpy()[order].tobytes()
        ends = 4 * np.cumsum(np.bincount(rows["word"].to_numpy(), minlength=len(words)))
        return [ids[start:end] for start, end in zip(chain([0], ends.tolist()), ends.tolist())]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        memory = self.memory
        split = [self.split(text or "") for text in texts]
        new = set(chain.from_iterable(split)).difference(memory)
        long = [word for word in new if len(word) > LONG_WORD]
        short = list(new.difference(long))
        memory.update(zip(short, self.merge(short, MERGE_SQL)))
        memory.update(zip(long, self.merge(long, LONG_MERGE_SQL)))
        ids = [b"".join(map(memory.__getitem__, words)) for words in split]
        for word in long:
            del memory[word]
        if len(memory) > MEMORY_WORDS:
            memory.clear()
        offsets = np.fromiter(accumulate((len(part) // 4 for part in ids), initial=0), np.int32, len(ids) + 1)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; an empty or null list has none."""
        flat = ids.flatten()
        rows = self.query(DECODE_SQL, "tokens", pa.table({
            "row": pc.list_parent_indices(ids), "position": np.arange(len(flat), dtype=np.int64), "token": flat}))
        decoded = [b""] * len(ids)
        for row, text in zip(rows["row"].to_pylist(), rows["decoded"].to_pylist()):
            decoded[row] = text
        return pa.array(decoded, pa.binary())


@lru_cache(maxsize=2)
def byte_codec(path: str, pattern: str) -> ByteCodec:
    """The codec of a file, kept by each worker between tasks."""
    return ByteCodec(path, pattern)


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the text's token ids and the bytes decoded from those ids.

    ``ranks`` is a file that every executor can open at the same path.  A null
    text is encoded like an empty one, to no ids; repeated rows each give a
    row, and an empty table an empty result.  Special tokens are ordinary text.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(ranks, pattern)
        for batch in batches:
            for part in slices(batch):
                ids = codec.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, codec.decode(ids)], ["id", "ids", "decoded"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, ids array<int>, decoded binary") \
        .withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: token count and SHA-256 digests of its ids and of the bytes decoded from them."""
    return encode_documents(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Hashes of all words in a block of text at once, with array arithmetic.

A word's hash is the sum of its bytes' codes times powers of an odd number,
modulo 2**64.  One running sum over the block gives it for every word, and
for every beginning of a word.  Texts are UTF-8; a block may hold many texts
with a line feed between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)

BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random code per byte; with ``fold_case``, A-Z get those of a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return mix(values * np.uint64(BASE))


def powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Tokens:
    """The tokens of one block: first byte, length, class and the sums that hash them.

    ``offset`` is where the block starts in the data.
    """

    starts: np.ndarray
    lengths: np.ndarray
    kinds: np.ndarray
    sums: np.ndarray
    scale: np.ndarray
    offset: int

    def hashes(self, first: int | None = None) -> np.ndarray:
        """Hash of each token, or of its first ``first`` bytes (all of it if shorter)."""
        ends = self.starts + (self.lengths if first is None else np.minimum(self.lengths, first))
        return mix((self.sums[ends] - self.sums[self.starts]) * self.scale[self.starts])


class Tokenizer:
    """Splits bytes into runs of one class; class 0 separates and must hold all blanks."""

    def __init__(self, classes: np.ndarray, fold_case: bool):
        self.classes, self.codes = classes.astype(np.uint8), byte_codes(fold_case)
        self.up, self.down = powers(BLOCK_BYTES + 1, BASE), powers(BLOCK_BYTES + 1, INVERSE)

    def blocks(self, data: np.ndarray) -> Iterator[Tokens]:
        """Tokens of ``data``, block by block; blocks end at blanks, so a token is never cut."""
        at = 0
        while at < len(data):
            end = min(at + BLOCK_BYTES, len(data))
            if end < len(data) and len(blanks := np.flatnonzero(BLANKS[data[at:end]])):
                end = at + int(blanks[-1]) + 1
            elif end < len(data):  # one word fills the block: take all of it
                rest = np.flatnonzero(BLANKS[data[end:]])
                end += int(rest[0]) + 1 if len(rest) else len(data) - end
            yield self.tokens(data[at:end], at)
            at = end

    def tokens(self, data: np.ndarray, at: int) -> Tokens:
        if len(data) >= len(self.up):
            self.up, self.down = powers(len(data) + 1, BASE), powers(len(data) + 1, INVERSE)
        kinds = self.classes[data]
        edges = np.flatnonzero(np.diff(kinds)) + 1
        starts = np.concatenate(([0], edges))
        lengths = np.diff(np.concatenate((starts, [len(data)])))
        kinds = kinds[starts]
        real = kinds > 0
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=sums[1:])
        return Tokens(starts[real], lengths[real], kinds[real], sums, self.down, at)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with line feeds between, and where each starts; nulls are empty."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    starts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    return np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), starts

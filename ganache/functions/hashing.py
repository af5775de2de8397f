"""Seeded, partitioning-independent randomness.

``DataFrame.sample`` and ``rand`` depend on how rows fall into partitions, so
the same seed on a re-planned job (or after a lost executor) can pick other
rows.  A hash of the row key and the seed gives every row a fixed
pseudo-random number instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = 2 ** 53


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of ``cols`` salted by ``seed``."""
    return F.xxhash64(F.lit(f"seed:{seed}"), *cols)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the values of ``cols``."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def seeded_int(seed: int, bound: Column | int, *cols: Column | str) -> Column:
    """An integer in [0, bound) fixed by ``seed`` and ``cols``."""
    b = F.lit(bound) if isinstance(bound, int) else bound
    return F.pmod(seeded_hash(seed, *cols), b.cast("long")).cast("int")

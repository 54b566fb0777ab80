"""Reproducible pseudo-random numbers drawn from a hash of their key.

`rand()` and `randomSplit` depend on how rows are partitioned; a hash of
(seed, purpose, key) gives every row the same draw on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed, a purpose tag and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(seed), F.lit(purpose), *cols)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of the hash."""
    h = hash_key(seed, purpose, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / float(2 ** 53)

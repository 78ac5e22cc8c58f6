"""Keyed pseudo-random draws.

A draw is a pure function of (seed, stream name, key), so it does not change with the
partitioning, the row order or a rerun, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def uniform(key: Column, seed: int, stream: str) -> Column:
    """Uniform draw in (0, 1): 8 hex digits of md5('<seed>:<stream>:<key>') as (n + 0.5) / 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{stream}:"), key.cast("string")))
    n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (n + F.lit(0.5)) / F.lit(_TWO_32)


def hash_rank_key(key: Column, seed: int, stream: str) -> Column:
    """A 64-bit ordering key from md5, used to rank rows reproducibly."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{stream}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

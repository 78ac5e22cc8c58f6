"""Pick one current row per key from a history of versions.

Uses a grouped ``max`` over a struct whose leading fields encode the preference, so the choice
is made by a hash/sort aggregate with a partial (map-side) step: a key holding a large share of
all rows is reduced inside each map task before the shuffle, and no window ever holds a whole
key's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], preference: list[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``preference`` tuple.

    ``preference`` columns are compared in order, greatest first; the row's own columns break any
    remaining tie, so the pick is deterministic. Rows equal in every column count once.
    """
    keys = [key] if isinstance(key, str) else key
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[p.alias(f"_p{i}") for i, p in enumerate(preference)],
        *[F.col(c) for c in payload],
    )
    picked = df.groupBy(*keys).agg(F.max(ordered).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def desc_nulls_last(col: Column) -> list[Column]:
    """Preference fields that rank larger values first and NULL after every value."""
    return [col.isNotNull(), col]


def asc_nulls_last(col: Column) -> list[Column]:
    """Preference fields that rank smaller values first and NULL after every value."""
    return [col.isNotNull(), -col]

"""A filter of fixed size that tells which values are surely absent from a set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.shingles import mix


def places(values: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each 64-bit value."""
    return (mix(values.view(np.uint64) + np.uint64(1)) >> np.uint64(64 - bits)).astype(np.int64)


def id_filter(df: DataFrame, column: str, bits: int = 23) -> np.ndarray:
    """The filter of a long column's values: 2**bits bits in 64-bit words, a megabyte by default.

    It never misses a value it was made of. A very large set fills it, and then it lets everything
    through, so use it to save work and let a join decide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(places(batch.column(0).to_numpy(), bits))
            yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(np.int64(1) << (place & 63))], ["word", "bit"])

    words = np.zeros(1 << (bits - 6), np.int64)
    marks = df.select(column).mapInArrow(run, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return words


def may_hold(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value is surely not in the set."""
    place = places(values, int(len(words) * 64).bit_length() - 1)
    return (words[place >> 6] >> (place & 63)) & 1 == 1

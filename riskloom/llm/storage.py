"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riskloom.sources.store import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads them.

    Cuts the lineage, so that a lost executor costs no recomputation, and later passes read only
    the columns they need.

    Joins of the table sort and merge unless another hint is given. By the size of its compressed files
    alone, Spark would send it whole through the driver, even where its rows are exploded first.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")

"""Preparation that the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, *more: str) -> DataFrame:
    """``vec_id``, ``vector`` (its components as doubles) and ``more`` of every vector that is neither
    null, empty nor zero and holds no null or non-finite component. Rows that repeat a ``vec_id`` are
    one vector, the first of them in order of their values; rows without ``vec_id`` take no part."""
    columns = [F.col("embedding").cast("array<double>").alias("vector"), *[F.col(c) for c in more]]
    one = table.where("vec_id is not null").select("vec_id", F.struct(*columns).alias("row"))
    one = one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return one.where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of an Arrow list column of equally long vectors."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("vectors differ in length")
    return flat.reshape(len(column), -1)

"""Embeddings as vectors of integers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps for each unit of a component.
STEPS = 256


def integer_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` with ``x``, the components of ``column`` in whole steps, in place of it.

    Rows take no part if the vector is null, empty or has a null or non-finite
    component, or if its length is not the most common one (of equally common
    lengths, the greater).
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.filter(finite & (F.size(column) > 0))
    usual = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.filter(F.size(column) == (usual["n"] if usual else 0))
    return rows.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))).drop(column)


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

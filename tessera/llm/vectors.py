"""Embedding columns: which vectors count, and their entries as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers.  Vectors
    are of the table's most frequent length (the longer one on a tie); rows of
    another length, and empty vectors, are left out."""
    fine = F.forall(column, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    sound = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & fine)
    lengths = sound.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return sound.where(F.size(column) == (lengths.d if lengths else 0))


def matrix(column) -> np.ndarray:
    """A row per vector, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)

"""What the vector operators share: which vectors take part, and their matrix form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, all components present and finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The number of components most vectors have (the larger one on a tie), 0 where there are none."""
    sizes = vectors.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    return found["size"] if found else 0


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of ``size`` components each as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)

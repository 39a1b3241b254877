"""What the operators on vectors share: which vectors count, and how they travel between tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def commonest_length(rows: DataFrame) -> tuple[int, int]:
    """The length that most of the arrays in ``vector`` have, and how many have it; (0, 0) without rows."""
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    found = sizes.orderBy(F.desc("n"), "size").first()
    return (found["size"], found["n"]) if found else (0, 0)


def draw_sample(rows: DataFrame, size: int, count: int, most: int) -> np.ndarray:
    """About ``most`` of the ``count`` vectors, chosen by a hash of their ``id``, as a matrix of ``size`` columns."""
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000))
    chosen = rows.where(draw < int(min(1.0, most / max(count, 1)) * 1_000_000)).select("vector").toPandas()
    return np.array(chosen["vector"].tolist(), dtype=np.float64).reshape(-1, size)


def stacked(column: pd.Series, kind: str, size: int) -> np.ndarray:
    """Vectors that travel as bytes, as a matrix of doubles."""
    return np.frombuffer(b"".join(column), dtype=kind).reshape(-1, size).astype(np.float64)

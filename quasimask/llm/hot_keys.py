"""Values of whole groups for their rows, where one group may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = 256


def run_number(column: str) -> Column:
    """One of ``RUNS`` numbers for a row, from a hash of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(RUNS)).cast("short")


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their group; null keys match nothing.

    ``groups`` has one row for each value of ``keys``.  It reaches the rows
    through one small row for each run (column ``run``) of a group, so no task
    receives a whole group.
    """
    runs = rows.select(*keys, "run").distinct()
    return rows.join(runs.join(groups, list(keys)), [*keys, "run"])

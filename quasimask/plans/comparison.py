"""Local and full-domain releases measured on one footing, to choose which to publish."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.operators.transforms import QUASI_IDENTIFIERS
from quasimask.plans.global_release import cell_classes, level_policy, record_cells
from quasimask.plans.local import LOCAL_PAIRS, local_releases
from quasimask.session import materialize


def _tag(classes: DataFrame, k: int, l: int, method: str) -> DataFrame:
    return classes.select(
        F.lit(k).alias("k"), F.lit(l).alias("l"), F.lit(method).alias("method"),
        F.col("class_size").cast("long"), F.col("distinct_sensitive").cast("long").alias("diversity"),
    )


def compare_releases(records: DataFrame, pairs: Sequence[tuple[int, int]] = LOCAL_PAIRS) -> DataFrame:
    """One row for each (k, l) pair and method, ``local`` or ``global``.

    For both, a class is the released rows that agree in place and birth date.
    ``discernibility`` is the sum of squared class sizes, plus the number of input
    rows for every dropped row: what each row costs in rows that it cannot be
    told from.  A release without rows satisfies both thresholds.
    """
    cells = materialize(record_cells(records))
    released = [_tag(release.classes, release.k, release.l, "local") for release in local_releases(records, pairs)]
    for k, l in pairs:
        kept = cell_classes(cells, *level_policy(k)).where(F.col("class_size") >= k)
        # One row for each category of a class, so counting rows counts categories.
        by_place = kept.groupBy(*QUASI_IDENTIFIERS).agg(F.sum("class_size").alias("class_size"), F.count("*").alias("distinct_sensitive"))
        released.append(_tag(by_place, k, l, "global"))
    size, diversity = F.col("class_size"), F.col("diversity")
    measured = reduce(DataFrame.unionByName, released).groupBy("k", "l", "method").agg(
        F.sum(size).alias("rows_released"), F.count("*").alias("classes"), F.min(size).alias("smallest_class"),
        F.min(diversity).alias("least_diversity"),
        F.sum(F.when(diversity < F.col("l"), size).otherwise(0)).alias("rows_below_l"), F.sum(size * size).alias("squares"),
    )
    asked = records.sparkSession.createDataFrame([(k, l, m) for k, l in pairs for m in ("local", "global")], "k int, l int, method string")
    total = cells.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    full = asked.join(measured, ["k", "l", "method"], "left").fillna(0, ["rows_released", "classes", "rows_below_l", "squares"])
    dropped = F.lit(total) - F.col("rows_released")
    return full.select(
        "k", "l", "method", "rows_released", dropped.alias("rows_dropped"), "classes", "smallest_class", "least_diversity", "rows_below_l",
        F.coalesce(F.col("smallest_class") >= F.col("k"), F.lit(True)).alias("satisfies_k"),
        F.coalesce(F.col("least_diversity") >= F.col("l"), F.lit(True)).alias("satisfies_l"),
        (F.col("squares") + dropped * total).alias("discernibility"),
    )

"""Audits and information-loss measures of a release.

Most measures need only the class table (one row per class with its size
and diversity) or the class-state table of local recoding (one row per
distinct cell with a row count ``_n``), never the records: a level or a
flag that is a function of the class values is weighted by the class's row
count.  Sums are taken over integers and divided once at the end, so the
result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H


def privacy_audit(classes: DataFrame, k: int, l: int | None) -> DataFrame:
    """One row: whether every class has ``k`` rows and ``l`` distinct sensitive values.

    Columns ``satisfies_k``, ``satisfies_l``, ``rows``, ``classes`` and
    ``violating_rows`` (rows in classes failing either test).  Both flags
    hold for an empty table.
    """
    ok_k = F.col("class_size") >= F.lit(k)
    ok_l = F.col("distinct_sensitive") >= F.lit(l) if l is not None else F.lit(True)
    return classes.agg(
        F.coalesce(F.bool_and(ok_k), F.lit(True)).alias("satisfies_k"),
        F.coalesce(F.bool_and(ok_l), F.lit(True)).alias("satisfies_l"),
        F.coalesce(F.sum("class_size"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("classes"),
        F.coalesce(F.sum(F.when(~(ok_k & ok_l), F.col("class_size"))), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def shape_precision_column(level_sum: Column, rows: Column, n_qis: int = 2, depth: int = 3) -> Column:
    """``100 * (1 - S / (N * n_qis * depth))``, 0.0 when there are no rows."""
    loss = F.try_divide(level_sum.cast("double"), (rows * F.lit(n_qis * depth)).cast("double"))
    return F.coalesce(F.lit(100.0) * (F.lit(1.0) - loss), F.lit(0.0)).cast("double")


def shape_precision(cells: DataFrame, qis: Sequence[str], weight: str | None = None) -> DataFrame:
    """Shape-based precision of locally recoded cells as a one-row DataFrame.

    Each cell's level comes from :func:`hierarchies.shape_level`; ``weight``
    names a row-count column when ``cells`` is aggregated.
    """
    w = F.col(weight) if weight else F.lit(1)
    total = None
    for q in qis:
        lvl = H.shape_level(F.coalesce(F.col(q), F.lit("")))
        total = lvl if total is None else total + lvl
    agg = cells.agg(
        F.coalesce(F.sum(total.cast("bigint") * w), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(w), F.lit(0)).alias("_n"),
    )
    return agg.select(shape_precision_column(F.col("_s"), F.col("_n"), len(qis)).alias("precision"))


def weighted_precision(
    cells: DataFrame,
    location: str = "location",
    birth_date: str = "birth_date",
    category: str = "race_color",
    weight: str | None = None,
    root: str = H.DEFAULT_ROOT,
) -> DataFrame:
    """Depth-weighted precision of a full-domain release, over its rows.

    ``1 - sum(a/3 + b/3 + c/2) / (N * 3)`` with the levels ``a``, ``b`` and
    ``c`` of :func:`hierarchies.rooted_path_level`,
    :func:`hierarchies.lenient_date_level` and :func:`hierarchies.category_level`;
    null when there are no rows.  Columns ``precision`` and ``kept_rows``.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    a = H.rooted_path_level(F.col(location), root).cast("bigint")
    b = H.lenient_date_level(F.col(birth_date)).cast("bigint")
    c = H.category_level(F.col(category)).cast("bigint")
    agg = cells.agg(
        F.sum((F.lit(2) * a + F.lit(2) * b + F.lit(3) * c) * w).alias("_loss6"),
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("kept_rows"),
    )
    precision = F.lit(1.0) - F.try_divide(F.col("_loss6").cast("double"), (F.col("kept_rows") * F.lit(18)).cast("double"))
    return agg.select(precision.cast("double").alias("precision"), "kept_rows")


def average_class_size(classes: DataFrame) -> DataFrame:
    """One row: ``rows``, ``classes`` and ``mean_class_size`` (0.0 without classes)."""
    agg = classes.agg(
        F.coalesce(F.sum("class_size"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("classes"),
    )
    mean = F.coalesce(F.try_divide(F.col("rows").cast("double"), F.col("classes").cast("double")), F.lit(0.0))
    return agg.withColumn("mean_class_size", mean.cast("double"))


def diversity_distribution(classes: DataFrame) -> DataFrame:
    """Number of classes per observed distinct sensitive count."""
    return classes.groupBy("distinct_sensitive").agg(F.count(F.lit(1)).cast("bigint").alias("classes"))


def diversity_histogram(classes: DataFrame, l: int) -> DataFrame:
    """Classes per distinct sensitive count over every bin from 1 to the maximum, zeros included.

    With no classes there is one bin, 1, holding 0.  Adds the threshold ``l``.
    """
    dist = diversity_distribution(classes)
    top = classes.agg(F.max("distinct_sensitive").alias("_top"))
    bins = top.select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest(F.coalesce("_top", F.lit(1)), F.lit(1)).cast("bigint"))).alias("bin")
    )
    return (
        bins.join(dist, bins["bin"] == dist["distinct_sensitive"], "left")
        .select(
            F.col("bin").cast("bigint").alias("bin"),
            F.coalesce(F.col("classes"), F.lit(0)).cast("bigint").alias("classes"),
            F.lit(l).cast("int").alias("l"),
        )
    )


def level_distribution(cells: DataFrame, qis: Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows per attribute and shape-inferred level, with each level's share of the rows."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    pairs = F.array(
        *[
            F.struct(F.lit(q).alias("attribute"), H.shape_level(F.coalesce(F.col(q), F.lit(""))).alias("level"))
            for q in qis
        ]
    )
    exploded = cells.select(F.explode(pairs).alias("_p"), w.alias("_w")).select("_p.attribute", "_p.level", "_w")
    counts = exploded.groupBy("attribute", "level").agg(F.sum("_w").cast("bigint").alias("rows"))
    # Every row has one level per attribute, so an attribute's counts add up to the row total.
    total = F.sum("rows").over(Window.partitionBy("attribute"))
    return counts.select(
        "attribute",
        F.col("level").cast("int"),
        "rows",
        (F.col("rows").cast("double") / total.cast("double")).alias("share"),
    )

"""Equivalence classes: sizes, diversity, violations and suppression.

A class is the set of rows sharing one tuple of quasi-identifier values,
compared exactly.  Sizes and diversity are ``groupBy`` aggregates, which
Spark pre-aggregates on each partition before shuffling, so a class holding
a large share of the rows never lands whole in one task.  Per-row results
join the aggregate back on the class key; adaptive execution broadcasts the
aggregate when it is measured to be small and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H
from quasimask.operators.transforms import QUASI_IDENTIFIERS, SENSITIVE, fill_missing


def _not_null(qis: Sequence[str]):
    cond = F.lit(True)
    for q in qis:
        cond = cond & F.col(q).isNotNull()
    return cond


def class_sizes(df: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS) -> DataFrame:
    """One row per class with ``class_size``; rows with a null quasi-identifier form no class."""
    return (
        df.select(*qis)
        .where(_not_null(qis))
        .groupBy(*qis)
        .agg(F.count(F.lit(1)).alias("class_size"))
    )


def class_stats(df: DataFrame, qis: Sequence[str], sensitive: str | None) -> DataFrame:
    """Per class: ``class_size`` and, with a sensitive column, the exact ``distinct_sensitive``."""
    aggs = [F.count(F.lit(1)).alias("class_size")]
    cols = list(qis)
    if sensitive is not None:
        aggs.append(F.count_distinct(sensitive).alias("distinct_sensitive"))
        cols.append(sensitive)
    return df.select(*cols).where(_not_null(qis)).groupBy(*qis).agg(*aggs)


def _attach(df: DataFrame, stats: DataFrame, qis: Sequence[str], extra: Sequence[str]) -> DataFrame:
    return df.join(stats, on=list(qis), how="left").select(*df.columns, *extra)


def with_class_size(df: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS) -> DataFrame:
    """Every row with the size of its class; null when a quasi-identifier is null."""
    return _attach(df, class_sizes(df, qis), qis, ["class_size"])


def with_class_diversity(
    df: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS, sensitive: str = SENSITIVE
) -> DataFrame:
    """Every row, filled, with its class size and exact number of distinct sensitive values."""
    filled = fill_missing(df, qis, sensitive)
    stats = class_stats(filled, qis, sensitive)
    return _attach(filled, stats, qis, ["class_size", "distinct_sensitive"])


def flag_violations(
    df: DataFrame,
    k: int,
    l: int,
    qis: Sequence[str] = QUASI_IDENTIFIERS,
    sensitive: str = SENSITIVE,
) -> DataFrame:
    """Every row, filled, with ``below_k``, ``below_l`` and ``violates`` for its class."""
    flagged = with_class_diversity(df, qis, sensitive)
    below_k = F.col("class_size") < F.lit(k)
    below_l = F.col("distinct_sensitive") < F.lit(l)
    return flagged.withColumns({"below_k": below_k, "below_l": below_l, "violates": below_k | below_l})


def recode_violations(
    df: DataFrame,
    k: int,
    level: int,
    location: str = "location",
    birth_date: str = "birth_date",
) -> DataFrame:
    """One round of local recoding on the rows themselves.

    Null quasi-identifiers are read as ``''``; rows of classes smaller than
    ``k`` move both quasi-identifiers to ``level``, all other rows stay.
    """
    qis = [location, birth_date]
    filled = fill_missing(df, qis, None)
    sizes = class_sizes(filled, qis).where(F.col("class_size") < F.lit(k)).select(*qis, F.lit(True).alias("_small"))
    small = F.coalesce(F.col("_small"), F.lit(False))
    joined = filled.join(sizes, on=qis, how="left")
    return joined.select(
        *[
            F.when(small, H.path_at(F.col(c), level)).otherwise(F.col(c)).alias(c)
            if c == location
            else F.when(small, H.date_at(F.col(c), level)).otherwise(F.col(c)).alias(c)
            if c == birth_date
            else F.col(c)
            for c in filled.columns
        ]
    )


def suppress_small_classes(df: DataFrame, k: int, qis: Sequence[str]) -> DataFrame:
    """Keep the rows whose class has at least ``k`` rows; rows with a null quasi-identifier go.

    No column is added, and applying it twice gives the same rows.
    """
    passing = class_sizes(df, qis).where(F.col("class_size") >= F.lit(k)).select(*qis)
    return df.join(passing, on=list(qis), how="left_semi").select(*df.columns)


def class_report(classes: DataFrame, l: int) -> DataFrame:
    """Per class: quasi-identifiers, size, distinct sensitive count and whether it reaches ``l``."""
    return classes.withColumn("satisfies_l", F.col("distinct_sensitive") >= F.lit(l))


def largest_classes(
    classes: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS, n: int = 15
) -> DataFrame:
    """The ``n`` largest classes, ties broken by the quasi-identifiers in binary order.

    Adds ``rank`` (1..n) and ``label``, the quasi-identifiers joined by a
    newline, for a bar chart.  The sort is a top-n over the class table.
    """
    order = [F.col("class_size").desc(), *[F.col(q).asc() for q in qis]]
    top = classes.select(*qis, "class_size").orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *qis, "class_size", F.concat_ws("\n", *qis).alias("label"))

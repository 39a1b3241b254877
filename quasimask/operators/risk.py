"""Re-identification risk of raw records and estimates for sizing a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.operators.classes import class_sizes
from quasimask.operators.transforms import QUASI_IDENTIFIERS, fill_missing

RISK_KS = (2, 4, 8)


def raw_class_sizes(records: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS) -> DataFrame:
    """Class sizes with missing quasi-identifiers read as ``''``."""
    return class_sizes(fill_missing(records.select(*qis), qis, None), qis)


def class_size_histogram(records: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS) -> DataFrame:
    """Classes and rows per class size."""
    return (
        raw_class_sizes(records, qis)
        .groupBy("class_size")
        .agg(F.count(F.lit(1)).cast("bigint").alias("classes"))
        .select(
            F.col("class_size").cast("bigint"),
            "classes",
            (F.col("class_size") * F.col("classes")).cast("bigint").alias("rows"),
        )
    )


def risk_below_k(sizes: DataFrame, ks: Sequence[int] = RISK_KS) -> DataFrame:
    """Per k: classes and rows below k, all rows, and the share of rows below k."""
    aggs = [F.coalesce(F.sum("class_size"), F.lit(0)).cast("bigint").alias("rows_total")]
    for k in ks:
        small = F.col("class_size") < F.lit(k)
        aggs.append(F.sum(F.when(small, 1).otherwise(0)).cast("bigint").alias(f"c{k}"))
        aggs.append(F.sum(F.when(small, F.col("class_size")).otherwise(0)).cast("bigint").alias(f"r{k}"))
    wide = sizes.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).cast("int").alias("k"),
                    F.coalesce(F.col(f"c{k}"), F.lit(0)).cast("bigint").alias("classes_below"),
                    F.coalesce(F.col(f"r{k}"), F.lit(0)).cast("bigint").alias("rows_below"),
                )
                for k in ks
            ]
        )
    )
    long = wide.select(rows.alias("_r"), "rows_total").select("_r.*", "rows_total")
    share = F.coalesce(F.try_divide(F.col("rows_below").cast("double"), F.col("rows_total").cast("double")), F.lit(0.0))
    return long.withColumn("share_below", share)


def reidentification_risk(records: DataFrame, ks: Sequence[int] = RISK_KS) -> DataFrame:
    return risk_below_k(raw_class_sizes(records), ks)


def approx_class_count(records: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the class count (relative standard deviation ``rsd``) and exact rows."""
    filled = fill_missing(records.select(*qis), qis, None)
    return filled.agg(
        F.approx_count_distinct(F.struct(*qis), rsd).cast("bigint").alias("classes_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_class_size_quantiles(
    records: DataFrame, qis: Sequence[str] = QUASI_IDENTIFIERS, accuracy: int = 10000
) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of class sizes (rank error 1/accuracy) and the exact class count."""
    sizes = raw_class_sizes(records, qis)
    q = F.percentile_approx("class_size", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = sizes.agg(q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("classes"))
    return agg.select(
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
        "classes",
    )

"""Attacks on a release: linking several releases, and inferring the sensitive value.

Both run on the same tables a release is built from and are meant for a
pre-publication review: if linking the releases of one sweep narrows
records below k, or the released classes predict the sensitive value much
better than chance, the releases leak more than their thresholds suggest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.operators.disclosure import linked_classes


def linkage_risk(mappings: Sequence[tuple[int, int, DataFrame]]) -> DataFrame:
    """How far joining several local releases narrows each record's class.

    ``mappings`` holds ``(k, l, mapping)`` per release, where ``mapping`` has
    one row per original tuple (``o0``, ``o1``) with its released tuple
    (``q0``, ``q1``) and row count ``_rows``.  Pass-through columns such as
    the case key are released unchanged, so an attacker holding all releases
    can line up each record across them; the record is then hidden only
    among the records that share its released tuple in *every* release.
    That linked class depends only on the original tuple, so it is computed
    on the mapping tables, never on the records.

    One row per release: its ``rows`` and ``classes``, the ``linked_classes``
    across all releases, the records whose linked class is smaller than that
    release's k (``rows_below_k_linked``), their share, and the smallest
    linked class.
    """
    return named_linkage(linked_classes(mappings))


def named_linkage(linkage: DataFrame) -> DataFrame:
    """The columns of :func:`linkage_risk` from those of :func:`quasimask.operators.disclosure.linkage`."""
    return linkage.select(
        "k",
        "l",
        "rows",
        F.col("release_classes").alias("classes"),
        "linked_classes",
        F.col("rows_below_k").alias("rows_below_k_linked"),
        F.col("share_below_k").alias("share_below_k_linked"),
        F.col("smallest_linked_class").alias("min_linked_class_size"),
    )


def inference_risk(
    release: DataFrame,
    features: Sequence[str] = ("location", "birth_date"),
    target: str = "race_color",
    key: str = "case_id",
    test_share_percent: int = 20,
) -> DataFrame:
    """Held-out accuracy of predicting ``target`` from released ``features``.

    The model is the table of the most frequent target value per released
    feature tuple on the training rows (ties to the smallest value), with the
    overall most frequent value for tuples unseen in training.  Chance is
    that overall value alone.  Rows are split by a hash of ``key`` so all
    versions of one case fall on the same side.  One row: train and test
    rows, target values, model accuracy, chance accuracy and their ratio.

    The rows are read once and reduced to one row per (feature tuple,
    target value) with its train and test counts; the model, the scoring
    and the chance value are aggregates over that table and over one row
    per target value, so the whole measure is a single job with no
    intermediate results on the driver.
    """
    features = list(features)
    is_test = F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(test_share_percent)
    cells = release.groupBy(*features, target).agg(
        F.sum(F.when(is_test, 0).otherwise(1)).cast("bigint").alias("_train"),
        F.sum(F.when(is_test, 1).otherwise(0)).cast("bigint").alias("_test"),
    )
    # Most frequent value first, then the smallest value: the smallest (-count, value).
    rank = F.struct(-F.col("_train"), F.col(target))
    model = cells.where(F.col("_train") > 0).groupBy(*features).agg(F.min_by(F.col(target), rank).alias("_pred"))
    scored = cells.join(model, on=features, how="left")
    per_value = scored.groupBy(target).agg(
        F.sum("_train").alias("_train"),
        F.sum("_test").alias("_test"),
        F.sum(F.when(F.col("_pred").isNull(), F.col("_test")).otherwise(0)).alias("_unseen"),
        F.sum(F.when(F.col("_pred") == F.col(target), F.col("_test")).otherwise(0)).alias("_hits"),
    )
    # Only values seen in training can be the chance value.
    chance_rank = F.when(F.col("_train") > 0, F.struct(-F.col("_train"), F.col(target)))
    totals = per_value.agg(
        F.coalesce(F.sum("_train"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum("_test"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.count(F.when(F.col("_train") > 0, 1)).cast("bigint").alias("target_values"),
        F.coalesce(F.sum("_hits"), F.lit(0)).alias("_seen_hits"),
        F.coalesce(F.min_by("_unseen", chance_rank), F.lit(0)).alias("_unseen_hits"),
        F.coalesce(F.min_by("_test", chance_rank), F.lit(0)).alias("_chance_hits"),
    )
    tests = F.col("test_rows").cast("double")
    acc = F.try_divide((F.col("_seen_hits") + F.col("_unseen_hits")).cast("double"), tests)
    base = F.try_divide(F.col("_chance_hits").cast("double"), tests)
    return totals.select(
        "train_rows",
        "test_rows",
        "target_values",
        acc.alias("accuracy"),
        base.alias("chance_accuracy"),
        F.try_divide(acc, base).alias("lift"),
    )

"""Full-domain releases whose columns or levels are chosen: by the caller, or by what keeps most detail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H
from quasimask.functions.column_rules import ColumnRule
from quasimask.operators.classes import class_sizes
from quasimask.operators.transforms import BIRTH_DATE, IDENTIFIERS, LOCATION, SENSITIVE, generalize_table, mask_identifiers
from quasimask.plans.global_release import QIS3, record_cells
from quasimask.session import materialize

LEVELS = range(3)


def release_columns(records: DataFrame, k: int, rules: Mapping[str, ColumnRule], identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Mask ``identifiers``, generalise every column that has a rule, and keep classes of at least ``k`` rows.

    A class is the rows that agree in all columns with a rule, in whatever order
    these are given; a null that a rule leaves null is in no class.  Every other
    column stays as it is.
    """
    masked = mask_identifiers(records, identifiers)
    generalized = masked.withColumns({name: rule.apply(F.col(name)) for name, rule in rules.items()})
    names = sorted(rules)
    # Stored, so that its real size decides how the records are joined with it.
    large = materialize(class_sizes(generalized, names).where(F.col("class_size") >= k).select(*names))
    return generalized.join(large, names, "left_semi").select(*generalized.columns)


def score_levels(records: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Scores of all nine level pairs, and the classes that each keeps.

    A kept row scores ``18 - 2 * location_level - 2 * date_level``, less 3 if its
    category is unknown; a dropped row scores nothing.  The records are reduced
    to distinct cells first, and one aggregation over those serves all pairs.
    """
    cells = materialize(record_cells(records))
    pairs = [(a, b) for a in LEVELS for b in LEVELS]
    levels = F.array(*[
        F.struct(
            F.lit(a).alias("location_level"), F.lit(b).alias("date_level"),
            H.path_rooted_at(F.col(LOCATION), a).alias(LOCATION), H.date_lenient_at(F.col(BIRTH_DATE), b).alias(BIRTH_DATE),
        )
        for a, b in pairs
    ])
    spread = cells.select(F.explode(levels).alias("at"), H.recode_category(F.col(SENSITIVE)).alias(SENSITIVE), "_n").select("at.*", SENSITIVE, "_n")
    kept = spread.groupBy("location_level", "date_level", *QIS3).agg(F.sum("_n").alias("class_size")).where(F.col("class_size") >= k)
    kept = materialize(kept)
    value = 18 - 2 * F.col("location_level") - 2 * F.col("date_level") - 3 * H.category_level(F.col(SENSITIVE))
    found = kept.groupBy("location_level", "date_level").agg(
        F.sum(value * F.col("class_size")).alias("score"), F.sum("class_size").alias("rows_kept"), F.count("*").alias("classes")
    )
    all_pairs = records.sparkSession.createDataFrame(pairs, "location_level int, date_level int")
    scores = all_pairs.join(found, ["location_level", "date_level"], "left").fillna(0)
    return scores, kept


def best_levels_release(records: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The full-domain release that keeps most detail for ``k``, and the scores of all nine level pairs.

    Ties go to the lower location level, then to the lower date level.  The
    release has all columns of the records and both levels.
    """
    scores, kept = score_levels(records, k)
    scores = materialize(scores)
    best = scores.orderBy(F.desc("score"), "location_level", "date_level").first()
    a, b = best["location_level"], best["date_level"]
    classes = kept.where((F.col("location_level") == a) & (F.col("date_level") == b)).select(*QIS3)
    generalized = generalize_table(mask_identifiers(records), a, b)
    rows = generalized.join(classes, list(QIS3), "left_semi").select(*generalized.columns)
    return rows.withColumns({"location_level": F.lit(a), "date_level": F.lit(b)}), scores

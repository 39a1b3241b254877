"""Full-domain generalisation releases with suppression of small classes.

Every row goes to the same fixed levels (rooted location, lenient date,
recoded category); classes on (location, birth date, category) smaller than
k are dropped.  The level pair follows a policy of k unless given.

Sweeps and the level grid read the records once: they are reduced to a
cell table of distinct (location, birth date, category) with row counts,
and every level pair and k is evaluated on that table.  Only writing the
kept rows touches the records again, in one join for all releases.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H
from quasimask.operators.transforms import (
    BIRTH_DATE,
    IDENTIFIERS,
    LOCATION,
    SENSITIVE,
    generalize_table,
    mask_identifiers,
)
from quasimask.session import materialize, merge_join
from quasimask.sources.release_writer import withdraw_release, write_row_releases

# The (k, l) pairs of the standard full-domain sweep; l is only a label here.
GLOBAL_PAIRS = ((2, 2), (4, 2), (4, 3), (4, 4), (8, 2), (8, 3), (8, 4))
GRID_KS = (2, 4, 8)
QIS3 = (LOCATION, BIRTH_DATE, SENSITIVE)


def level_policy(k: int) -> tuple[int, int]:
    """(location level, date level) for ``k``: (1, 2) below 4, (1, 1) below 8, else (2, 2)."""
    if k < 4:
        return 1, 2
    if k < 8:
        return 1, 1
    return 2, 2


@dataclass
class GlobalRelease:
    k: int
    location_level: int
    date_level: int
    generalized: DataFrame
    classes: DataFrame

    @property
    def kept_classes(self) -> DataFrame:
        return self.classes.where(F.col("class_size") >= F.lit(self.k))

    @property
    def rows(self) -> DataFrame:
        """Kept rows with every input column."""
        keys = self.kept_classes.select(*QIS3)
        return self.generalized.join(keys, on=list(QIS3), how="left_semi").select(*self.generalized.columns)

    def suppressed(self) -> DataFrame:
        """Dropped rows with their generalised class and its size."""
        small = self.classes.where(F.col("class_size") < F.lit(self.k))
        return self.generalized.join(small, on=list(QIS3), how="inner").select(
            "case_id",
            LOCATION,
            BIRTH_DATE,
            F.col(SENSITIVE).alias("category"),
            F.col("class_size").cast("bigint"),
        )

    def summary(self) -> DataFrame:
        """rows_kept, classes, weighted_precision and mean_class_size of the kept rows."""
        return summarize_classes(self.kept_classes)


def generalized_classes(generalized: DataFrame) -> DataFrame:
    return generalized.groupBy(*QIS3).agg(F.count(F.lit(1)).cast("bigint").alias("class_size"))


def global_release(
    records: DataFrame,
    k: int,
    levels: tuple[int, int] | None = None,
    identifiers: Sequence[str] = IDENTIFIERS,
) -> GlobalRelease:
    """Mask, generalise every row to fixed levels and recode the category."""
    a, b = levels if levels is not None else level_policy(k)
    generalized = generalize_table(mask_identifiers(records, identifiers), a, b)
    # Stored, so that its real size decides how the records are joined with it.
    return GlobalRelease(k, a, b, generalized, materialize(generalized_classes(generalized)))


def summarize_classes(kept: DataFrame) -> DataFrame:
    """Summary of kept classes; precision and mean are null when nothing is kept."""
    agg = kept.agg(
        F.coalesce(F.sum("class_size"), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.count(F.lit(1)).cast("bigint").alias("classes"),
        F.sum(
            (
                F.lit(2) * H.rooted_path_level(F.col(LOCATION))
                + F.lit(2) * H.lenient_date_level(F.col(BIRTH_DATE))
                + F.lit(3) * H.category_level(F.col(SENSITIVE))
            ).cast("bigint")
            * F.col("class_size")
        ).alias("_loss6"),
    )
    precision = F.lit(1.0) - F.try_divide(F.col("_loss6").cast("double"), (F.col("rows_kept") * F.lit(18)).cast("double"))
    mean = F.try_divide(F.col("rows_kept").cast("double"), F.col("classes").cast("double"))
    return agg.select("rows_kept", "classes", precision.alias("weighted_precision"), mean.alias("mean_class_size"))


def record_cells(records: DataFrame) -> DataFrame:
    """Distinct raw (location, birth date, sensitive value) with row counts ``_n``."""
    return records.groupBy(LOCATION, BIRTH_DATE, SENSITIVE).agg(F.count(F.lit(1)).cast("bigint").alias("_n"))


def cell_classes(cells: DataFrame, location_level: int, date_level: int) -> DataFrame:
    """Generalised classes with sizes, computed from the cell table."""
    g = generalize_table(cells, location_level, date_level)
    return g.groupBy(*QIS3).agg(F.sum("_n").cast("bigint").alias("class_size"))


def global_sweep(
    records: DataFrame, pairs: Sequence[tuple[int, int]] = GLOBAL_PAIRS, cells: DataFrame | None = None
) -> DataFrame:
    """One summary row per (k, l) pair; l is a label and does not change the release.

    ``cells`` are the :func:`record_cells` of ``records``, if they are already there.
    """
    cells = record_cells(records) if cells is None else cells
    out = None
    for k, l in pairs:
        a, b = level_policy(k)
        kept = cell_classes(cells, a, b).where(F.col("class_size") >= F.lit(k))
        part = summarize_classes(kept).select(
            F.lit(k).cast("int").alias("k"),
            F.lit(l).cast("int").alias("l"),
            F.lit(a).cast("int").alias("location_level"),
            F.lit(b).cast("int").alias("date_level"),
            "rows_kept",
            "classes",
            "weighted_precision",
            "mean_class_size",
        )
        out = part if out is None else out.unionByName(part)
    return out


def global_level_grid(records: DataFrame, ks: Sequence[int] = GRID_KS) -> DataFrame:
    """Rows kept, classes and weighted precision for every k and level pair 0..2 x 0..2."""
    cells = record_cells(records)
    out = None
    for a in range(3):
        for b in range(3):
            classes = cell_classes(cells, a, b)
            for k in ks:
                kept = classes.where(F.col("class_size") >= F.lit(k))
                part = summarize_classes(kept).select(
                    F.lit(k).cast("int").alias("k"),
                    F.lit(a).cast("int").alias("location_level"),
                    F.lit(b).cast("int").alias("date_level"),
                    "rows_kept",
                    "classes",
                    "weighted_precision",
                )
                out = part if out is None else out.unionByName(part)
    return out


def released_together(
    records: DataFrame,
    pairs: Sequence[tuple[int, int]],
    identifiers: Sequence[str] = IDENTIFIERS,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Kept rows of several full-domain releases, tagged with ``k`` and ``l``.

    Every record carries its values at all levels that the pairs ask for.  The
    cell table, reduced to these values, gets the class size at each level
    pair, and one join brings the sizes to the records.  That is stored, and each
    pair picks its columns and its rows from it.
    The result equals the union of each pair's ``global_release(...).rows``
    with its ``k`` and ``l`` appended.
    """
    cells = record_cells(records) if cells is None else cells
    levels = list(dict.fromkeys(level_policy(k) for k, _ in pairs))
    places = {f"_location{a}": H.path_rooted_at(F.col(LOCATION), a) for a in sorted({a for a, _ in levels})}
    dates = {f"_date{b}": H.date_lenient_at(F.col(BIRTH_DATE), b) for b in sorted({b for _, b in levels})}
    values = {**places, **dates, SENSITIVE: H.recode_category(F.col(SENSITIVE))}
    sizes = materialize(cells.withColumns(values).groupBy(*values).agg(F.sum("_n").alias("_n")))
    for a, b in levels:
        of_class = Window.partitionBy(f"_location{a}", f"_date{b}", SENSITIVE)
        sizes = sizes.withColumn(f"_size{a}{b}", F.sum("_n").over(of_class))
    least = {(a, b): min(k for k, _ in pairs if level_policy(k) == (a, b)) for a, b in levels}
    kept = F.lit(False)
    for (a, b), k in least.items():
        kept = kept | (F.col(f"_size{a}{b}") >= k)
    generalized = mask_identifiers(records, identifiers).withColumns(values).drop(LOCATION, BIRTH_DATE)
    rows = materialize(merge_join(generalized, sizes.where(kept).drop("_n"), list(values)))
    out = None
    for k, l in pairs:
        a, b = level_policy(k)
        own = {LOCATION: F.col(f"_location{a}").alias(LOCATION), BIRTH_DATE: F.col(f"_date{b}").alias(BIRTH_DATE)}
        part = rows.where(F.col(f"_size{a}{b}") >= k).select(
            *[own.get(c, F.col(c)) for c in records.columns], F.lit(k).cast("int").alias("k"), F.lit(l).cast("int").alias("l")
        )
        out = part if out is None else out.unionByName(part)
    return out


def run_global_sweep(records: DataFrame, root: str | None, pairs: Sequence[tuple[int, int]] = GLOBAL_PAIRS) -> DataFrame:
    """The sweep job: summaries, and with ``root`` every non-empty release written.

    Non-empty releases go to ``root/release/k=K/l=L`` as compressed text;
    earlier releases of pairs that keep no row now are emptied.
    """
    if root is None:
        return global_sweep(records, pairs)
    cells = materialize(record_cells(records))
    summary = global_sweep(records, pairs, cells).cache()
    kept = {(r["k"], r["l"]) for r in summary.where(F.col("rows_kept") > 0).select("k", "l").collect()}
    chosen = [(k, l) for k, l in pairs if (k, l) in kept]
    if chosen:
        write_row_releases(released_together(records, chosen, cells=cells), f"{root}/release", chosen)
    for k, l in pairs:
        if (k, l) not in kept:
            withdraw_release(records, f"{root}/release", k, l)
    return summary

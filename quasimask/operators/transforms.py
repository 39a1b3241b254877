"""Row-level transforms: projections with no shuffle.

Each keeps every row and column order; only the named columns change.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H

IDENTIFIERS = ("name", "national_id")
LOCATION = "location"
BIRTH_DATE = "birth_date"
SENSITIVE = "race_color"
QUASI_IDENTIFIERS = (LOCATION, BIRTH_DATE)


def mask_identifiers(df: DataFrame, identifiers: Iterable[str] = IDENTIFIERS, mask: str = H.SUPPRESSED) -> DataFrame:
    """Overwrite direct identifiers with ``mask`` on every row, nulls included.

    The columns stay in place so the released schema matches the input's.
    """
    return df.withColumns({c: F.lit(mask) for c in identifiers})


def fill_missing(
    df: DataFrame,
    quasi_identifiers: Iterable[str] = QUASI_IDENTIFIERS,
    sensitive: str | None = SENSITIVE,
    missing_label: str = H.MISSING_SENSITIVE,
) -> DataFrame:
    """Read null quasi-identifiers as ``''`` and a null sensitive value as ``missing_label``.

    Non-null values are kept exactly, including ``''`` and text tokens such
    as ``NA``.  Missing therefore counts as one more sensitive value.
    """
    fills = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in quasi_identifiers}
    if sensitive is not None:
        fills[sensitive] = F.coalesce(F.col(sensitive).cast("string"), F.lit(missing_label))
    return df.withColumns(fills)


def with_category(df: DataFrame, column: str = SENSITIVE, out: str = "category") -> DataFrame:
    """Add ``out``: the value if it is an official category, else the unknown label."""
    return df.withColumn(out, H.recode_category(F.col(column)))


def generalize_table(
    df: DataFrame,
    location_level: int,
    date_level: int,
    location: str = LOCATION,
    birth_date: str = BIRTH_DATE,
    category: str | None = SENSITIVE,
    root: str = H.DEFAULT_ROOT,
) -> DataFrame:
    """Full-domain generalisation: every row goes to the same fixed levels.

    Location follows the rooted path hierarchy, the date the lenient date
    hierarchy, and the category column is recoded to the official list.
    Levels outside 0..2 raise ``ValueError``.
    """
    changes = {
        location: H.path_rooted_at(F.col(location), location_level, root),
        birth_date: H.date_lenient_at(F.col(birth_date), date_level),
    }
    if category is not None:
        changes[category] = H.recode_category(F.col(category))
    return df.withColumns(changes)

"""Generalisation hierarchies as Spark column expressions.

Every function here takes a ``Column`` and returns a ``Column`` built only
from built-in functions, so whole-stage code generation covers it and no
Python runs per row.  Levels are plain Python integers chosen while the
plan is built; Catalyst then only sees the branch for that level.

Two families of hierarchy exist:

* *path* hierarchies for ``district/city/state`` text.  ``path_at`` drops
  leading parts until only ``*`` is left; ``path_rooted_at`` coarsens
  toward a constant root such as a state code.
* *date* hierarchies for ``dd/mm/yyyy`` text (dates stay text and are never
  parsed).  ``date_at`` rejects anything not in exactly three parts;
  ``date_lenient_at`` tolerates extra parts.

The ``*_level`` functions go the other way: they recover the level of a
generalised cell from its shape, which is how the precision measures
count information loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPRESSED = "*"
SEP = "/"

# The five official race/colour categories kept by category recoding.
OFFICIAL_CATEGORIES = ("PARDA", "BRANCA", "PRETA", "AMARELA", "INDÍGENA")
# Label for every other category value, null included.
UNKNOWN_CATEGORY = "Sem informação"
# Label that stands for a missing sensitive value before diversity is counted.
MISSING_SENSITIVE = "Não informado"
# Constant root of the rooted location hierarchy (a state code).
DEFAULT_ROOT = "CE"


def _part(c: Column, n: int) -> Column:
    """1-based ``/`` part of ``c``; ``''`` past the end, null for null."""
    return F.split_part(c, F.lit(SEP), F.lit(n))


def _separators(c: Column) -> Column:
    return F.regexp_count(c, F.lit(SEP))


def _lit(s: str) -> Column:
    return F.lit(s)


# ---------------------------------------------------------------------------
# Path hierarchy: district/city/state -> city/state -> state -> *
# ---------------------------------------------------------------------------


def path_at(c: Column, level: int) -> Column:
    """Coarsen a ``/`` path to ``level`` by dropping leading parts.

    The value is split on ``/`` and right-padded with ``''`` to three parts
    ``p1, p2, p3`` (extra parts are dropped).  Level 0 is ``p1/p2/p3``;
    level 1 is ``p2/p3`` when both are non-empty, else ``p3``, else ``*``;
    level 2 is ``p3`` or ``*``; higher levels are ``*``.  Null is ``*`` at
    every level.
    """
    if level >= 3:
        return _lit(SUPPRESSED)
    p1, p2, p3 = _part(c, 1), _part(c, 2), _part(c, 3)
    if level == 0:
        body = F.concat_ws(SEP, p1, p2, p3)
    elif level == 1:
        body = (
            F.when((p2 != "") & (p3 != ""), F.concat_ws(SEP, p2, p3))
            .when(p3 != "", p3)
            .otherwise(_lit(SUPPRESSED))
        )
    elif level == 2:
        body = F.when(p3 != "", p3).otherwise(_lit(SUPPRESSED))
    else:
        raise ValueError(f"negative hierarchy level {level}")
    return F.when(c.isNull(), _lit(SUPPRESSED)).otherwise(body)


def path_rooted_at(c: Column, level: int, root: str = DEFAULT_ROOT) -> Column:
    """Coarsen a path toward a constant ``root``.

    Level 0 keeps the value; level 1 is the second part followed by
    ``/root`` when the value contains ``/``, else ``root``; level 2 is
    ``root``.  The real last part is ignored.  Null becomes ``root``.
    """
    if level == 0:
        body = c
    elif level == 1:
        body = F.when(c.contains(SEP), F.concat(_part(c, 2), _lit(SEP + root))).otherwise(_lit(root))
    elif level == 2:
        body = _lit(root)
    else:
        raise ValueError(f"rooted path level must be 0, 1 or 2, got {level}")
    return F.when(c.isNull(), _lit(root)).otherwise(body)


# ---------------------------------------------------------------------------
# Date hierarchy: dd/mm/yyyy -> mm/yyyy -> yyyy -> *
# ---------------------------------------------------------------------------


def date_at(c: Column, level: int) -> Column:
    """Coarsen ``dd/mm/yyyy`` text; anything not in three ``/`` parts is ``*``.

    Level 0 keeps the value, level 1 is ``m/y``, level 2 is ``y`` and higher
    levels are ``*``.  Parts are neither validated nor trimmed.
    """
    if level < 0:
        raise ValueError(f"negative hierarchy level {level}")
    if level >= 3:
        return _lit(SUPPRESSED)
    if level == 0:
        body = c
    elif level == 1:
        body = F.concat_ws(SEP, _part(c, 2), _part(c, 3))
    else:
        body = _part(c, 3)
    return F.when(_separators(c) == 2, body).otherwise(_lit(SUPPRESSED))


def date_lenient_at(c: Column, level: int) -> Column:
    """Coarsen a date, tolerating more than three parts.

    Level 0 keeps the value; level 1 is ``p2/p3`` and level 2 is ``p3`` when
    there are at least three parts, else ``*``.  Null is ``*``.
    """
    if level == 0:
        body = c
    elif level == 1:
        body = F.when(_separators(c) >= 2, F.concat_ws(SEP, _part(c, 2), _part(c, 3))).otherwise(
            _lit(SUPPRESSED)
        )
    elif level == 2:
        body = F.when(_separators(c) >= 2, _part(c, 3)).otherwise(_lit(SUPPRESSED))
    else:
        raise ValueError(f"lenient date level must be 0, 1 or 2, got {level}")
    return F.when(c.isNull(), _lit(SUPPRESSED)).otherwise(body)


# ---------------------------------------------------------------------------
# Coarsening a value whose level is already known (recoding from originals)
# ---------------------------------------------------------------------------


def _last_part(c: Column) -> Column:
    return F.substring_index(c, SEP, -1)


def path_from_level(c: Column, current_level: Column, target: int) -> Column:
    """Value of ``path_at(original, target)`` given ``c = path_at(original, current_level)``.

    ``current_level`` is a per-row column; ``-1`` means ``c`` is still the raw
    original.  Rows already at or above ``target`` keep ``c``.  A level-0 value
    re-splits into the same three parts, and a level-1 value (``p2/p3``, ``p3``
    or ``*``) coarsens to level 2 by keeping its last part.
    """
    if target >= 3:
        coarser = _lit(SUPPRESSED)
        return F.when(current_level >= target, c).otherwise(coarser)
    expr = F.when(current_level >= target, c).when(current_level <= 0, path_at(c, target))
    if target == 2:
        expr = expr.when(current_level == 1, _last_part(c))
    return expr.otherwise(_lit(SUPPRESSED))


def date_from_level(c: Column, current_level: Column, target: int) -> Column:
    """Value of ``date_at(original, target)`` given ``c = date_at(original, current_level)``."""
    if target >= 3:
        return F.when(current_level >= target, c).otherwise(_lit(SUPPRESSED))
    expr = F.when(current_level >= target, c).when(current_level <= 0, date_at(c, target))
    if target == 2:
        expr = expr.when(current_level == 1, _last_part(c))
    return expr.otherwise(_lit(SUPPRESSED))


# ---------------------------------------------------------------------------
# Categories
# ---------------------------------------------------------------------------


def recode_category(
    c: Column, allowed: tuple[str, ...] = OFFICIAL_CATEGORIES, other: str = UNKNOWN_CATEGORY
) -> Column:
    """Keep exact members of ``allowed``; everything else, null included, is ``other``."""
    return F.when(c.isin(*allowed), c).otherwise(_lit(other))


# ---------------------------------------------------------------------------
# Levels inferred from shape
# ---------------------------------------------------------------------------


def shape_level(c: Column) -> Column:
    """Level of a locally recoded cell from its shape (first match wins).

    ``*`` is 3; text without ``/`` is 2; three ``/`` parts is 0; two is 1;
    anything else is 2.  Callers fill nulls with ``''`` first.
    """
    seps = _separators(c)
    return (
        F.when(c == SUPPRESSED, F.lit(3))
        .when(~c.contains(SEP), F.lit(2))
        .when(seps == 2, F.lit(0))
        .when(seps == 1, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def rooted_path_level(c: Column, root: str = DEFAULT_ROOT) -> Column:
    """Level of a rooted-path cell: ``root`` is 2, ending in ``/root`` is 1, else 0."""
    return (
        F.when(c == root, F.lit(2)).when(c.endswith(SEP + root), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def lenient_date_level(c: Column) -> Column:
    """Level of a full-domain date cell: 4 characters without ``/`` is 2, one ``/`` is 1, else 0."""
    return (
        F.when((F.length(c) == 4) & ~c.contains(SEP), F.lit(2))
        .when(_separators(c) == 1, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def category_level(c: Column, other: str = UNKNOWN_CATEGORY) -> Column:
    """Level of a recoded category cell: ``other`` is 1, else 0."""
    return F.when(c == other, F.lit(1)).otherwise(F.lit(0)).cast("int")

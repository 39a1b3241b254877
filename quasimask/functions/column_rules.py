"""Generalisation rules for single columns, given as data.

A caller who releases other columns than places and birth dates writes one rule
for each: ``{"location": path_rule(1, "BR"), "sex": KEEP}``.  Rules are plain
values, so they can come from a configuration file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from quasimask.functions import hierarchies as H


@dataclass(frozen=True)
class ColumnRule:
    """``kind``: ``path``, ``date``, ``category`` or ``keep``; ``level`` for the first two, ``root`` for paths, ``categories`` for categories."""

    kind: str
    level: int = 0
    root: str = H.DEFAULT_ROOT
    categories: tuple[str, ...] = ()
    other: str = H.UNKNOWN_CATEGORY

    def apply(self, column: Column) -> Column:
        """The generalised column."""
        if self.kind == "path":
            return H.path_rooted_at(column, self.level, self.root)
        if self.kind == "date":
            return H.date_lenient_at(column, self.level)
        if self.kind == "category":
            return H.recode_category(column, tuple(self.categories), self.other)
        if self.kind == "keep":
            return column
        raise ValueError(f"unknown kind of column rule: {self.kind!r}")


KEEP = ColumnRule("keep")


def path_rule(level: int, root: str) -> ColumnRule:
    """Second part of a ``/`` path and ``root`` at level 1, ``root`` alone at level 2."""
    return ColumnRule("path", level, root)


def date_rule(level: int) -> ColumnRule:
    """Month and year of a ``/`` date at level 1, the year at level 2."""
    return ColumnRule("date", level)


def category_rule(*categories: str) -> ColumnRule:
    """The given values as they are, everything else as one label."""
    return ColumnRule("category", categories=categories)

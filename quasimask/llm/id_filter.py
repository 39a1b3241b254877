"""Picking and dropping rows of a wide table by id without shuffling the rest of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2**24


def free_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, lengthened where the table has such a column already."""
    taken = {name.lower() for name in table.columns}
    return [name + "_" * next(n for n in range(len(taken) + 1) if name.lower() + "_" * n not in taken) for name in names]


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _flagged(docs: DataFrame, ids: DataFrame, id_column: str) -> tuple[DataFrame, Column]:
    """``docs`` with a bitmap joined to it, and whether a row's id may be among ``ids`` (one column, named ``id``).

    The bitmap has one bit per hash value.  Its largest size is fixed at
    ``FILTER_BITS`` bits, so every task can get all of it.  Ids that share a bit
    with a wanted one are told apart later; with more ids than bits, that is
    most of them, and the filter saves nothing but stays right.
    """
    word, marks = free_names(docs, "word", "marks")
    wanted = ids.select(F.floor(_place("id") / 64).alias(word), (_place("id") % 64).cast("int").alias("bit"))
    bitmap = wanted.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias(marks))
    placed = docs.withColumn(word, F.floor(_place(id_column) / 64))
    return placed.join(F.broadcast(bitmap), word, "left"), F.coalesce(F.getbit(marks, (_place(id_column) % 64).cast("int")) == 1, F.lit(False))


def only_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is among the distinct ``ids``; null matches null."""
    flagged, may_match = _flagged(docs, ids, id_column)
    (own,) = free_names(flagged, "wanted_id")
    matched = flagged.where(may_match).join(ids.withColumnRenamed("id", own), F.col(id_column).eqNullSafe(F.col(own)))
    return matched.select(docs.columns)


def drop_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among the distinct ``ids``; null matches null."""
    flagged, may_match = _flagged(docs, ids, id_column)
    own, known = free_names(flagged, "dropped_id", "known")
    marked = ids.select(F.col("id").alias(own), F.lit(True).alias(known))
    tested = flagged.where(may_match).join(marked, F.col(id_column).eqNullSafe(F.col(own)), "left").where(F.col(known).isNull())
    return flagged.where(~may_match).select(docs.columns).unionByName(tested.select(docs.columns))

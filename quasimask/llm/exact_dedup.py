"""Exact duplicates by sorting contents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quasimask.llm.hot_keys import join_groups, run_number
from quasimask.llm.id_filter import drop_ids
from quasimask.session import materialize

PREFIX = 8


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row the text group it belongs to and the row of that group that stays.

    Texts are equal when they are identical after lower-casing A to Z.  Spark
    range-partitions the normalised texts by their first characters, a hash of
    the whole, and a run number taken from the id.  The splitters are sampled
    from these short keys, and a text that a third of all rows share is spread
    over many ranges.  Each range is sorted on disk by whole texts, which puts
    equal ones next to each other; neighbours are then compared in full.  The
    runs of a text meet again as one small row each, under its SHA-256.

    Returns the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (lower-case hex of the normalised text).  A null
    text counts as empty, and empty texts are copies of each other.  Rows that
    repeat an id share its decision.  A null id stays only in a group without
    any other id.  Other columns are ignored; an empty table gives an empty
    result.
    """
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    keys = ["start", "code", "run"]
    rows = rows.select("*", F.substring("text", 1, PREFIX).alias("start"), F.xxhash64("text").alias("code"), run_number("id").alias("run"))
    equal = Window.partitionBy(*keys, "text")
    compared = rows.repartitionByRange(*keys).select(
        "id", F.max("id").over(equal).alias("run_keeps"), F.unhex(F.sha2("text", 256)).alias("digest"), "run"
    )
    compared = materialize(compared)
    groups = compared.groupBy("digest").agg(F.max("run_keeps").alias("keep_id"), F.count("*").alias("group_size"))
    return join_groups(compared, groups, ["digest"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id :func:`exact_copies` keeps, with all their columns.

    Rows that repeat an id stay if one of them does.
    """
    copies = exact_copies(docs, id_column, text_column).groupBy(F.col(id_column).alias("id")).agg(F.max("kept").alias("kept"))
    return drop_ids(docs, materialize(copies.where("not kept").select("id")), id_column)

"""Mixing sources to target weights with whole documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quasimask.llm.id_filter import free_names
from quasimask.session import materialize

GROUP_ROWS = 5_000
LARGE_SHARE = 200
FAN_IN = 1_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs between ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Words that each source should give, from its ``source``, ``source_size`` and ``rows``.

    Sources in code point order (null last) take the ``weights`` in turn and
    share ``share`` times all words.  No source gives more than ``most_copies``
    times what it has; the excess goes to the others by weight until none is
    above.  That ends at one common level of words per unit of weight.  Taking
    the sources in the order they fill up, and sharing what is left among the
    rest, the level rises while sources overflow and falls after that; so it is
    the largest of those running levels.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(everything)
    level = F.max("level").over(everything)
    rows = rows.withColumn("level", (total - full) / open_weight)
    target = F.least(F.col("most"), level * F.col("weight"))
    return rows.select("source", "source_size", "rows", target.alias("target"))


def pair_up(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Round the fractions of one group, leaving at most one of them open.

    The open row and the next one exchange words at random until one of them
    is whole.  Every exchange keeps the group's words and each row's expected
    copies.  With ``last`` the row that stays open is rounded at random too.
    """
    rows = rows.sort_values(["draw", "id", "size"], ignore_index=True)
    rng = np.random.default_rng(np.abs(rows["draw"].to_numpy()[:4]))
    part, size = rows["part"].to_numpy().copy(), rows["size"].to_numpy()
    chance = rng.random(len(rows) + 1)
    held = -1
    for i in np.flatnonzero((part > 0) & (part < 1)).tolist():
        if held < 0:
            held = i
            continue
        a, b = size[held], size[i]
        up, down = min(a * (1 - part[held]), b * part[i]), min(a * part[held], b * (1 - part[i]))
        move = up if chance[i] * (up + down) < down else -down
        part[held] += move / a
        part[i] -= move / b
        for row in (held, i):
            if min(part[row], 1 - part[row]) < 1e-9:
                part[row] = round(part[row])
        open_rows = [row for row in (held, i) if 0 < part[row] < 1]
        held = open_rows[0] if open_rows else -1
    if last and held >= 0:
        part[held] = float(chance[-1] < part[held])
    return rows.assign(part=part)


def round_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the documents that hold 1/``LARGE_SHARE`` or more of their source's words, from the largest down.

    What a document takes too much or too little is spread evenly over all smaller
    ones, the rest of the source included, by changing the part that each of them
    is taken with.  If they could not make up for one of the two choices, the
    other is made.  ``rest_part`` is the part left for the rest of the source.
    """
    rows = rows.sort_values(["size", "draw", "id"], ascending=[False, True, True], ignore_index=True)
    rng = np.random.default_rng(np.abs(rows["draw"].to_numpy()[:4]))
    share, left = float(rows["part"].iloc[0]), float(rows["source_size"].iloc[0])
    parts = np.zeros(len(rows))
    for place, size in enumerate(rows["size"].tolist()):
        left -= size
        more, less = (share - size * (1 - share) / left, share + size * share / left) if left > 0 else (2.0, 2.0)
        up = share > rng.random()
        if (0 <= more <= 1) != (0 <= less <= 1):
            up = 0 <= more <= 1
        elif not 0 <= more <= 1:
            up = share >= 0.5
        parts[place] = float(up)
        share = min(1.0, max(0.0, more if up else less)) if left > 0 else share
    return rows.assign(part=parts, rest_part=share)


def settle(group: pd.DataFrame) -> pd.DataFrame:
    return pair_up(group, last=False)


def settle_last(group: pd.DataFrame) -> pd.DataFrame:
    return pair_up(group, last=True)


def _sql(table: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in table.dtypes)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document goes into a mix whose sources meet target weights.

    Every document of a source has the same expected number of copies, its
    source's target over its source's words.  The fractional part is settled by
    dependent rounding.  The few documents that make up much of a source come
    first, see :func:`round_large`.  Then pairs of documents exchange words at
    random until one is whole, in groups of about ``GROUP_ROWS`` documents.  Each group leaves at
    most one open document; these meet in groups of up to ``FAN_IN``, level by
    level, until one per source is left, so a source misses its target by one
    document at most.  Draws depend on ids only, and reruns agree.

    Returns the id, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (``copies`` times ``size``).  Null and empty texts have size 0 and
    are never taken; a null source is a source of its own; repeated rows are
    settled one by one.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = materialize(source_targets(sizes, weights, share, most_copies))
    groups = F.ceil(F.col("rows") / GROUP_ROWS)
    copies = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    draw = F.xxhash64(F.col("id"), F.lit("mix"))
    expected = (
        rows.withColumnRenamed("source", "own")
        .join(targets, F.col("own").eqNullSafe(F.col("source")))
        .select(
            "id", "source", "size", "source_size", "target", draw.alias("draw"),
            F.pmod(draw, groups).alias("node"),
            F.when(F.col("size") > 0, F.floor(copies)).otherwise(0).alias("whole"),
            F.when(F.col("size") > 0, copies - F.floor(copies)).otherwise(0.0).alias("part"),
        )
    )
    expected = materialize(expected)
    is_large = (F.col("size") * LARGE_SHARE >= F.col("source_size")) & (F.col("part") > 0)
    large = materialize(
        expected.where(is_large).groupBy("source").applyInPandas(round_large, f"{_sql(expected)}, rest_part double")
    )
    rest = large.groupBy(F.col("source").alias("own")).agg(F.first("rest_part").alias("rest_part"))
    part = F.when(F.col("part") > 0, F.coalesce("rest_part", "part")).otherwise(F.col("part"))
    open_rows = expected.where(~is_large).join(rest, F.col("source").eqNullSafe(F.col("own")), "left").withColumn("part", part)
    nodes = targets.agg(F.max(groups)).first()[0] or 0
    open_rows = open_rows.select(expected.columns)
    settled = [large.select(expected.columns)]
    while True:
        last = nodes <= 1
        round_group = settle_last if last else settle
        rounded = materialize(open_rows.groupBy("source", "node").applyInPandas(round_group, expected.schema))
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(rounded.where(~is_open))
        if last:
            break
        open_rows = rounded.where(is_open).withColumn("node", F.floor(F.col("node") / FAN_IN))
        nodes = -(-nodes // FAN_IN)
    result = settled[0]
    for rows_of_level in settled[1:]:
        result = result.unionByName(rows_of_level)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return result.select(
        F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def repeat_to_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all their columns.

    Takes the options of :func:`mix_sources`.  Rows that repeat an id are each
    taken as often as the first of them.  Rows without words are not taken.
    """
    mixed = mix_sources(docs, id_column=id_column, **options)
    own, times, number = free_names(docs, "taken_id", "times", "number")
    taken = mixed.where("copies > 0").groupBy(F.col(id_column).alias(own)).agg(F.max("copies").alias(times))
    joined = docs.join(taken, F.col(id_column).eqNullSafe(F.col(own)))
    return joined.withColumn(number, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)

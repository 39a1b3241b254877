"""Near copies among vectors, found through low-dimensional parts of them.

Vectors of length 1 whose cosine is high lie close together.  They are turned so
that their variance spreads evenly over ``PARTS`` parts of a few dimensions.  If
two vectors are within a squared distance, then in one part at least they are
within that part's share of it.  So each part is joined on its own: a row lives
in one cell of the part's space and visits every other cell that its share
reaches.  Pairs that meet in a cell within the share are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.llm.components import connected
from quasimask.llm.hot_keys import join_groups, run_number
from quasimask.llm.vectors import commonest_length, draw_sample, stacked, usable
from quasimask.session import materialize

PARTS = 4
CELL_ROWS = 4_096
TILE_ROWS = 4_096
TILE_VISITS = 16_384
CHUNK_ROWS = 512
UNIT = 2**15


@dataclass
class Subspaces:
    """``turn``: a rotation in steps of 1/UNIT; ``parts``: columns of each part; ``centre``: where cells split; ``shares``: of the squared distance."""

    turn: np.ndarray
    parts: list[np.ndarray]
    centre: np.ndarray
    shares: list[float]

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Turned vectors of length 1 in whole steps of 1/UNIT.

        All sums are over integers that doubles hold exactly, so every task gets
        the same values and agrees on the part in which a pair is found.
        """
        units = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        return np.floor(np.rint(units * UNIT) @ self.turn / UNIT)


def learn_subspaces(sample: np.ndarray, least: float) -> Subspaces:
    """Directions of falling variance, dealt to the parts in turn, with shares in proportion to a part's variance."""
    units = sample / np.linalg.norm(sample, axis=1)[:, None]
    spread, axes = np.linalg.eigh(np.cov(units.T, bias=True).reshape(units.shape[1], -1) + 1e-9 * np.eye(units.shape[1]))
    axes, spread = axes[:, ::-1], np.maximum(spread[::-1], 1e-9)
    parts = [np.arange(part, len(spread), PARTS) for part in range(min(PARTS, len(spread)))]
    # Rounding moves a distance by less than a hundredth plus 1/1000.
    reach = (np.sqrt(2 - 2 * least) * 1.01 + 0.001) ** 2 * UNIT**2
    model = Subspaces(np.rint(axes * UNIT), parts, np.zeros(len(spread)), [reach * spread[p].sum() / spread.sum() for p in parts])
    model.centre = np.median(model.turned(sample), axis=0)
    return model


def cells_of(values: np.ndarray, share: float, splits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own, for every cell that lies within ``share`` of a row.

    Each of the first ``splits`` columns halves the space at 0.  A row reaches
    the other half if its squared distance to the border is left in its share.
    """
    rows, spent = np.arange(len(values)), np.zeros(len(values))
    cell, own = np.zeros(len(values), dtype=np.int64), np.ones(len(values), dtype=bool)
    for column in values.T[:splits]:
        side, cost = column[rows] >= 0, spent + column[rows] ** 2
        over = cost <= share
        rows, spent = np.concatenate([rows, rows[over]]), np.concatenate([spent, cost[over]])
        cell = np.concatenate([cell * 2 + side, cell[over] * 2 + ~side[over]])
        own = np.concatenate([own, np.zeros(int(over.sum()), dtype=bool)])
    return rows, cell, own


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def spread_least(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least label that each row and column of a link matrix can reach, starting from its own."""
    row, column = np.nonzero(linked)
    back_column, back_row = np.nonzero(linked.T)
    rows, row_starts = np.unique(row, return_index=True)
    columns, column_starts = np.unique(back_column, return_index=True)
    left, right = left.copy(), right.copy()
    while len(row):
        before = left[rows], right[columns]
        left[rows] = np.minimum(left[rows], np.minimum.reduceat(right[column], row_starts))
        right[columns] = np.minimum(right[columns], np.minimum.reduceat(left[back_row], column_starts))
        if np.array_equal(before[0], left[rows]) and np.array_equal(before[1], right[columns]):
            break
    return left, right


def count_links(lives: pd.DataFrame, visits: pd.DataFrame, model: Subspaces, kind: str, least: float) -> pd.DataFrame:
    """Links of the rows that live in a cell with all that live in or visit it, as counts and as edges to the least id.

    A pair that is near in several parts counts in the first of them.
    """
    size = len(model.centre)
    found = [pd.DataFrame({"id": lives["id"][:0], "links": lives["copies"][:0], "least_id": lives["id"][:0]})]
    if not len(lives) or not len(visits):
        return found[0]
    part = int(lives["part"].iloc[0])
    ids, other_ids, weights = lives["id"].to_numpy(), visits["id"].to_numpy(), visits["copies"].to_numpy()
    here, there = stacked(lives["vector"], kind, size), stacked(visits["vector"], kind, size)
    turned, other_turned = model.turned(here), model.turned(there)
    here /= np.linalg.norm(here, axis=1)[:, None]
    there /= np.linalg.norm(there, axis=1)[:, None]
    labels = other_ids.copy()

    def within(number: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        place = model.parts[number]
        return squared_distances(turned[rows][:, place], other_turned[columns][:, place]) <= model.shares[number]

    everyone = np.arange(len(there))
    for start in range(0, len(here), CHUNK_ROWS):
        rows = np.arange(start, min(start + CHUNK_ROWS, len(here)))
        near = within(part, rows, everyone) & (ids[rows][:, None] != other_ids)
        rows, columns = rows[near.any(axis=1)], np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        linked = within(part, rows, columns) & (ids[rows][:, None] != other_ids[columns]) & (here[rows] @ there[columns].T >= least)
        for earlier in range(part):
            linked &= ~within(earlier, rows, columns)
        own, reached = spread_least(linked, ids[rows], labels[columns])
        moved = reached < labels[columns]
        edges = np.unique(np.column_stack([np.r_[ids[rows], labels[columns][moved]], np.r_[own, reached[moved]]]), axis=0)
        edges = edges[edges[:, 0] != edges[:, 1]]
        labels[columns] = reached
        found.append(pd.DataFrame({"id": ids[rows], "links": linked @ weights[columns]}))
        found.append(pd.DataFrame({"id": edges[:, 0], "links": 0, "least_id": edges[:, 1]}))
    return pd.concat(found, ignore_index=True).astype({"least_id": "Int64"})


def alone_rows(rows: DataFrame) -> DataFrame:
    """Rows without links."""
    return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))


def with_decision(rows: DataFrame, id_column: str) -> DataFrame:
    kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return rows.select(F.col("id").alias(id_column), "n_links", "component_id", kept)


def near_copies(
    vectors: DataFrame,
    least: float = 0.98,
    most_sample: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of ``least`` or more.

    Returns one row per row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (least id that links lead to) and ``kept`` (whether that is
    its own).  Cosines are taken in double precision from the vectors as they
    are.  Ids are long integers.  Rows with a null label, and vectors that are
    null, zero, hold null or non-finite values, or whose length is not the
    commonest, link with nothing; a null id gets no link and a null component.
    Rows that repeat a vector link with each other, also under one id.  The
    rotation comes from about ``most_sample`` vectors.  Other columns are
    ignored; an empty table gives an empty result.

    Equal vectors are compared once and counted as often as they occur.  Cells
    hold about ``CELL_ROWS`` rows of a label, and larger ones are cut into tiles.
    """
    value = F.col("vector")
    kind = "<f4" if dict(vectors.dtypes)[vector_column] == "array<float>" else "<f8"
    named = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    fit = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(value) & F.exists(value, lambda x: x != 0)
    rows = named.where(fit)
    size, count = commonest_length(rows)
    if not count:
        return with_decision(alone_rows(named), id_column)
    sample = draw_sample(rows.where(F.size(value) == size), size, count, most_sample)
    model = learn_subspaces(sample if len(sample) else np.eye(size), least)
    fit = fit & (F.size(value) == size)

    def as_bytes(column: pd.Series) -> pd.Series:
        return column.map(lambda vector: (np.asarray(vector, dtype=kind) + 0).tobytes())

    def digest(column: pd.Series) -> pd.Series:
        return column.map(lambda data: hashlib.blake2b(data, digest_size=16).digest())

    packed = named.where(fit).select("id", "label", F.pandas_udf(as_bytes, "binary")("vector").alias("vector"))
    packed = materialize(packed.select("*", F.pandas_udf(digest, "binary")("vector").alias("digest"), run_number("id").alias("run")))
    distinct = packed.groupBy("label", "digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    per_label = packed.groupBy("label").agg(F.approx_count_distinct("digest").alias("rows"))
    splits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("rows") / CELL_ROWS))).cast("int")
    distinct = distinct.join(per_label.select("label", splits.alias("splits")), "label")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = model.turned(stacked(batch.column("vector").to_pandas(), kind, size)) - model.centre
            depth = batch.column("splits").to_numpy()
            for number, columns in enumerate(model.parts):
                for splits in np.unique(depth):
                    chosen = np.flatnonzero(depth == splits)
                    at, cell, own = cells_of(turned[chosen][:, columns], model.shares[number], splits)
                    taken = batch.select(["label", "id", "copies", "vector"]).take(pa.array(chosen[at]))
                    extra = [pa.array(np.full(len(at), number, dtype=np.int32)), pa.array(cell), pa.array(own)]
                    yield pa.RecordBatch.from_arrays([*taken.columns, *extra], names=[*taken.schema.names, "part", "cell", "own"])

    label_kind = dict(packed.dtypes)["label"]
    placed = materialize(
        distinct.mapInArrow(place, f"label {label_kind}, id long, copies long, vector binary, part int, cell long, own boolean")
    )
    cell = ["label", "part", "cell"]
    tiles = placed.groupBy(cell).agg(
        F.ceil(F.count_if("own") / TILE_ROWS).cast("int").alias("tiles"), F.ceil(F.count("*") / TILE_VISITS).cast("int").alias("heaps")
    )
    placed = placed.join(tiles.where("tiles > 0"), cell)

    def one_of(number: str):
        return F.pmod(F.xxhash64("id"), F.col(number)).cast("int")

    def each_of(number: str):
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    columns = [*cell, "id", "copies", "vector"]
    lives = placed.where("own").select(*columns, one_of("tiles").alias("tile"), each_of("heaps").alias("heap"))
    visits = placed.select(*columns, each_of("tiles"), one_of("heaps")).toDF(*columns, "tile", "heap")
    keys = [*cell, "tile", "heap"]
    found = lives.groupBy(keys).cogroup(visits.groupBy(keys)).applyInPandas(
        lambda here, there: count_links(here, there, model, kind, least), "id long, links long, least_id long"
    )
    found = materialize(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected(found.where("least_id is not null").select(F.col("id").alias("a"), F.col("least_id").alias("b")))
    groups = (
        distinct.select("label", "digest", "id", "copies")
        .join(links, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    )
    linked = join_groups(packed.select("id", "label", "digest", "run"), groups, ["label", "digest"])
    apart = alone_rows(named.where(~F.coalesce(fit, F.lit(False))))
    return with_decision(linked.select("id", "n_links", "component_id").unionByName(apart), id_column)

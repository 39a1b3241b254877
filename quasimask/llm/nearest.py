"""Nearest neighbours by inner product through an index of binary codes.

Rotations learned from a sample turn each vector into a code of signs.  A code is
cut into bytes, and each place in the code has its own table of rows.  Two codes
that differ in r bits over all m bytes differ in r // m bits or fewer in one
of them, so looking up near bytes finds every code within the radius.  What
is found is ranked by the original vectors.

The index is kept in shards of a bounded number of vectors, and each block of
queries visits every shard.  The best of all shards are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BYTES = np.arange(256, dtype=np.uint8)
ROTATIONS = 4
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096


@dataclass
class CodeModel:
    """``longest``: largest length of a vector; ``centre``, ``rotation``: applied before signs are taken; ``radius``: in bits."""

    longest: float
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose angles order candidates as their inner products do."""
        lengths = np.linalg.norm(vectors, axis=1)
        if query:
            return np.column_stack([vectors / lengths[:, None], np.zeros(len(vectors))])
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0.0, 1.0 - (lengths / self.longest) ** 2))])

    def codes(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        signs = (self.lift(vectors, query) - self.centre) @ self.rotation > 0
        return np.packbits(np.pad(signs, ((0, 0), (0, -signs.shape[1] % 64))), axis=1)


def _learn_rotation(data: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation that brings the data close to the corners of a cube."""
    rotation = np.linalg.qr(rng.standard_normal((data.shape[1], data.shape[1])))[0]
    for _ in range(rounds):
        turned = data @ rotation
        left, _, right = np.linalg.svd(data.T @ np.sign(turned))
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, longest: float, neighbours: int, found: float = 0.98) -> CodeModel:
    """Rotations, and the radius that holds the share ``found`` of true neighbours within the sample."""
    rng = np.random.default_rng(7)
    model = CodeModel(longest, np.zeros(sample.shape[1] + 1), np.eye(sample.shape[1] + 1), 0)
    lifted = model.lift(sample, query=False)
    model.centre = lifted.mean(axis=0)
    model.rotation = np.hstack([_learn_rotation(lifted - model.centre, rng) for _ in range(ROTATIONS)])
    asked = rng.permutation(len(sample))[:300]
    best = np.argsort(-(sample[asked] @ sample.T), axis=1)[:, : neighbours + 1]
    queries, codes = model.codes(sample[asked], query=True), model.codes(sample, query=False)
    apart = np.bitwise_count(queries[:, None] ^ codes[best]).sum(axis=2)
    model.radius = int(np.quantile(apart[best != asked[:, None]], found)) if len(sample) > 1 else 0
    return model


class CodeIndex:
    """Tables from the bytes of codes to the rows that hold them, as bitmaps, one table for each place in the code."""

    def __init__(self, codes: np.ndarray):
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        self.tables = [np.packbits(column == BYTES[:, None], axis=1) for column in codes.T]
        self.looked_up: dict[tuple[int, int, int], np.ndarray] = {}

    def _near(self, place: int, value: int, reach: int) -> np.ndarray:
        """Bitmap of the rows whose byte at ``place`` differs from ``value`` in ``reach`` bits or fewer."""
        key = (place, value, reach)
        if key not in self.looked_up:
            near = np.bitwise_count(BYTES ^ np.uint8(value)) <= reach
            self.looked_up[key] = np.bitwise_or.reduce(self.tables[place][near], axis=0)
        return self.looked_up[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in ``radius`` bits or fewer."""
        reach = radius // len(code)
        hit = np.bitwise_or.reduce([self._near(place, value, reach) for place, value in enumerate(code.tolist())])
        rows = np.flatnonzero(np.unpackbits(hit, count=self.words.shape[1]))
        apart = np.bitwise_count(self.words[:, rows] ^ code.view(np.uint64)[:, None])
        return rows[apart.sum(axis=0, dtype=np.uint16) <= radius]

    def at_least(self, code: np.ndarray, radius: int, wanted: int) -> np.ndarray:
        """The rows within ``radius``, or within the first larger one that holds ``wanted`` rows."""
        while len(rows := self.within(code, radius)) < min(wanted, self.words.shape[1]):
            radius += len(code)
        return rows


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    neighbours: int = 20,
    most_sample: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The nearest other vectors of every row for which the condition ``queries`` holds.

    Nearness is the inner product in double precision, ties going to the smaller
    id.  Every query gets ``neighbours`` rows, or all others if there are fewer.
    The codes are learned from about ``most_sample`` vectors chosen by a hash of
    their id; every vector is indexed.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``.  Vectors that
    are null, zero, or hold null or non-finite values take no part, nor do those
    whose length is not the commonest.  A null id takes no part.  Rows that repeat an id and
    vector count once.  Other columns are ignored; an empty table gives an empty result.
    """
    value = F.col("vector")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.where(
        F.col("id").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    ).dropDuplicates(["id", "vector"])
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(norm).alias("longest"), F.count_if("asks").alias("asking")
    )
    common = sizes.orderBy(F.desc("n"), "size").first()
    kind = dict(rows.dtypes)["id"]
    schema = f"query_id {kind}, id {kind}, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_column} {kind}, score double")
    rows = rows.where(F.size("vector") == common["size"])
    draw = F.pmod(F.xxhash64("id", F.lit("codes")), F.lit(1_000_000))
    chosen = rows.where(draw < int(min(1.0, most_sample / common["n"]) * 1_000_000)).select("vector").toPandas()
    sample = np.array(chosen["vector"].tolist()).reshape(-1, common["size"])
    model = learn_codes(sample, common["longest"], neighbours)

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": asked["id"][:0], "id": held["id"][:0], "score": np.zeros(0)})]
        if len(held) and len(asked):
            stored, wanted = np.stack(held["vector"].to_list()), np.stack(asked["vector"].to_list())
            ids = held["id"].to_numpy()
            index = CodeIndex(model.codes(stored, query=False))
            for query, vector, code in zip(asked["id"], wanted, model.codes(wanted, query=True)):
                near = index.at_least(code, model.radius, neighbours + 1)
                near = near[ids[near] != query]
                scores = stored[near] @ vector
                best = np.lexsort((ids[near], -scores))[:neighbours]
                found.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": scores[best]}))
        return pd.concat(found, ignore_index=True)

    shards, blocks = -(-common["n"] // SHARD_VECTORS), max(1, -(-common["asking"] // BLOCK_QUERIES))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), all_of(blocks).alias("block"))
    asked = rows.where("asks").select(
        "id", "vector", all_of(shards).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    )
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(
        lambda asked, held: search(held, asked), schema
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")

"""Hard negatives: rows of other labels that lie almost as near to an anchor as its own kind.

Candidates are laid out for reading.  Every vector gets a place on a Hilbert
curve, rows are sorted by label and place, and each run of ``BLOCK_ROWS`` rows
becomes one block of a Parquet table, with the least and largest value of every
dimension beside it.  By interval arithmetic these two bound the inner products
that a block can hold.  An anchor asks for the best rows of a window of scores;
the bounds, read alone, tell which blocks such a window must read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quasimask.llm.vectors import commonest_length, draw_sample, stacked, usable
from quasimask.session import materialize

BLOCK_ROWS = 512
SHARD_BLOCKS = 64
GROUP_WINDOWS = 1_024
CURVE_DIMENSIONS = 8
CURVE_BITS = 7

BLOCK_SQL = "label {}, n int, ids binary, points binary, least binary, most binary"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with integer coordinates below ``2**bits``.

    From the highest bit down, the curve inside each half is turned or mirrored
    so that neighbouring halves join; the bits of all coordinates, taken in turn,
    then form a Gray code of the place.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            upper = (axis & bit) > 0
            swapped = np.where(upper, 0, (x[0] ^ axis) & (bit - 1))
            x[0] ^= np.where(upper, bit - 1, swapped)
            axis ^= swapped
    gray = np.zeros(x.shape[1], dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            gray = (gray << 1) | ((axis >> b) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def bounds(points: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of every point with any vector inside every box."""
    up, down = np.maximum(points, 0), np.minimum(points, 0)
    return up @ least.T + down @ most.T, up @ most.T + down @ least.T


def must_read(windows: pd.DataFrame, blocks: pd.DataFrame, size: int, wanted: int) -> np.ndarray:
    """Which blocks (columns) may hold one of the ``wanted`` best rows of each window (rows).

    A block whose scores all lie inside a window is sure to fill places there, so
    once such blocks hold enough rows, those that stay below them are left out.
    """
    low, high = bounds(stacked(windows["point"], "<f8", size), stacked(blocks["least"], "<f8", size), stacked(blocks["most"], "<f8", size))
    first, last = windows["low"].to_numpy()[:, None], windows["high"].to_numpy()[:, None]
    fits = (windows["label"].to_numpy()[:, None] == blocks["label"].to_numpy()) == windows["same"].to_numpy()[:, None]
    inside = np.where(fits & (low >= first) & (high <= last), low, -np.inf)
    order = np.argsort(-inside, axis=1)
    held = np.cumsum(blocks["n"].to_numpy()[order], axis=1) > wanted  # one row more, as an anchor never finds itself
    at = np.take_along_axis(order, held.argmax(axis=1)[:, None], axis=1)
    sure = np.where(held.any(axis=1)[:, None], np.take_along_axis(inside, at, axis=1), -np.inf)
    return fits & (high >= np.maximum(first, sure)) & (low <= last)


def best_of_blocks(windows: pd.DataFrame, blocks: pd.DataFrame, size: int, wanted: int) -> pd.DataFrame:
    """The ``wanted`` best rows of every window among the given blocks."""
    found = [pd.DataFrame({"anchor": windows["anchor"][:0], "mark": windows["mark"][:0], "id": windows["anchor"][:0], "score": np.zeros(0)})]
    reads = must_read(windows, blocks, size, wanted) if len(windows) and len(blocks) else np.zeros((0, 0), dtype=bool)
    for number, asked in enumerate(reads.T):
        part, block = windows[asked], blocks.iloc[number]
        if not len(part):
            continue
        ids = np.frombuffer(block["ids"], dtype="<i8")
        scores = stacked(part["point"], "<f8", size) @ np.frombuffer(block["points"], dtype="<f8").reshape(-1, size).T
        open_ = (scores >= part["low"].to_numpy()[:, None]) & (scores <= part["high"].to_numpy()[:, None])
        scores[~open_ | (part["anchor"].to_numpy()[:, None] == ids)] = -np.inf
        lines = np.arange(len(part))
        for _ in range(min(wanted, len(ids))):
            place = scores.argmax(axis=1)  # ids ascend within a block, so the first of equal scores has the smallest
            best = scores[lines, place]
            hit = best > -np.inf
            found.append(pd.DataFrame({"anchor": part["anchor"][hit], "mark": part["mark"][hit], "id": ids[place[hit]], "score": best[hit]}))
            scores[lines, place] = -np.inf
    every = pd.concat(found, ignore_index=True).sort_values(["anchor", "mark", "score", "id"], ascending=[True, True, False, True])
    return every.groupby(["anchor", "mark"], sort=False).head(wanted)


def candidate_blocks(rows: DataFrame, sample: np.ndarray, label_kind: str) -> DataFrame:
    """Parquet blocks of ``rows`` (``id``, ``label``, ``point``) in the order of a Hilbert curve, with their bounds."""
    size = sample.shape[1]
    axes = np.argsort(-sample.var(axis=0), kind="stable")[:CURVE_DIMENSIONS]
    start, width = sample[:, axes].min(axis=0), np.maximum(np.ptp(sample[:, axes], axis=0), 1e-9)

    def place(points: pd.Series) -> pd.Series:
        cells = (stacked(points, "<f8", size)[:, axes] - start) / width * 2**CURVE_BITS
        return pd.Series(hilbert_places(np.clip(cells, 0, 2**CURVE_BITS - 1), CURVE_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for _, same in frame.groupby("label", sort=False):
                for first in range(0, len(same), BLOCK_ROWS):
                    block = same.iloc[first : first + BLOCK_ROWS].sort_values("id")
                    points = stacked(block["point"], "<f8", size)
                    values = [
                        [block["label"].iloc[0]], [len(block)], [block["id"].to_numpy("<i8").tobytes()],
                        [points.tobytes()], [points.min(axis=0).tobytes()], [points.max(axis=0).tobytes()],
                    ]
                    kinds = [batch.schema.field("label").type, pa.int32(), *[pa.binary()] * 4]
                    names = ["label", "n", "ids", "points", "least", "most"]
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

    placed = rows.select("id", "label", "point", F.pandas_udf(place, "long")("point").alias("place"))
    order = ["label", "place", "id"]
    laid_out = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(laid_out.mapInArrow(cut, BLOCK_SQL.format(label_kind)).withColumn("block", F.monotonically_increasing_id()))


def best_in_windows(blocks: DataFrame, windows: DataFrame, size: int, wanted: int) -> DataFrame:
    """The ``wanted`` best candidates of every window, as ``anchor``, ``mark``, ``rank``, ``id`` and ``score``.

    A window has an ``anchor`` (id), a ``mark``, a ``label``, a ``point``, the
    scores ``low`` to ``high``, and ``same``: whether the label has to agree or
    to differ.  First the bounds alone choose the blocks that any window of a
    group must read; only those are read and scored.
    """
    counted = blocks.agg(F.count("*").alias("n"), F.max("block")).first()["n"]
    shards = max(1, -(-counted // SHARD_BLOCKS))
    groups = max(1, -(-windows.count() // GROUP_WINDOWS))
    shard = F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int").alias("shard")
    windows = windows.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups)).cast("int"))
    everywhere = windows.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    zones = blocks.select("block", "label", "n", "least", "most", shard, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def choose(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"part": [], "shard": [], "block": []}).astype("int64")
        return held.loc[must_read(asked, held, size, wanted).any(axis=0), ["part", "shard", "block"]]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return best_of_blocks(asked, held, size, wanted)

    keys = ["part", "shard"]
    chosen = everywhere.groupBy(keys).cogroup(zones.groupBy(keys)).applyInPandas(
        lambda asked, held: choose(asked, held), "part int, shard int, block long"
    )
    read = blocks.join(materialize(chosen), "block")
    found = everywhere.groupBy(keys).cogroup(read.groupBy(keys)).applyInPandas(
        lambda asked, held: search(asked, held), "anchor long, mark long, id long, score double"
    )
    order = Window.partitionBy("anchor", "mark").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("anchor", "mark", "rank", "id", "score")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    steps: int = 256,
    most_sample: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives for every row for which the condition ``anchors`` holds.

    Every component becomes ``floor(steps * x)``; a score is the inner product of
    two such vectors, exact below 2**53.  Higher scores come first, ties go to
    the smaller id.  The positives of an anchor are its best ``positives`` other
    rows of the same label.  For each of them, the hard negatives are the best
    ``negatives`` rows of other labels whose score lies within ``window`` percent
    of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ids are long integers.  Rows
    with a null id or label, and vectors that are null, empty, hold null or
    non-finite values, or whose length is not the commonest, take no part.  Of rows that
    repeat an id, the least by label and vector counts.  The bounds of the curve
    come from about ``most_sample`` vectors.  Other columns are ignored; an empty
    table gives an empty result.
    """
    value = F.col("vector")
    named = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    usable_rows = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(value))
    single = usable_rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    single = materialize(single)
    size, count = commonest_length(single)
    sample = np.floor(steps * draw_sample(single.where(F.size(value) == size), size, count, most_sample)) if count else np.zeros((1, 1))
    if not len(sample):
        sample = np.zeros((1, size))

    def whole_steps(column: pd.Series) -> pd.Series:
        return column.map(lambda vector: np.floor(steps * np.asarray(vector, dtype="<f8")).tobytes())

    points = materialize(
        single.where(F.size(value) == size).select("id", "label", "asks", F.pandas_udf(whole_steps, "binary")("vector").alias("point"))
    )
    blocks = candidate_blocks(points, sample, dict(points.dtypes)["label"])
    size = sample.shape[1]
    asking = points.where("asks").select(F.col("id").alias("anchor"), "label", "point")
    anywhere = asking.select(
        "*", F.lit(0).cast("long").alias("mark"), F.lit(True).alias("same"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
    )
    near = materialize(best_in_windows(blocks, anywhere, size, positives))
    windows = near.join(asking, "anchor").select(
        "anchor", F.col("id").alias("mark"), "label", "point", F.lit(False).alias("same"),
        F.ceil(F.col("score") * window[0] / 100).cast("double").alias("low"),
        F.floor(F.col("score") * window[1] / 100).cast("double").alias("high"),
    )
    found = best_in_windows(blocks, materialize(windows), size, negatives)
    positive = near.select("anchor", F.col("id").alias("mark"), F.col("score").cast("long").alias("positive_score"))
    return found.join(positive, ["anchor", "mark"]).select(
        F.col("anchor").alias("anchor_id"), F.col("mark").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").cast("long").alias("negative_score"),
    )

"""Similarity join of texts on their word n-grams, with Bayesian pruning of candidates.

Texts become sets of word n-grams and short lists of MinHash values.  Texts that
agree on a band of values are candidates.  Their values are then compared block
by block; after each block, the posterior of the similarity says how likely the
pair still is to reach the threshold, and pairs below a tolerance are dropped.
The rest is compared exactly, on the full sets.

Pairs never become rows.  A task gets a bounded piece of a bucket and returns, for
each text, how many partners it has and one link into its group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quasimask.llm.batches import slices
from quasimask.llm.components import connected
from quasimask.llm.hot_keys import join_groups, run_number
from quasimask.llm.id_filter import drop_ids, only_ids
from quasimask.session import materialize

BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
BLOCK_TEXTS = 1_000
BLOCK_SHINGLES = 1_000_000
ROWS_AT_ONCE = 4_096

_RNG = np.random.default_rng(20)
FLIPS = _RNG.integers(0, 2**32, VALUES, dtype=np.uint32)
FACTORS = _RNG.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct runs of ``words`` words, ignoring case.

    A shorter text is one run of all its words; a text without words has none.
    """
    hashes = np.array([xxh64_intdigest(w) for w in text.lower().split()], np.uint64)
    length = min(words, len(hashes))
    if not length:
        return hashes
    runs = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * BASE + hashes[i : i + len(runs)]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def min_hashes(runs: np.ndarray) -> np.ndarray:
    """The low 16 bits of ``VALUES`` MinHash values of a set of fingerprints."""
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), ROWS_AT_ONCE):
        np.minimum(least, ((short[start : start + ROWS_AT_ONCE, None] ^ FLIPS) * FACTORS).min(axis=0), out=least)
    return least.astype("<u2")


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the fewest equal values with which a pair may still reach ``threshold``.

    With a uniform prior, m equal values of n make the similarity Beta(m + 1, n - m + 1);
    it is at least t with the probability that n + 1 trials of chance t succeed m times at most.
    """
    fewest = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def likely_pairs(
    cells: np.ndarray, bands: np.ndarray, sides: np.ndarray, values: np.ndarray, fewest: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs within each cell that survive pruning; rows come sorted by cell.

    A pair belongs to the first band on which it agrees and is dropped elsewhere.
    In cells made of two blocks (``sides`` 0 and 1; -1 stands for a single block) only pairs across count.
    """
    for distance in range(1, len(cells)):
        left = np.flatnonzero(cells[distance:] == cells[:-distance])
        if not len(left):
            return
        left = left[(sides[left] < 0) | (sides[left] != sides[left + distance])]
        equal = np.zeros(len(left), np.int64)
        for step, least in enumerate(fewest):
            part = slice(step * STEP, (step + 1) * STEP)
            same = values[left, part] == values[left + distance, part]
            equal += same.sum(axis=1)
            whole = same.reshape(len(left), STEP // BAND_VALUES, BAND_VALUES).all(axis=2)
            place = np.arange(part.start // BAND_VALUES, part.stop // BAND_VALUES)
            elsewhere = (whole & (place < bands[left, None])).any(axis=1)
            kept = (equal >= least) & ~elsewhere
            left, equal = left[kept], equal[kept]
        yield left, left + distance


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column(0).to_numpy()
        starts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        if held and held[-1].column(0)[-1].as_py() != cells[0]:
            starts = np.concatenate([[0], starts])
        if len(starts):
            whole = [*held, batch.slice(0, starts[-1])]
            held = []
            if sum(map(len, whole)):
                yield pa.Table.from_batches(whole)
        if len(batch):
            held.append(batch.slice(starts[-1] if len(starts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def _single_cells(table: pa.Table) -> Iterator[pa.Table]:
    """The cells of a sorted table one at a time, small neighbours together up to ``BLOCK_TEXTS`` rows."""
    cells = table.column("cell").to_numpy()
    starts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
    first = 0
    for start, end in zip(starts, starts[1:]):
        if end - first > BLOCK_TEXTS and start > first:
            yield table.slice(first, start - first)
            first = start
    yield table.slice(first)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, VALUES)


def _pairs_of(table: pa.Table, fewest: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cells, bands, sides = (table.column(name).to_numpy() for name in ("cell", "band", "side"))
    return likely_pairs(cells, bands, sides, _matrix(table.column("values")), fewest)


def _similar(table: pa.Table, pairs: Iterator[tuple[np.ndarray, np.ndarray]], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs whose sets are similar enough, each set held as numbers of the fingerprints in the table."""
    sets = [np.frombuffer(s, "<u8") for s in table.column("runs").to_pylist()]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    found = [np.concatenate(x) for x in zip(*pairs)] or [np.zeros(0, np.int64)] * 2
    order = np.argsort(found[0], kind="stable")
    left, right = found[0][order], found[1][order]
    present, marked = np.zeros(len(numbers) + 1, bool), -1
    kept = np.zeros(len(left), bool)
    for place, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        if a != marked:
            if marked >= 0:
                present[sets[marked]] = False
            present[sets[a]] = True
            marked = a
        common = np.count_nonzero(present[sets[b]])
        kept[place] = common + 1e-9 >= threshold * (len(sets[a]) + len(sets[b]) - common)
    return left[kept], right[kept]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows the first row that the pairs connect it with."""
    roots = np.arange(n)
    while True:
        joined = roots.copy()
        np.minimum.at(joined, left, roots[right])
        np.minimum.at(joined, right, roots[left])
        joined = joined[joined]
        if (joined == roots).all():
            return roots
        roots = joined


def _in_cells(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def join_similar(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row the class of similar texts it is connected with, and its number of links.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word runs is at least ``threshold``.
    Texts with equal sets are joined once and count as linked copies.

    Returns the id, ``class_id`` (the least id that links lead to) and ``links``
    (other rows at or above the threshold).  A text of fewer words is one run;
    null texts and texts without words are copies of each other.  Repeated rows
    count each; a null id is never a ``class_id`` if its class has another.
    Other columns are ignored; an empty table gives an empty result.
    """
    fewest = least_matches(threshold, tolerance)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            digests, values, sizes = [], [], []
            for text in batch.column(1).to_pylist():
                runs = shingles(text or "", words)
                digests.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
                values.append(min_hashes(runs).tobytes())
                sizes.append(len(runs))
            columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(values, pa.binary()), pa.array(sizes, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "digest", "values", "size"])

    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            chosen = np.zeros(len(table), bool)
            for left, right in _pairs_of(table, fewest):
                chosen[left] = chosen[right] = True
            yield from table.filter(pa.array(chosen)).to_batches()

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [shingles(text or "", words).tobytes() for text in batch.column(0).to_pylist()]
            digests = [hashlib.blake2b(r, digest_size=16).digest() for r in runs]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(runs, pa.binary())], names=["digest", "runs"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (part for whole in _whole_cells(batches) for part in _single_cells(whole)):
            left, right = _similar(table, _pairs_of(table, fewest), threshold)
            copies = table.column("copies").to_numpy()
            links = np.bincount(left, copies[right], len(table)) + np.bincount(right, copies[left], len(table))
            found = np.flatnonzero(links)
            digest = table.column("digest").combine_chunks()
            roots = _roots(len(table), left, right)[found]
            columns = [digest.take(pa.array(found)), digest.take(pa.array(roots)), pa.array(links[found].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "root", "links"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(sign, f"id {kind}, digest binary, values binary, size int"))
    texts = materialize(
        signed.groupBy("digest").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("values").alias("values"), F.first("size").alias("size")
        )
    )

    width = 2 * BAND_VALUES
    parts = F.array(*(F.substring("values", 1 + band * width, width) for band in range(BANDS)))
    banded = texts.where("size > 0").select("digest", "size", F.posexplode(parts).alias("band", "part"))
    buckets = banded.groupBy("band", "part").agg(F.count("*").alias("texts"), F.sum("size").alias("held")).where("texts > 1")
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("held") / BLOCK_SHINGLES)).cast("int")
    placed = (
        banded.drop("size").join(buckets.select("band", "part", blocks.alias("blocks")), ["band", "part"])
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "digest",
            F.xxhash64("band", "part", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
            "band",
        )
    )
    candidates = placed.join(texts.select("digest", "values", "copies", "first_id"), "digest")
    candidates = candidates.select("cell", "band", "side", "digest", "values", "copies", "first_id")
    candidates = materialize(_in_cells(candidates).mapInArrow(partnered, candidates.schema))
    chosen = candidates.select(F.col("first_id").alias("id")).distinct()
    spelled = only_ids(rows, chosen, "id").select("text")
    spelled = spelled.mapInArrow(spell_out, "digest binary, runs binary").dropDuplicates(["digest"])
    cells = _in_cells(candidates.drop("first_id").join(spelled, "digest").select("cell", "band", "side", "digest", "values", "copies", "runs"))
    linked = materialize(cells.mapInArrow(link, "digest binary, root binary, links long"))

    groups = connected(linked.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    members = groups.join(texts.select(F.col("digest").alias("node"), "first_id"), "node")
    least = members.groupBy("root").agg(F.min("first_id").alias("least"))
    partners = linked.groupBy(F.col("digest").alias("node")).agg(F.sum("links").alias("partners"))
    joined = members.join(least, "root").join(partners, "node").select(F.col("node").alias("digest"), "least", "partners")
    classes = texts.join(joined, "digest", "left").select(
        "digest",
        F.coalesce("least", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"),
    )
    members = join_groups(signed.select("id", "digest", run_number("id").alias("run")), classes, ["digest"])
    return members.select(F.col("id").alias(id_column), "class_id", "links")


def keep_one_of_similar(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id stands for its class, with all their columns.

    Takes the options of :func:`join_similar`.  Rows that repeat an id stay or go together.
    """
    joined = materialize(join_similar(docs, id_column=id_column, **options).select(F.col(id_column).alias("id"), "class_id"))
    stays = F.max(F.col("id").eqNullSafe(F.col("class_id")))
    dropped = joined.groupBy("id").agg(stays.alias("stays")).where("not stays").select("id")
    return drop_ids(docs, dropped, id_column)

"""Token ids of a corpus in files that give direct access to any token.

Ids are cut into chunks of eight bits.  Level 0 holds the lowest chunk of every
id, one bit each says whether the id goes on, and the next level holds a chunk
for those that do.  A directory of running bit counts turns a position on one
level into the position on the next, so a single id is read with a few array
look-ups and no block is ever decoded.  Small ids, which are the frequent ones,
take one byte.

A store is a folder of Parquet files, one row per document.  Spark writes them
to any file system it can reach, and a task that is lost and run again leaves
no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quasimask.llm.word_cache import balanced, id_encoder

BATCH_CHARACTERS = 500_000
RANK_BITS = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())])
LEVELS_SQL = "array<struct<chunks:binary,goes_on:binary,ranks:binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids`` (unsigned 32-bit integers), lowest chunk first."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        higher = rest >> 8
        more = higher > 0
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.zeros(0, int)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]) if len(ones) else ones
        levels.append(
            {"chunks": rest.astype(np.uint8).tobytes(), "goes_on": bits.tobytes(), "ranks": ranks.astype("<u4").tobytes()}
        )
        rest = higher[more]
        if not len(rest):
            return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of packed ``levels``."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(low), bitorder="little").view(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at ``position``, read without decoding its neighbours."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][position] << shift
        byte, bit = divmod(position, 8)
        if not level["goes_on"][byte] >> bit & 1:
            break
        block = position // RANK_BITS
        before = int.from_bytes(level["goes_on"][block * RANK_BITS // 8 : byte], "little").bit_count()
        before += (level["goes_on"][byte] & (1 << bit) - 1).bit_count()
        position = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before
        shift += 8
    return value


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``id_column``.

    The rows are range-partitioned and sorted by id before they are encoded,
    so every text is encoded once and each task writes one run of the order.
    A null text counts as empty and holds ``end_id`` alone.  Null ids come
    first; rows with equal ids follow each other by text.  An empty table
    gives an empty store.  ``tokenizer`` is the path of a byte-level
    ``tokenizers`` file on every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer, True)
        end = np.array([end_id], "<u4").tobytes()
        start = 0
        for batch in batches:
            parts: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            for group in balanced(batch.column(1).to_pylist(), BATCH_CHARACTERS):
                for (row, _), values in zip(group, encoder.values([part for _, part in group])):
                    parts[row].append(b"".join(values))
            starts, counts, levels = [], [], []
            for row in parts:
                ids = np.frombuffer(b"".join([*row, end]), "<u4")
                starts.append(start)
                counts.append(len(ids))
                levels.append(pack(ids))
                start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(levels, pa.list_(LEVEL))],
                names=["id", "run", "run_start", "n_tokens", "levels"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    kind = rows.schema["id"].dataType.simpleString()
    ordered.withColumn("run", F.spark_partition_id()).mapInArrow(
        encode, f"id {kind}, run int, run_start long, n_tokens long, levels {LEVELS_SQL}"
    ).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``levels``.

    Each file run carries its own starts; the offset of a run is the sum of the
    runs before it, taken from one small row per run.  There are as many runs as
    tasks wrote the store, so every task can get all of these rows.
    """
    stored = spark.read.parquet(path)
    runs = stored.groupBy("run").agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = runs.select("run", before.alias("offset"))
    return stored.join(F.broadcast(offsets), "run").select(
        "id", (F.col("offset") + F.col("run_start")).alias("start"), "n_tokens", "levels"
    )


def checksums(store: DataFrame) -> DataFrame:
    """Decode each document of a store: ``id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its ids (little-endian, 32 bits)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(unpack(levels.as_py()).astype("<u4").tobytes()) for levels in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"]
            )

    kind = store.schema["id"].dataType.simpleString()
    return store.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids_crc32 long")


def tokens_at(store: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ids at single positions: ``wanted`` holds ``id`` and ``position`` (from 0 within the document).

    Returns ``id``, ``position`` and ``token``; positions outside the document give null.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                token_at(levels.as_py(), position) if position is not None and 0 <= position < held else None
                for position, held, levels in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], names=["id", "position", "token"])

    kind = store.schema["id"].dataType.simpleString()
    rows = wanted.select("id", F.col("position").cast("long")).join(store.select("id", "n_tokens", "levels"), "id")
    return rows.mapInArrow(look_up, f"id {kind}, position long, token long")

"""SentencePiece ids of whole texts by a streaming Viterbi search, and texts from ids.

A byte-pair model merges neighbouring symbols, best score first.  Its result
can be found from left to right: a sequence of pieces is the model's own
exactly if every two neighbours are what merging their joint text gives.  So
each position of a text has one surviving path, which ends in the one piece
that agrees with the path it continues.  No piece is longer than the model's
longest, so only that many positions can still be continued.  Where the paths
of all of these meet, the ids before are final and leave the window.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CACHE_CHUNKS = 500_000
ROWS_AT_ONCE = 500


class PieceCodec:
    """Encodes and decodes with the vocabulary of a byte-pair SentencePiece model file."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        size = self.processor.get_piece_size()
        special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte, self.processor.is_unused)
        normal = [i for i in range(size) if not any(kind(i) for kind in special)]
        self.ids = {self.processor.id_to_piece(i): i for i in normal}
        self.scores = {self.processor.id_to_piece(i): self.processor.get_score(i) for i in normal}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b""] * size
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.chunk = self._chunk_pattern()
        # By letter: the letters that may follow, and the piece that ends here, if any.
        self.tree: dict[str, list] = {}
        for piece in self.ids:
            below = self.tree
            for letter in piece:
                node = below.setdefault(letter, [{}, None])
                below = node[0]
            node[1] = piece
        self.agreeing: dict[str, dict[str, bool]] = defaultdict(dict)
        self.cache: dict[str, bytes] = {}

    def _chunk_pattern(self) -> re.Pattern:
        """Stretches of text that no piece reaches across."""
        joined = [p for p in self.ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in joined):
            return re.compile(r"(?s).+")
        letters = re.escape("".join(sorted(set("".join(joined)) - {SPACE})))
        return re.compile(rf"(?s){SPACE}*[{letters}]+|{SPACE}+|.")

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours first, leftmost at a tie."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def agree(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives these two; an empty ``left`` stands for the start."""
        return self.merge(left + right) == ([left, right] if left else [right])

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` in order, from a window of positions that can still be continued.

        ``last`` holds the last piece of the path that ends at each position.
        """
        last, done = {0: ""}, 0
        for start, letter in enumerate(text):
            agreeing = self.agreeing[last[start]]
            node, end = self.tree.get(letter), start + 1
            if end not in last and (node is None or node[1] is None):
                last[end] = letter
            while node is not None:
                piece = node[1]
                if piece is not None and end not in last:
                    agrees = agreeing.get(piece)
                    if agrees is None:
                        agrees = agreeing[piece] = self.agree(last[start], piece)
                    if agrees:
                        last[end] = piece
                node = node[0].get(text[end]) if end < len(text) else None
                end += 1
            if start + 1 - done >= 4 * self.longest:
                final = self._meeting_point(last, start + 1)
                yield from self._path(last, done, final)
                for position in range(done, final):
                    del last[position]
                done = final
        yield from self._path(last, done, len(text))

    @staticmethod
    def _meeting_point(last: dict[int, str], oldest: int) -> int:
        """The latest position that the paths of all positions from ``oldest`` on share."""
        ahead = {position for position in last if position >= oldest}
        while len(ahead) > 1:
            furthest = max(ahead)
            ahead.remove(furthest)
            ahead.add(furthest - len(last[furthest]))
        return ahead.pop()

    @staticmethod
    def _path(last: dict[int, str], start: int, end: int) -> list[str]:
        found = []
        while end > start:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _chunk_ids(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; those of stretches seen before come from a cache."""
        chunks = self.chunk.findall(self.processor.normalize(text))
        unseen = set(chunks).difference(self.cache)
        if len(self.cache) + len(unseen) > CACHE_CHUNKS:
            self.cache.clear()
            unseen = set(chunks)
        for chunk in unseen:
            self.cache[chunk] = self._chunk_ids(chunk)
        return np.frombuffer(b"".join(map(self.cache.__getitem__, chunks)), np.int32)

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``piece_ids`` of its whole text.

    ``model`` is the path of a byte-pair SentencePiece file on every worker.  The ids are those that
    the SentencePiece library gives, without begin and end ids.  Null and empty
    texts have no ids.  Repeated rows and null ids are returned as they come;
    other columns are ignored; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in _slices(batches):
            ids = [codec.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "piece_ids"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model: str, id_column: str = "doc_id") -> DataFrame:
    """The id, ``piece_ids`` and the ``text`` they stand for.

    Characters that the model's own normalisation changes come back changed;
    ids outside the vocabulary raise an error; null ids count as none.  Repeated
    rows are decoded each; an empty table gives an empty result.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in _slices(batches):
            lists = batch.column(1)
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "piece_ids", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), "piece_ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, piece_ids array<int>, text string").withColumnRenamed("id", id_column)

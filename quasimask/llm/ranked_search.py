"""Ranked search in texts: the best documents for every query, found without scoring most of the others.

The index is kept in shards.  Each holds, for every term, the places and counts of
the documents that have it.  A query searches a shard best first.  An interval of
places has an upper bound: the sum of the largest impact that each of the query's
posting lists has inside it, read from sparse tables of range maxima.  The most
promising intervals are split at the document of largest impact, which is scored,
until no interval left can reach the best documents found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quasimask.session import materialize

SHARD_BYTES = 2**24
SLICE_BYTES = 2**20
GROUP_QUERIES = 1_024
MOST_SPLITS = 512

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

INDEX_SQL = "shard long, term binary, documents long, words long, places binary, counts binary"
INDEX_NAMES = ["shard", "term", "documents", "words", "places", "counts"]


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in lists of bounded length."""
    start = 0
    while start < len(text):
        end = start + SLICE_BYTES
        piece = text[start:end].translate(TERM_BYTES)
        while end < len(text) and piece[-1] != 32:  # the slice must not cut a term
            more = text[end : end + SLICE_BYTES].translate(TERM_BYTES)
            stop = more.find(b" ") + 1 or len(more)
            piece, end = piece + more[:stop], end + stop
        yield piece.split()
        start = end


def index_shard(shard: int, ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """One row for each term, and one without a term that holds the ids and lengths of the documents.

    Documents that share their most frequent term lie side by side, so that
    intervals keep languages and subjects apart.
    """
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    found = []
    for text in texts:
        parts = [np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)) for words in terms_of(text)]
        found.append(np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    lengths = np.array([int(counts.sum()) for _, counts in found])
    leading = np.array([terms[counts.argmax()] if len(terms) else -1 for terms, counts in found])
    order = np.lexsort((lengths, leading))
    order = order[lengths[order] > 0]
    term = np.concatenate([np.zeros(0, np.int64), *(found[i][0] for i in order)])
    times = np.concatenate([np.zeros(0, np.int64), *(found[i][1] for i in order)])
    place = np.repeat(np.arange(len(order)), [len(found[i][0]) for i in order])
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(len(numbers) + 1))
    places, times = place[by_term].astype("<i4"), times[by_term].astype("<i4")
    sums = np.concatenate([[0], np.cumsum(times, dtype=np.int64)])
    spans = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
    rows = [
        np.full(len(numbers) + 1, shard),
        [None, *numbers],
        np.concatenate([[len(order)], np.diff(starts)]),
        np.concatenate([[lengths.sum()], np.diff(sums[starts])]),
        [np.array(ids, dtype="<i8")[order].tobytes(), *(places[a:b].tobytes() for a, b in spans)],
        [lengths[order].astype("<i4").tobytes(), *(times[a:b].tobytes() for a, b in spans)],
    ]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows, kinds)], names=INDEX_NAMES)


def index_batches(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Shards of about ``shard_bytes`` of text from the rows of one task."""
    shards = count(TaskContext.get().partitionId() << 32)
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= shard_bytes:
                yield from index_shard_slices(next(shards), ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield from index_shard_slices(next(shards), ids, texts)


def index_shard_slices(shard: int, ids: list[int], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    rows = index_shard(shard, ids, texts)
    for start in range(0, len(rows), 20_000):
        yield rows.slice(start, 20_000)


def build_text_index(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The stored index of all texts: posting lists by ``shard`` and ``term``, with how many documents and words each counts.

    The row without a term holds the ids and lengths of the shard's documents.
    Null texts, texts without terms and null ids are left out; repeated rows are
    indexed each.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = rows.where("id is not null and text is not null")
    return materialize(rows.mapInArrow(lambda batches: index_batches(batches, shard_bytes), INDEX_SQL))


class ShardSearch:
    """The posting lists of one shard, with the impacts that its documents' lengths give."""

    def __init__(self, rows: pd.DataFrame, documents: int, words: int):
        heads = rows["term"].isna()
        head = rows[heads].iloc[0]
        self.ids = np.frombuffer(head["places"], dtype="<i8")
        lengths = np.frombuffer(head["counts"], dtype="<i4").astype(np.int64)
        self.damping = 25 + (75 * lengths * documents) // words
        self.lists = {row.term: (row.places, row.counts) for row in rows[~heads].itertuples()}

    def postings(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        places, counts = (np.frombuffer(data, dtype="<i4").astype(np.int64) for data in self.lists[term])
        return places, (1_000_000_000 * counts) // (1_000 * counts + 8 * self.damping[places])

    def best(self, terms: list[bytes], weights: list[int], wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``wanted`` best documents; ``weights`` holds a term's weight times its repeats."""
        held = [(*self.postings(term), weight) for term, weight in zip(terms, weights) if term in self.lists and weight]
        if not held:
            return self.ids[:0], self.ids[:0]
        width = len(self.ids) + 1
        shift = np.arange(len(held)) * width
        weight = np.array([weight for _, _, weight in held])
        # The lists lie side by side.  A value holds the impact and, below it, its position, so that a maximum tells its place.
        flat = np.concatenate([places + start for (places, _, _), start in zip(held, shift)])
        values = np.concatenate([impacts for _, impacts, _ in held]) << 32 | np.arange(len(flat))
        tables = [values]
        while (step := 1 << (len(tables) - 1)) * 2 <= max(len(places) for places, _, _ in held):
            last = tables[-1]
            tables.append(np.concatenate([np.maximum(last[:-step], last[step:]), last[-step:]]))
        table, length = np.concatenate(tables), len(flat)

        def bound(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Upper bound of the scores between two positions in each list, and the place of the largest single impact."""
            level = np.frexp(np.maximum(end - first, 1))[1] - 1
            top = np.maximum(table[level * length + np.minimum(first, length - 1)], table[level * length + np.maximum(end - (1 << level), 0)])
            top[end <= first] = 0
            part = (top >> 32) * weight
            most = part.argmax(axis=1)
            at = np.take_along_axis(top, most[:, None], axis=1)[:, 0] & 0xFFFFFFFF
            return part.sum(axis=1), flat[at] - shift[most]

        # An interval is kept as its positions in every list; without postings left its bound is 0, and it goes.
        first = np.searchsorted(flat, shift)[None]
        end = np.searchsorted(flat, shift + width)[None]
        most, middle = bound(first, end)
        found, scores, least, splits = middle[:0], most[:0], 1, 1
        while len(first):
            rest = np.ones(len(most), dtype=bool)
            rest[np.argpartition(-most, splits)[:splits] if len(most) > splits else slice(None)] = False
            place = middle[~rest]
            at = np.searchsorted(flat, place[:, None] + shift)
            near = np.minimum(at, length - 1)
            hit = flat[near] == place[:, None] + shift
            found = np.concatenate([found, place])
            scores = np.concatenate([scores, (np.where(hit, values[near] >> 32, 0) * weight).sum(axis=1)])
            if len(scores) > wanted:
                best = np.lexsort((self.ids[found], -scores))[:wanted]
                found, scores = found[best], scores[best]
            if len(scores) == wanted:
                least = max(1, scores.min())
            new_first, new_end = np.concatenate([first[~rest], at + hit]), np.concatenate([at, end[~rest]])
            new_most, new_middle = bound(new_first, new_end)
            held_back, hopeful = rest & (most >= least), new_most >= least
            first = np.concatenate([first[held_back], new_first[hopeful]])
            end = np.concatenate([end[held_back], new_end[hopeful]])
            most, middle = np.concatenate([most[held_back], new_most[hopeful]]), np.concatenate([middle[held_back], new_middle[hopeful]])
            splits = min(2 * splits, MOST_SPLITS)
        return self.ids[found[scores > 0]], scores[scores > 0]


def search_texts(
    index: DataFrame, queries: DataFrame, wanted: int = 10, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``wanted`` best documents of an index from :func:`build_text_index` for the text of every query.

    With N documents that hold a term, L terms in all, and a document of n terms,
    ``m = 25 + 75 * n * N div L``.  A term that the document holds ``tf`` times, and
    ``df`` documents hold, adds ``floor(1000 * ln((2N + 2) / (2df + 1)))`` times
    ``10**9 * tf div (1000 * tf + 8 * m)`` for each time that the query has it.

    Returns the query's id, ``rank`` (from 1), ``doc_id`` and ``score`` (long),
    for scores above 0; equal scores go by id.  Queries without an id, or without
    a term that occurs, get no rows.  Of queries that repeat an id, the least text counts.
    Other columns are ignored; an empty index or table gives an empty result.
    """
    query_kind = dict(queries.dtypes)[id_column]
    heads, lists = index.where("term is null"), index.where("term is not null")
    total = heads.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    documents, words = total["documents"], total["words"]

    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [term for part in terms_of(bytes(text)) for term in part])

    texts = queries.select(F.col(id_column).alias("query"), F.col(text_column).cast("binary").alias("text"))
    texts = texts.where("query is not null and text is not null").groupBy("query").agg(F.min("text").alias("text"))
    terms = texts.select("query", F.explode(F.pandas_udf(split, "array<binary>")("text")).alias("term"))
    terms = materialize(terms.groupBy("query", "term").agg(F.count("*").alias("times")))
    asked = terms.select("term").distinct()
    spread = lists.select("term", "documents").join(asked, "term").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    groups = max(1, -(-terms.select("query").distinct().count() // GROUP_QUERIES))
    weighted = materialize(
        terms.join(spread, "term").select("query", "term", weight.cast("long").alias("weight"), F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("part"))
    )
    searches = weighted.groupBy("part", "query").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    everywhere = heads.select("shard", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    postings = lists.join(weighted.select("term", "part").distinct(), "term").select("shard", "part", "term", "places", "counts")
    postings = postings.unionByName(heads.join(everywhere, "shard").select("shard", "part", "term", "places", "counts"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": asking["query"][:0], "doc_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})]
        if len(asking) and len(held):
            shard = ShardSearch(held, documents, words)
            for query, parts in zip(asking["query"], asking["terms"]):
                ids, scores = shard.best([bytes(part["term"]) for part in parts], [part["weight"] for part in parts], wanted)
                found.append(pd.DataFrame({"query": query, "doc_id": ids, "score": scores}))
        return pd.concat(found, ignore_index=True)

    keys = ["shard", "part"]
    found = (
        everywhere.join(searches, "part").groupBy(keys).cogroup(postings.toDF(*postings.columns).groupBy(keys))
        .applyInPandas(lambda asking, held: search(asking, held), f"query {query_kind}, doc_id long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.select(F.col("query").alias(id_column), "rank", "doc_id", "score")

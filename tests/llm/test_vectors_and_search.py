"""Ranked search, hard negatives and near copies of vectors against brute force on small made-up rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quasimask.llm import hard_negatives as H
from quasimask.llm import ranked_search as R
from quasimask.llm import vector_copies as V

# Rows that take no part: null, empty, zero, non-finite, null component, other length.
ODD_VECTORS = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0]]
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int, id long, run int, part int"


def vector_table(spark, rows):
    """Rows of (id, vector, label); the last columns only have names that the operators use too."""
    return spark.createDataFrame([(i, v, label, 5, 6, 7) for i, v, label in rows], VECTOR_SCHEMA).repartition(3)


def clustered(count, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 8))
    vectors = centres[rng.integers(0, 12, count)] + 0.12 * rng.standard_normal((count, 8))
    vectors[5:15] = vectors[4]
    return vectors.astype("f4").astype("f8"), rng.integers(0, 3, count)


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = H.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_box():
    rng = np.random.default_rng(1)
    box, asked = rng.standard_normal((40, 6)), rng.standard_normal((9, 6))
    low, high = H.bounds(asked, box.min(axis=0)[None], box.max(axis=0)[None])
    scores = asked @ box.T
    assert (low <= scores.min(axis=1)[:, None]).all() and (scores.max(axis=1)[:, None] <= high).all()


@pytest.mark.parametrize("block_rows", [512, 8])
def test_hard_negatives_against_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(H, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(H, "SHARD_BLOCKS", 8)
    vectors, labels = clustered(300, 2)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(900 + i, v, 1) for i, v in enumerate(ODD_VECTORS)] + [(990, [1.0] * 8, None), (None, [1.0] * 8, 1), rows[0]]
    found = H.mine_hard_negatives(vector_table(spark, rows), F.col("vec_id") % 10 == 0, positives=4, negatives=2)
    steps, want = np.floor(256 * vectors), set()
    for anchor in range(0, 300, 10):
        scores = steps @ steps[anchor]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:4]:
            inside = [i for i in order if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            want |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(inside[:2], 1)}
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == want and want


def test_blocks_out_of_reach_are_not_read():
    def box(centre):
        return [(np.array(centre, "<f8") + d).tobytes() for d in (-0.5, 0.5)]

    far = [box([10, 0]), box([9, 0]), box([-10, 0]), box([0, 5])]
    blocks = np.array([("a", 9), ("a", 9), ("a", 9), ("b", 9)], dtype=object)
    held = H.pd.DataFrame({"label": blocks[:, 0], "n": blocks[:, 1].astype(int), "least": [b[0] for b in far], "most": [b[1] for b in far]})
    asked = H.pd.DataFrame({"label": ["a"], "same": [True], "low": [-np.inf], "high": [np.inf], "point": [np.array([1.0, 0.0]).tobytes()]})
    assert H.must_read(asked, held, 2, 3).tolist() == [[True, True, False, False]]


@pytest.mark.parametrize("cell_rows, tile_rows", [(4096, 4096), (4, 16)])
def test_near_copies_against_brute_force(spark, monkeypatch, cell_rows, tile_rows):
    monkeypatch.setattr(V, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(V, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(V, "TILE_VISITS", 2 * tile_rows)
    vectors, labels = clustered(260, 3)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(900 + i, v, 1) for i, v in enumerate(ODD_VECTORS)] + [(990, vectors[0].tolist(), None)]
    found = {r.vec_id: r for r in V.near_copies(vector_table(spark, rows), least=0.98).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    roots = np.arange(260)
    for _ in range(260):
        roots = np.array([roots[line].min() for line in linked])
    assert len(found) == len(rows) and linked.sum() > 600
    for i in range(260):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum() - 1, roots[i], roots[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 900)


def test_vector_operators_on_empty_and_unusable_tables(spark):
    for rows in ([], [(i, v, 1) for i, v in enumerate(ODD_VECTORS[:6])]):
        table = vector_table(spark, rows)
        assert H.mine_hard_negatives(table, F.lit(True)).count() == 0
        assert V.near_copies(table).where("kept and n_links = 0").count() == len(rows)


def brute_force_ranks(texts, queries, wanted):
    fold = {ord(a): ord(a) + 32 for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold)))

    docs = [(i, terms(text)) for i, text in texts if terms(text)]
    words, spread, found = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c), set()
    for query, text in queries:
        scores = defaultdict(int)
        for i, counts in docs:
            damping = 25 + (75 * sum(counts.values()) * len(docs)) // words
            for term, times in terms(text).items():
                if term in counts:
                    weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * spread[term] + 1)))
                    scores[i] += times * weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * damping))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:wanted]
        found |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


def test_terms_of_long_texts_are_not_cut(monkeypatch):
    text = ("Abc-d\u00e9f " * 9 + "X" * 70 + "!" * 40 + "y").encode()
    whole = [term for part in R.terms_of(text) for term in part]
    monkeypatch.setattr(R, "SLICE_BYTES", 16)
    assert whole == [term for part in R.terms_of(text) for term in part] == [b"abc", "d\u00e9f".encode()] * 9 + [b"x" * 70, b"y"]


@pytest.mark.parametrize("shard_bytes", [2**24, 600])
def test_ranked_search_against_brute_force(spark, corpus, shard_bytes):
    rng = np.random.default_rng(4)
    words = [f"W{i}" for i in range(40)] + ["é", "_", "x-y", " ", "no break"]
    texts = [(i, " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(200)]
    texts += [(300, None), (301, ""), (302, "-- !"), (303, "w1" * 50 + " w2"), (304, texts[0][1]), (305, texts[0][1])]
    queries = [(i, " ".join(rng.choice(words, 6))) for i in range(12)] + [(20, None), (21, "unheard"), (22, "w1 W1 w1")]
    index = R.build_text_index(corpus([(i, text, "en", "s") for i, text in texts]), shard_bytes=shard_bytes)
    found = R.search_texts(index, spark.createDataFrame(queries, "item_id long, text string"), wanted=5)
    assert {tuple(r) for r in found.collect()} == brute_force_ranks(texts, queries, 5)


def test_ranked_search_on_empty_tables(spark, corpus):
    asked = spark.createDataFrame([(1, "roads")], "item_id long, text string")
    assert R.search_texts(R.build_text_index(corpus([])), asked).count() == 0
    assert R.search_texts(R.build_text_index(corpus([(1, "roads", "en", "s")])), asked.limit(0)).count() == 0

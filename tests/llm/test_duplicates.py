"""Exact and near copies against brute force over small texts."""

import hashlib
import random
from itertools import combinations

from quasimask.llm.exact_dedup import drop_copies, exact_copies
from quasimask.llm.ngram_join import join_similar, keep_one_of_similar, least_matches

LONG = "word " * 30_000
TEXTS = [None, "", "", "Same Text", "same text", "SAME TEXT", "É", "é", LONG, LONG.upper(), "other\n", "other"]


def test_exact_copies(corpus):
    rows = [(i, text, "en", "s") for i, text in enumerate(TEXTS)]
    groups = {}
    for i, text in enumerate(TEXTS):
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(plain, []).append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(plain.encode()).hexdigest())
        for plain, ids in groups.items()
        for i in ids
    }
    docs = corpus(rows)
    assert {tuple(r) for r in exact_copies(docs).collect()} == want
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}
    assert exact_copies(docs.limit(0)).count() == 0


def _sets(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similarity_join_finds_every_link(corpus):
    draw = random.Random(3)
    texts = [None, "", "one two", "One  TWO", "one two three", LONG]
    for _ in range(12):
        base = [str(draw.randrange(1000)) for _ in range(draw.choice([12, 60, 200]))]
        for _ in range(5):
            changed = list(base)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    sets = [_sets(text) for text in texts]
    group, links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = corpus([(i, text, "en", "s") for i, text in enumerate(texts)])
    assert {tuple(r) for r in join_similar(docs).collect()} == set(zip(range(len(texts)), group, links))
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert join_similar(docs.limit(0)).count() == 0


def test_fewer_matches_are_needed_for_a_lower_threshold():
    high, low = least_matches(0.8, 1e-5), least_matches(0.5, 1e-5)
    assert high == sorted(high) and all(a > b for a, b in zip(high, low))

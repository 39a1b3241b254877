"""The corpus jobs on whole tables with odd rows, against versions written row by row."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quasimask.llm import jobs
from quasimask.llm.exact_dedup import drop_copies
from quasimask.llm.ngram_join import keep_one_of_similar
from quasimask.llm.source_mix import repeat_to_mix
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return jobs.table(spark, folder, "documents").collect()


def test_mix_of_sources_comes_near_its_targets(spark, folder, docs):
    rows = {r.doc_id: r for r in jobs.source_mixture(spark, folder).collect()}
    sizes, taken = Counter(), Counter()
    for d in docs:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        assert rows[d.doc_id].size == words and rows[d.doc_id].taken in (0, words, 2 * words)
        sizes[d.source] += words
        taken[d.source] += rows[d.doc_id].taken
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, goal, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        level = (goal - sum(full.values())) / max(1, sum(weights[s] for s in open_))
        over = [s for s in open_ if level * weights[s] > 2 * sizes[s]]
        if not over:
            break
        full |= {s: 2 * sizes[s] for s in over}
    for d in docs:
        target = full.get(d.source, level * weights[d.source])
        assert rows[d.doc_id].source_size == sizes[d.source] and abs(rows[d.doc_id].target - target) <= 1e-6 * target
        assert abs(taken[d.source] - target) <= 0.02 * target + 5


def test_equal_texts(spark, folder, docs):
    groups = defaultdict(list)
    for d in docs:
        groups[(d.text or "").translate(LOWER)].append(d.doc_id)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in jobs.text_copies(spark, folder).collect()} == want


def test_secret_spans(spark, folder, docs):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24),
    }
    found = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    for d in docs:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, d.text or "", re.ASCII) if len(m[group]) >= least
        ]
        row, base = found[d.doc_id], [s for _, _, s in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(order == i for _, order, _ in spans) for i in range(3))
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) | {""}


def test_token_counts_and_store_equal_the_library(spark, folder, docs):
    def encoder(name):
        tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    count, ids = encoder("word_bpe_49k.json"), encoder("byte_bpe_50k.json")
    counted = {r.doc_id: tuple(r)[1:] for r in jobs.token_counts(spark, folder).collect()}
    stored = {r.doc_id: tuple(r)[1:] for r in jobs.token_file_digests(spark, folder).collect()}
    start = 0
    for d in sorted(docs, key=lambda d: d.doc_id):
        n = len(count(d.text))
        assert counted[d.doc_id] == (len((d.text or "").encode()), n, n > 2048)
        own = [*ids(d.text), 0]
        assert stored[d.doc_id] == (start, len(own), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)))
        start += len(own)


def test_held_out_accuracy(spark, folder, docs):
    lang = {d.doc_id: d.lang for d in docs}
    found = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in found)
    assert sum(r.lang_pred == lang[r.doc_id] for r in found) >= 0.97 * len(found)
    toxic = {r.doc_id: r.toxic for r in jobs.table(spark, folder, "labels").collect()}
    scored = [r for r in jobs.toxicity_scores(spark, folder).collect() if r.held_out and toxic.get(r.doc_id) is not None]
    assert sum(r.predicted == toxic[r.doc_id] for r in scored) >= 0.95 * len(scored)


def test_column_names_of_a_table_do_not_matter(spark, folder):
    names = ["word", "marks", "wanted_id", "dropped_id", "known", "taken_id", "times", "number", "_word", "_bit", "id", "run", "Word_"]
    table = jobs.table(spark, folder, "documents").limit(150)
    named = table.withColumns({name: F.lit(f"own {name}") for name in names[:-1]})
    for operator in (drop_copies, keep_one_of_similar, repeat_to_mix):
        kept = operator(named)
        assert kept.columns == named.columns
        assert kept.select(*names[:-1]).distinct().collect() == [tuple(f"own {name}" for name in names[:-1])]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    encoded = corpus_pipeline.run(spark, folder)
    ids = [r.doc_id for r in encoded.collect()]
    known = {r.doc_id for r in jobs.table(spark, folder, "documents").collect()}
    assert set(ids) <= known and len(set(ids)) > len(known) / 4 and max(Counter(ids).values()) <= 2

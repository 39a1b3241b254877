"""Toxicity, language, secrets, source mix and vector search on small made-up tables."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quasimask.llm.language_id import learn_languages, predict_languages
from quasimask.llm.nearest import nearest_neighbours
from quasimask.llm.secret_scan import scan_secrets
from quasimask.llm.source_mix import mix_sources, repeat_to_mix
from quasimask.llm.toxicity import keep_clean, learn_toxicity, score_toxicity

PLAIN = "the meeting about roads and water starts soon with some people from our old town".split()


def test_disguised_words_are_scored_like_plain_ones(spark, corpus):
    # "zorgle" is a made-up insult that marks the toxic texts of this test.
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(PLAIN, k=12) + ["zorgle"] * (i % 4 == 0) + draw.choices(PLAIN, k=3)), "en", "s") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(corpus(rows), labels, F.col("doc_id") < 150)
    tried = [None, "", "roads and water", "you zorgle", "you Z0rgl3!", "you zorrrrgle", "you z o r g l e", "you z.o.r.g.l.e now", "aaa " * 20_000]
    docs = corpus([(i, text, "en", "s") for i, text in enumerate(tried)])
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert [scores[i] >= 0.5 for i in range(len(tried))] == [False] * 3 + [True] * 5 + [False]
    kept = keep_clean(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 8}


def found_disguised(spark, corpus, tried):
    """Which texts count as toxic after learning from texts that "strogat", an insult made up for the tests, marks as toxic."""
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(PLAIN, k=15) + ["strogat"] * (i % 4 == 0)), "en", "s") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(corpus(rows), labels, F.lit(True))
    scores = score_toxicity(corpus([(i, text, "en", "s") for i, text in enumerate(tried)]), model)
    return {tried[r.doc_id] for r in scores.collect() if r.score >= 0.5}


def test_look_alikes_at_the_ends_of_words(spark, corpus):
    toxic = ["you $trogat", "you stroga+", "you $troga+", "($trogat)"]
    assert found_disguised(spark, corpus, [*toxic, "$ome people+", "(water)"]) == set(toxic)


def test_words_in_several_pieces(spark, corpus):
    toxic = [
        "such a s t r o g a t idea", "s t r o g a t s t r o g a t", "s t r 0 g @ t", "you stro gat", "so s.t.r.o.g.a.t, people", "roads/strogat",
    ]
    clean = ["s o m e r o a d s", "s t r o n g a t town", "stro people gat"]
    assert found_disguised(spark, corpus, [*toxic, *clean]) == set(toxic)


def test_disguises_of_any_length(spark, corpus):
    toxic = ["you str" + "o" * 60 + "gat", "you s" + "*" * 90 + "trogat"]
    assert found_disguised(spark, corpus, [*toxic, "r" + "o" * 60 + "ads"]) == set(toxic)


def test_letters_are_learned_from_all_texts(spark, corpus):
    # "strogat" is an insult made up for the tests; the last text has no label.
    rows = [(i, f"{PLAIN[i % 9]} {PLAIN[i % 7]}" + " strogat" * (i % 2), "en", "s") for i in range(80)] + [(80, "tagrost", "en", "s")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = learn_toxicity(corpus(rows), labels, F.lit(True), most_documents=60)
    assert "strogat" in model.evidence and {"^ta", "agr", "ost", "st$"} <= set(model.letters)


def test_languages(corpus):
    words = {"en": "the house with this water and those trees", "de": "das haus mit diesem wasser und jenen bäumen"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=9)), lang, "s") for i in range(60) for lang in words]
    model = learn_languages(corpus(rows), F.col("lang"))
    tried = {0: None, 1: "12 !", 2: "THIS HOUSE", 3: "wasserhaus", 4: "with those"}
    got = {r.doc_id: r.lang_pred for r in predict_languages(corpus([(i, t, None, "s") for i, t in tried.items()]), model).collect()}
    assert got == {0: "und", 1: "und", 2: "en", 3: "de", 4: "en"}


def test_rare_languages_are_learned_beside_large_ones(corpus):
    draw = random.Random(5)
    large = [(i, " ".join(f"{a}{b}" for a, b in zip(draw.choices(PLAIN, k=9), draw.choices(PLAIN, k=9))), "en", "s") for i in range(3000)]
    rare = [(3000 + i, "talo ja vesi sekä nuo puut", "fi", "s") for i in range(12)]
    model = learn_languages(corpus(large + rare), F.col("lang"), most_documents=20)
    got = predict_languages(corpus([(0, "vesi ja talo", None, "s"), (1, "the water meeting", None, "s")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "fi", 1: "en"}


def test_secrets_that_many_repositories_hold_are_examples(spark):
    # Made-up credentials: one owner copies the first into four documents, the second into two.
    values = ["hunter2hunter2"] * 4 + ["other9other9"] * 2
    rows = [(i, f"password = {value}", "a") for i, value in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [(s.repositories, s.live) for s in r.secrets] for r in scan_secrets(docs, most_repositories=3).collect()}
    assert found == {i: [(4, False)] if i < 4 else [(2, True)] for i in range(6)}


def test_secrets_that_many_owners_hold_are_examples(corpus):
    # Keys made up for the test.
    shared, own = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "Q7X2" * 4
    rows = [(i, f"id {shared}", "en", f"s{i}") for i in range(5)] + [(9, f'api_key = "{own}"', "en", "s1"), (10, None, "en", None)]
    found = {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.live) for s in r.secrets] for r in scan_secrets(corpus(rows)).collect()}
    assert found[0] == [("access", 3, 23, 5, False)] and found[10] == []
    assert found[9] == [("assign", 0, 31, 1, True), ("access", 11, 31, 1, True)]


def test_mix_meets_targets(corpus):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randrange(1, 60), "en", draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = corpus([*rows, (1000, None, "en", "a"), (1001, "", "en", "z")])
    mixed = {r.doc_id: r for r in mix_sources(docs).collect()}
    taken, targets, sizes = Counter(), {}, Counter()
    for i, text, _, source in rows:
        assert mixed[i].size == len(text.split()) and mixed[i].taken in (0, mixed[i].size, 2 * mixed[i].size)
        taken[source] += mixed[i].taken
        sizes[source] += mixed[i].size
        targets[source] = mixed[i].target
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(targets[s] <= 2 * sizes[s] and abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert mixed[1000].taken == mixed[1001].taken == 0
    repeated = repeat_to_mix(docs)
    assert repeated.columns == docs.columns
    assert Counter(r.doc_id for r in repeated.collect()) == +Counter({i: r.copies for i, r in mixed.items() if r.size})


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((400, 16)).astype("f4")
    vectors[50:60] = vectors[40]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<float>")
    found, share = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).toPandas(), []
    for query in range(0, 400, 20):
        scores = vectors.astype("f8") @ vectors[query].astype("f8")
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:5]
        mine = found[found.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(mine.score, scores[mine.vec_id])
        share.append(len(set(best) & set(mine.vec_id)) / 5)
    assert np.mean(share) >= 0.9 and set(found.vec_id) < set(range(400))
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0

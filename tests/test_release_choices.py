"""Releases with chosen columns and levels, comparisons and disclosure measures against row-by-row versions."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quasimask import jobs
from quasimask.functions.column_rules import KEEP, ColumnRule, category_rule, date_rule, path_rule
from quasimask.functions.hierarchies import OFFICIAL_CATEGORIES
from quasimask.operators import disclosure as D
from quasimask.plans.chosen_release import best_levels_release, release_columns
from tests.compare import rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def released(spark, folder):
    """The k=4, l=3 local release, stored once for the measures that start from it."""
    return jobs.materialize(jobs.local_release(spark, folder))


def place(value, level, root="CE"):
    if value is None:
        return root
    return {0: value, 1: f"{(value.split('/') + [''])[1]}/{root}" if "/" in value else root, 2: root}[level]


def date(value, level):
    parts = (value or "").split("/")
    if value is None or (level and len(parts) < 3):
        return "*"
    return {0: value, 1: "/".join(parts[1:3]), 2: parts[2] if level else None}[level]


def category(value):
    return value if value in OFFICIAL_CATEGORIES else "Sem informação"


def best_levels(rows, k):
    """Score, rows kept and kept classes of every level pair, row by row."""
    found = {}
    for a in range(3):
        for b in range(3):
            classes = Counter((place(r.location, a), date(r.birth_date, b), category(r.race_color)) for r in rows)
            kept = {c: n for c, n in classes.items() if n >= k}
            found[a, b] = (sum(n * (18 - 2 * a - 2 * b - 3 * (c[2] == "Sem informação")) for c, n in kept.items()), sum(kept.values()), kept)
    return found


def test_best_levels_against_row_by_row(spark, folder):
    records = jobs.records(spark, folder)
    found = best_levels(records.collect(), 4)
    rows, scores = best_levels_release(records, 4)
    assert {(r.location_level, r.date_level): (r.score, r.rows_kept) for r in scores.collect()} == {p: v[:2] for p, v in found.items()}
    best = min(found, key=lambda p: (-found[p][0], p))
    assert Counter(rows.select("location", "birth_date", "race_color", "location_level", "date_level").collect()) == Counter(
        {(*c, *best): n for c, n in found[best][2].items()}
    )


def test_levels_with_equal_scores_and_without_rows(spark):
    schema = "case_id int, name string, national_id string, location string, birth_date string, race_color string"
    # Four rows that agree in everything but the day: month level keeps them, and so does a coarser place at a lower score.
    same = spark.createDataFrame([(i, "n", "1", "CE", f"0{i}/01/1990", "PARDA") for i in range(1, 5)], schema)
    rows, _ = best_levels_release(same, 4)
    assert {(r.location_level, r.date_level, r.birth_date) for r in rows.collect()} == {(0, 1, "01/1990")}
    # Nothing is kept at any level: all scores are 0, and the lowest levels win.
    rows, scores = best_levels_release(same.limit(3), 4)
    assert rows.count() == 0 and {r.score for r in scores.collect()} == {0}


def test_release_of_any_columns(spark, folder):
    records = jobs.records(spark, folder)
    rules = {"location": path_rule(1, "BR"), "birth_date": date_rule(2), "outcome": category_rule("RECUPERADO", "OBITO"), "sex": KEEP}
    found = release_columns(records, 4, rules)

    def key(r):
        return place(r.location, 1, "BR"), date(r.birth_date, 2), r.outcome if r.outcome in ("RECUPERADO", "OBITO") else "Sem informação", r.sex

    rows = records.collect()
    sizes = Counter(key(r) for r in rows if r.sex is not None)
    want = Counter((r.case_id, "*", *key(r), r.race_color) for r in rows if sizes[key(r)] >= 4)
    assert found.columns == records.columns
    assert Counter(map(tuple, found.select("case_id", "name", *rules, "race_color").collect())) == want
    turned = release_columns(records, 4, dict(reversed(rules.items())))
    assert Counter(rows_of(turned)) == Counter(rows_of(found))
    with pytest.raises(ValueError):
        ColumnRule("colour").apply(F.col("sex"))


def test_comparison_against_row_by_row(spark, folder):
    total = jobs.records(spark, folder).count()
    compared = {(r.k, r.l, r.method): r for r in jobs.compare_releases(spark, folder).collect()}
    assert len(compared) == 12
    for method, rows in (("local", jobs.local_release(spark, folder)), ("global", jobs.global_release(spark, folder))):
        classes = defaultdict(list)
        for r in rows.select("location", "birth_date", "race_color").collect():
            classes[r.location, r.birth_date].append(r.race_color)
        sizes, spread = {c: len(v) for c, v in classes.items()}, {c: len(set(v)) for c, v in classes.items()}
        kept, row = sum(sizes.values()), compared[4, 3, method]
        assert row[3:] == (
            kept, total - kept, len(classes), min(sizes.values()), min(spread.values()), sum(sizes[c] for c in classes if spread[c] < 3),
            min(sizes.values()) >= 4, min(spread.values()) >= 3, sum(n * n for n in sizes.values()) + (total - kept) * total,
        )


def commonest(values):
    counts = Counter(values)
    return min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None


def test_guesses_by_fold_against_row_by_row(released):
    rows = [((r.location, r.birth_date), r.race_color, r.case_id % 5) for r in released.collect()]
    found = {r.fold: r for r in D.guessed_by_fold(released).collect()}
    for fold in range(5):
        train, test = [r for r in rows if r[2] != fold], [r for r in rows if r[2] == fold]
        classes = defaultdict(list)
        for key, value, _ in train:
            classes[key].append(value)
        guess, overall = {key: commonest(values) for key, values in classes.items()}, commonest(r[1] for r in train)
        correct, base = sum(guess.get(key, overall) == value for key, value, _ in test), sum(value == overall for _, value, _ in test)
        assert found[fold] == (fold, len(train), len(test), correct, base, correct / len(test), base / len(test))


def test_guesses_without_training_rows_are_wrong(spark):
    rows = spark.createDataFrame([(5, "a", "b", "x"), (-5, "a", "b", "x")], "case_id long, location string, birth_date string, race_color string")
    assert [tuple(r) for r in D.guessed_by_fold(rows).collect()] == [(0, 0, 2, 0, 0, 0.0, 0.0)]


def test_class_disclosure_against_row_by_row(spark, folder, released):
    people = spark.read.parquet(f"{folder}/case_people.parquet")
    person = {r.case_id: r.person_id for r in people.collect()}
    classes, everyone = defaultdict(list), Counter()
    for r in released.collect():
        classes[r.location, r.birth_date].append(r)
        everyone[r.race_color] += 1
    total = sum(everyone.values())
    found = {(r.location, r.birth_date): r for r in D.class_disclosure(released, people).collect()}
    assert found.keys() == classes.keys()
    for key, rows in classes.items():
        counts, row = Counter(r.race_color for r in rows), found[key]
        persons = {("person", person[r.case_id]) if r.case_id in person else ("case", r.case_id) for r in rows}
        top = commonest(r.race_color for r in rows)
        assert row[2:6] == (len(rows), len(persons), top, counts[top] / len(rows))
        assert abs(row.distance - sum(abs(counts[v] / len(rows) - n / total) for v, n in everyone.items()) / 2) < 1e-12


def test_linked_releases_against_row_by_row(spark, folder):
    records = jobs.records(spark, folder).withColumn("case_id", F.monotonically_increasing_id())
    releases = jobs.L.local_releases(jobs.materialize(records), [(2, 2), (4, 3)])
    found = [tuple(r) for r in D.linked_classes([(r.k, r.l, r.recoding.mapping) for r in releases]).orderBy("k").collect()]
    classes = [{r.case_id: (r.location, r.birth_date) for r in release.rows.collect()} for release in releases]
    linked = Counter((classes[0][i], classes[1][i]) for i in classes[0])
    total = len(classes[0])
    for (k, l), own, row in zip([(2, 2), (4, 3)], classes, found):
        below = sum(n for n in linked.values() if n < k)
        assert row == (k, l, total, len(set(own.values())), len(linked), below, below / total, min(linked.values()))


def test_people_are_erased_and_other_classes_stay(spark, folder, released):
    people = spark.read.parquet(f"{folder}/case_people.parquet").collect()
    gone = {r.person_id for r in people if r.erasure_requested_at is not None}
    cases = {r.case_id for r in people if r.person_id in gone}
    found = jobs.erase_people_from_release(spark, folder).collect()
    before = released.collect()
    assert Counter(r.case_id for r in found) == Counter(r.case_id for r in before if r.case_id not in cases)
    left = defaultdict(list)
    for r in before:
        if r.case_id not in cases:
            left[r.location, r.birth_date].append(r.race_color)
    sound = {c for c, values in left.items() if len(values) >= 4 and len(set(values)) >= 3}
    still = {(r.case_id, r.received_at): (r.location, r.birth_date) for r in found}
    assert all(still[r.case_id, r.received_at] == (r.location, r.birth_date) for r in before if r.case_id not in cases and (r.location, r.birth_date) in sound)
    assert min(r.class_size for r in found) >= 4 and min(r.distinct_sensitive for r in found) >= 3

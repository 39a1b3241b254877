"""Column sets that single people out, and published counts, against row-by-row versions."""

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from quasimask import jobs
from quasimask.operators.exposure import _classes_of_sets, identifying_sets, protected_counts, with_person
from tests.conftest import data_dir


def grid_by_hand(rows, least=4):
    """Hide small counts, then whatever a lone hidden cell in a line or column could be worked out from."""
    people, cases = defaultdict(set), defaultdict(int)
    for line, column, person in rows:
        for cell in ((line, column), (line, None), (None, column), (None, None)):
            people[cell].add(person)
            cases[cell] += 1
    if not cases:
        return {}
    lines = sorted({line for line, _ in cases if line is not None}) + [None]
    columns = sorted({column for _, column in cases if column is not None}) + [None]
    shown = {cell: cases[cell] for cell in people if len(people[cell]) >= least}
    while True:
        before = len(shown)
        for groups in ([[(a, b) for b in columns] for a in lines], [[(a, b) for a in lines] for b in columns]):
            for group in groups:
                if sum(cell not in shown for cell in group) == 1:
                    # The first of equal counts: cells stand in order, totals last.
                    del shown[min((cell for cell in group if cell in shown), key=shown.get)]
        if len(shown) == before:
            return {(a, b): shown.get((a, b)) for a in lines for b in columns}


def counts_of(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len({r[:2] for r in found}) == len(found)
    return {r[:2]: r[2] for r in found}


@pytest.mark.parametrize("seed", range(4))
def test_counts_on_made_up_grids(spark, seed):
    draw = random.Random(seed)
    # Nearly every cell is large, so that lone small ones set off chains.
    sizes = {(f"place {a}", b): draw.choice([2, 5, 5, 6, 7, 8, 9]) for a in range(5) for b in range(4)}
    rows = [(a, b, f"{a} {b} {i % 6}") for (a, b), n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "place string, month int, person string")
    assert counts_of(protected_counts(frame, "place", "month")) == grid_by_hand(rows)


def test_one_small_cell_hides_a_rectangle(spark):
    sizes = {("a", 1): 2, ("a", 2): 5, ("a", 3): 9, ("b", 1): 6, ("b", 2): 7, ("b", 3): 9}
    rows = [(a, b, f"{a} {b} {i}") for (a, b), n in sizes.items() for i in range(n)] + [(None, 1, "x"), ("a", None, "x")]
    got = counts_of(protected_counts(spark.createDataFrame(rows, "place string, month int, person string"), "place", "month"))
    assert {cell for cell, n in got.items() if n is None} == {("a", 1), ("a", 2), ("b", 1), ("b", 2)}
    assert got[(None, None)] == 38 and got[("a", None)] == 16


def test_counts_without_rows(spark):
    assert protected_counts(spark.createDataFrame([], "place string, month date, person string"), "place", "month").count() == 0


def test_case_counts_on_the_odd_tables(spark):
    folder = os.path.join(data_dir(), "odd")
    latest = jobs.latest_case_versions(spark, folder).selectExpr("case_id", "location", "to_date(notified_at) as day").collect()
    person = {r.case_id: r.person_id for r in jobs.table(spark, folder, "case_people").collect()}
    rows = []
    for case in latest:
        parts = ((case.location or "").split("/") + ["", ""])[:3]
        place = "/".join(parts[1:]) if parts[1] and parts[2] else parts[2] or "*"
        rows.append((place, case.day.replace(day=1), person.get(case.case_id, f"case {case.case_id}")))
    assert counts_of(jobs.publishable_case_counts(spark, folder)) == grid_by_hand(rows)


def test_column_sets(spark):
    draw = random.Random(7)
    rows = [(draw.choice("ab"), draw.choice([None, "", "x", "y"]), draw.choice([1, 2, None]), draw.randrange(40)) for _ in range(90)]
    people = spark.createDataFrame([(case, case // 2) for case in range(30)], "case_id long, person_id long")
    frame = with_person(spark.createDataFrame(rows, "c1 string, n string, people int, case_id long"), people)
    names = ["c1", "n", "people"]
    got = {r["columns"]: tuple(r)[1:] for r in identifying_sets(frame, names).collect()}
    assert len(got) == 7
    for size in (1, 2, 3):
        for at in combinations(range(3), size):
            classes = defaultdict(list)
            for row in rows:
                classes[tuple(row[i] for i in at)].append(("person", row[3] // 2) if row[3] < 30 else ("case", row[3]))
            risky = sum(len(found) for found in classes.values() if len(set(found)) < 4)
            assert got[",".join(names[i] for i in at)] == (size, len(classes), risky, risky / len(rows))


def test_column_sets_without_rows_and_bounds(spark):
    empty = spark.createDataFrame([], "a string, b int, person string")
    assert sorted(map(tuple, identifying_sets(empty, ["a", "b"]).collect())) == [("a", 1, 0, 0, 0.0), ("a,b", 2, 0, 0, 0.0), ("b", 1, 0, 0, 0.0)]
    with pytest.raises(ValueError):
        identifying_sets(empty, ["a"], least_persons=17)


def test_sets_with_the_same_first_column_share_one_shuffle(spark):
    frame = spark.createDataFrame([("a", "x", "p"), ("a", "y", "q"), ("b", "x", "p")], "c0 string, c1 string, person string")
    classes = _classes_of_sets(frame.repartition(3, "c0"), ["c0", "c1"], {"c0": 2, "c1": 1})
    assert sorted((r["members"], r["c0"], r["c1"], r["n"], r["persons"]) for r in classes.where("c0 = 'a'").collect() if r["c1"]) == [
        (3, "a", "x", 1, 1), (3, "a", "y", 1, 1)
    ]
    assert classes._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1

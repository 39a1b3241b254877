"""Records meet the outcome of a recoding once, whatever is derived from it."""

from quasimask.operators import disclosure as D
from quasimask.plans import local as L
from quasimask.plans.erasure import without_people
from quasimask.plans.local import local_release, local_releases
from tests.compare import rows_of
from tests.test_local_recoding import records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mappings_are_linked_without_broadcasts(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(D, "materialize", lambda df: stored.append(df) or df)
    mapping = local_release(records(spark), 2, 2).recoding.mapping
    assert D.linked_classes([(2, 2, mapping), (4, 2, mapping)]).count() == 2
    assert "Broadcast" not in plan_of(stored[0])


def test_steps_of_a_sweep_are_joined_without_broadcasts(spark):
    for rel in local_releases(records(spark), [(2, 2), (4, 2), (4, 3)]):
        assert "Broadcast" not in plan_of(rel.recoding.last_step)


def test_remaining_records_are_joined_once_after_an_erasure(spark):
    people = spark.createDataFrame([(1, 71, "2021-01-01"), (5, 75, None)], "case_id long, person_id long, erasure_requested_at string")
    rel, remaining = without_people(records(spark), people, 2, 2)
    assert plan_of(rel.rows).count("Join") == 1
    assert {r["case_id"] for r in remaining.collect()} == set(range(2, 13)) == {r["case_id"] for r in rel.rows.collect()}


def test_linked_releases_follow_sums_of_tuples_and_not_each_tuple(spark, monkeypatch):
    releases = local_releases(records(spark), [(2, 2), (4, 2), (4, 3)])
    by_mapping = D.linked_classes([(rel.k, rel.l, rel.recoding.mapping) for rel in releases])
    stored = []
    monkeypatch.setattr(L, "materialize", lambda df: stored.append(df) or df)
    together = D.linkage(L.linked_releases(releases), [(rel.k, rel.l) for rel in releases])
    assert rows_of(together.orderBy("k", "l")) == rows_of(by_mapping.orderBy("k", "l"))
    assert [df.columns for df in stored] == [["_p0_q0", "_p0_q1", "_p1_q0", "_p1_q1", "size"]]
    assert "Broadcast" not in plan_of(stored[0])

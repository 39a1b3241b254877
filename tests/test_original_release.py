"""Local releases: original-value recoding keeps one level per tuple; several releases come from one join."""

import os
from collections import Counter

from pyspark.sql import functions as F

from quasimask.operators import local_recoding as LR
from quasimask.operators.local_recoding import ORIGINAL
from quasimask.plans import local as L
from tests.compare import rows_of
from tests.conftest import data_dir
from tests.test_joins_of_releases import plan_of
from tests.test_local_recoding import records


def path_at(v: str, level: int) -> str:
    """Plain-Python path levels: three parts padded with ''; dropped leading parts; '*' past the root."""
    if level >= 3:
        return "*"
    p1, p2, p3 = (v.split("/") + ["", "", ""])[:3]
    if level == 0:
        return f"{p1}/{p2}/{p3}"
    if level == 1:
        return f"{p2}/{p3}" if p2 and p3 else (p3 or "*")
    return p3 or "*"


def date_at(v: str, level: int) -> str:
    """Plain-Python date levels: day/month/year, month/year, year, '*'; '*' unless three parts."""
    if level >= 3 or v.count("/") != 2:
        return "*"
    return "/".join(v.split("/")[level:])


def test_original_release_moves_both_values_to_one_level(spark):
    recs = spark.read.parquet(os.path.join(data_dir(), "odd", "case_records.parquet"))
    rel = L.local_release(recs, 4, 3, mode=ORIGINAL)
    mapping = rel.recoding.mapping.select("o0", "o1", "q0", "q1", "_rows").collect()
    for m in mapping:
        choices = {(m.o0, m.o1)} | {(path_at(m.o0, lvl), date_at(m.o1, lvl)) for lvl in range(4)}
        assert (m.q0, m.q1) in choices, m

    # No row is dropped, and the released classes hold both thresholds.
    assert sum(m._rows for m in mapping) == recs.count()
    sizes = Counter()
    for m in mapping:
        sizes[(m.q0, m.q1)] += m._rows
    classes = {(c.location, c.birth_date): c for c in rel.classes.collect()}
    assert {key: c.class_size for key, c in classes.items()} == dict(sizes)
    audit = rel.audit().first()
    assert audit.satisfies_k == all(c.class_size >= 4 for c in classes.values())
    assert audit.satisfies_l == all(c.distinct_sensitive >= 3 for c in classes.values())
    assert rel.rows.count() == recs.count()


def test_releases_from_one_join_equal_each_release(spark):
    recs = spark.read.parquet(os.path.join(data_dir(), "odd", "case_records.parquet"))
    rels = L.local_releases(recs, ((2, 2), (4, 3), (8, 4)))
    together = L.released_together(recs, rels)
    want = Counter()
    for rel in rels:
        want.update(rows_of(rel.rows.withColumns({"k": F.lit(rel.k).cast("int"), "l": F.lit(rel.l).cast("int")})))
    assert together.columns == [*rels[0].rows.columns, "k", "l"]
    assert Counter(rows_of(together)) == want


def test_original_rounds_shuffle_classes_once_each(spark, monkeypatch):
    stored, keep = [], LR.materialize
    monkeypatch.setattr(LR, "materialize", lambda df, partition_by=None: stored.append((df, partition_by)) or keep(df, partition_by))
    L.k_anonymize(records(spark), 2, mode=ORIGINAL)
    (phase,) = [df for df, by in stored if by]
    last_round = phase.where("_tag = 'state'")
    assert plan_of(last_round).count("Exchange hashpartitioning") == 4  # levels 0 to 3

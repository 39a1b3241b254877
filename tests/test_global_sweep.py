"""Full-domain sweep releases written from one pass equal the releases built one by one."""

import os
from collections import Counter

from pyspark.sql import functions as F

from quasimask.plans import global_release as G
from quasimask.session import materialize
from quasimask.sources.release_writer import read_release, text_columns
from tests.compare import rows_of
from tests.conftest import data_dir


def test_sweep_releases_equal_each_release(spark):
    recs = spark.read.parquet(os.path.join(data_dir(), "odd", "case_records.parquet"))
    pairs = G.GLOBAL_PAIRS
    together = G.released_together(recs, pairs)
    want = Counter()
    for k, l in pairs:
        rows = G.global_release(recs, k).rows
        want.update(rows_of(rows.withColumns({"k": F.lit(k).cast("int"), "l": F.lit(l).cast("int")})))
    assert together.columns == [*G.global_release(recs, 2).rows.columns, "k", "l"]
    assert Counter(rows_of(together)) == want
    assert sum(want.values()) > 0


def test_sweep_meets_the_records_once_and_writes_every_release(spark, tmp_path, monkeypatch):
    recs = spark.read.parquet(os.path.join(data_dir(), "odd", "case_records.parquet"))
    stored = []
    monkeypatch.setattr(G, "materialize", lambda df: stored.append(df) or materialize(df))
    summary = {(r["k"], r["l"]): r["rows_kept"] for r in G.run_global_sweep(recs, str(tmp_path)).collect()}
    wide = [df for df in stored if "case_id" in df.columns]
    assert len(wide) == 1
    plan = wide[0]._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "Generate" not in plan
    for (k, l), kept in summary.items():
        folder = tmp_path / "release" / f"k={k}" / f"l={l}"
        assert all(part.name.endswith(".csv.gz") for part in folder.glob("part-*"))
        assert read_release(spark, str(folder), text_columns(recs)).count() == kept

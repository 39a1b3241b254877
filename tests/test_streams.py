"""Streaming jobs end in the same state as the batch jobs over all the rows they received."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quasimask import jobs
from quasimask.plans import local as L
from quasimask.streaming import live_table
from quasimask.streaming.live_table import current_rows, replace_rows, upsert_rows
from tests.compare import rows_of
from tests.conftest import data_dir

PIECES = 3


@pytest.fixture(scope="module")
def landing():
    """The odd tables cut into several files, so each micro-batch sees a part."""
    folder = tempfile.mkdtemp(prefix="quasimask-stream-in-")
    records = pq.read_table(os.path.join(data_dir(), "odd", "case_records.parquet"))
    step = -(-records.num_rows // PIECES)
    for i in range(PIECES):
        pq.write_table(records.slice(i * step, step), os.path.join(folder, f"case_records-{i}.parquet"))
    lines = pq.read_table(os.path.join(data_dir(), "odd", "case_files.parquet"))
    # One file per delivery, landed in arrival order, so a re-delivered export
    # comes in a later micro-batch than the copy it replaces.
    arrivals = sorted(set(lines.column("received_at").to_pylist()))
    for i, at in enumerate(arrivals):
        part = lines.filter(pc.equal(lines.column("received_at"), at))
        path = os.path.join(folder, f"case_files-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def _out():
    root = tempfile.mkdtemp(prefix="quasimask-stream-out-")
    return root, os.path.join(root, "checkpoint")


def _all(spark, folder, table):
    return spark.read.parquet(os.path.join(folder, f"{table}-*.parquet"))


def test_folder_tables_restart_and_second_source(spark, landing):
    """Part files in a table folder are read, a stopped stream goes on with new files, and sources keep apart."""
    spark.conf.set("quasimask.output.dir", tempfile.mkdtemp(prefix="quasimask-stream-jobs-"))
    folders = [tempfile.mkdtemp(prefix="quasimask-stream-table-") for _ in range(2)]
    pieces = sorted(f for f in os.listdir(landing) if f.startswith("case_records"))
    for folder, held in zip(folders, (pieces[:1], pieces)):
        os.mkdir(f"{folder}/case_records.parquet")
        for piece in held:
            shutil.copy(f"{landing}/{piece}", f"{folder}/case_records.parquet/{piece}")
    for added in ([], pieces[1:]):
        for piece in added:
            shutil.copy(f"{landing}/{piece}", f"{folders[0]}/case_records.parquet/{piece}")
        for folder in folders:
            got, want = jobs.stream_k_risk(spark, folder), jobs.reidentification_risk(spark, folder)
            assert Counter(rows_of(got)) == Counter(rows_of(want))


def test_live_table_merges_and_keeps_what_readers_have_open(spark, monkeypatch):
    monkeypatch.setattr(live_table, "MERGE_EVERY", 3)
    table, want = _out()[0], {}
    for batch in range(7):
        changed = {key: f"{key} in {batch}" for key in (batch % 4, None, 10 + batch)}
        frame = spark.createDataFrame(list(changed.items()), "id int, note string")
        # The second attempt stands for one repeated after a failure.
        for _ in range(2 if batch in (3, 4) else 1):
            upsert_rows(frame, batch, table, ["id"])
        want |= changed
        if batch in (2, 3, 6):
            assert dict(map(tuple, current_rows(spark, table, ["id"]).collect())) == want
        if batch == 2:
            opened, then = current_rows(spark, table, ["id"]), dict(want)
    assert dict(map(tuple, opened.collect())) == then
    assert sorted(name for name in os.listdir(f"{table}/rows") if "=" in name) == ["base=0", "base=3", "base=6"]


def test_replaced_table_has_only_the_last_rows(spark):
    table = _out()[0]
    for batch, rows in enumerate(([(1,), (2,)], [(3,)], [])):
        replace_rows(spark.createDataFrame(rows, "id int"), batch, table)
        assert [tuple(r) for r in current_rows(spark, table).sort("id").collect()] == rows

"""How the releases of whole tables are stored, and what is read for them."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quasimask import jobs
from quasimask.operators import local_recoding as LR
from quasimask.plans.local import k_anonymize
from quasimask.session import output_root
from tests.test_joins_of_releases import plan_of
from tests.test_local_recoding import records

# Invented records: one class that passes k=4 and l=3 as it is.
FOUR = [(i, "Centro/Fortaleza/CE", "15/03/1980", value) for i, value in enumerate(["PARDA", "BRANCA", "PRETA", "PARDA"])]


@pytest.fixture
def folder(spark, tmp_path):
    first = records(spark, FOUR).withColumn("received_at", F.lit("2021-01-01").cast("timestamp"))
    again = first.where("case_id = 0").withColumn("received_at", F.lit("2021-02-01").cast("timestamp"))
    first.union(again).coalesce(1).write.parquet(f"{tmp_path}/case_records.parquet")
    place = [(1, "Centro", "Fortaleza", "CE")]
    spark.createDataFrame(place, "locality_id long, district string, city string, state string").write.parquet(f"{tmp_path}/localities.parquet")
    return str(tmp_path)


def parts(path):
    return [part.name for part in Path(path).glob("k=4/l=3/part-*")]


@pytest.mark.parametrize(
    "name, rows", [("local_release", 5), ("local_release_original", 5), ("local_release_latest", 4), ("cleaned_local_release", 4)]
)
def test_releases_are_compressed_text(spark, folder, name, rows):
    assert getattr(jobs, name)(spark, folder).count() == rows
    written = parts(f"{output_root(spark)}/{name}/release")
    assert written and all(part.endswith(".csv.gz") for part in written)


def test_identifiers_are_not_read_for_the_latest_versions(spark, folder):
    read = re.search(r"FileScan parquet \[(.*?)\]", plan_of(jobs._latest_masked(spark, folder)))[1]
    assert "location" in read and "national_id" not in read and "name" not in read


def test_rounds_store_only_classes_that_they_settle(spark, monkeypatch):
    stored, keep = [], LR.materialize
    monkeypatch.setattr(LR, "materialize", lambda df, partition_by=None: stored.append((df, partition_by)) or keep(df, partition_by))
    k_anonymize(records(spark), 2)
    (phase,) = [df for df, by in stored if by]
    sizes = [row["_n"] for row in phase.where("_tag != 'state'").collect()]
    assert sizes and min(sizes) >= 2

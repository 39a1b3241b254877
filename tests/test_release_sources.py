"""Releases from a file, and releases issued quarter by quarter from a stream."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quasimask import jobs
from quasimask.plans.local import local_release, release_file
from quasimask.sources.delimited import read_delimited
from tests.compare import rows_of
from tests.conftest import data_dir


def test_fields_are_read_exactly(spark, tmp_path):
    # Made-up lines with every kind of field.
    text = 'id;nome;nota\n1; a ;"x;y"\n002;"say ""hi""";"two\nlines"\n3;NA;"NULL"\n4;;""\n5;null ;"a\r\nb"\n'
    path = tmp_path / "export.csv"
    path.write_bytes(("﻿" + text).encode())
    rows = read_delimited(spark, str(path))
    assert rows.columns == ["id", "nome", "nota"] and {kind for _, kind in rows.dtypes} == {"string"}
    assert sorted(map(tuple, rows.collect())) == [
        ("002", 'say "hi"', "two\nlines"), ("1", " a ", "x;y"), ("3", None, None), ("4", None, None), ("5", "null ", "a\r\nb")
    ]


def test_column_order_of_a_file_does_not_matter(spark, tmp_path):
    # Made-up cases; the note has a line break.
    rows = [(f"{i}", f"n{i}", f"Centro/Orós{i % 2}/CE", f"0{i % 9 + 1}/01/199{i % 3}", "ABC"[i % 3], "a\nb") for i in range(60)]
    names = ["id", "nome", "localidade", "data_nascimento", "raca_cor", "nota"]
    found = []
    for number, order in enumerate((names, names[::-1])):
        path = tmp_path / f"{number}.csv"
        lines = [";".join(order)] + [";".join(f'"{row[names.index(name)]}"' for name in order) for row in rows]
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        release = release_file(spark, str(path), 4, 3, ["nome"], ["localidade", "data_nascimento"], "raca_cor")
        assert release.rows.columns == [*order, "class_size", "distinct_sensitive"]
        found.append(Counter(rows_of(release.rows.select(*names, "class_size", "distinct_sensitive"))))
        assert release.write(str(tmp_path / f"out{number}")) is not None
    assert found[0] == found[1] and {row[1] for row in found[0]} == {"*"} and {row[5] for row in found[0]} == {"a\nb"}


@pytest.fixture(scope="module")
def received(spark):
    """Records of five quarters in the order of arrival; the first quarter has too few to be published."""
    records = jobs.records(spark, os.path.join(data_dir(), "odd")).where("received_at < '2021-04-01'")
    first = records.where("received_at < '2020-04-01'").limit(2)
    return jobs.materialize(first.unionByName(records.where("received_at >= '2020-04-01'")).where("case_id % 5 = 0 or received_at < '2020-04-01'"))


def quarter(column):
    return F.trunc(column, "quarter")

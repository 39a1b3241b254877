"""Value cases of every hierarchy, null and malformed text included."""

import pytest
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H

LOCATIONS = [
    # value, path levels 0..2, rooted level 1, shape level, rooted level
    ("Centro/Fortaleza/CE", "Centro/Fortaleza/CE", "Fortaleza/CE", "CE", "Fortaleza/CE", 0, 1),
    ("Boa Vista/Recife/PE", "Boa Vista/Recife/PE", "Recife/PE", "PE", "Recife/CE", 0, 0),
    ("Fortaleza/CE", "Fortaleza/CE/", "*", "*", "CE/CE", 1, 1),
    ("CE", "CE//", "*", "*", "CE", 2, 2),
    ("Centro//CE", "Centro//CE", "CE", "CE", "/CE", 0, 1),
    ("a/b/c/d", "a/b/c", "b/c", "c", "b/CE", 2, 0),
    ("*", "*//", "*", "*", "CE", 3, 0),
    ("", "//", "*", "*", "CE", 2, 0),
    (None, "*", "*", "*", "CE", None, None),
]

DATES = [
    # value, strict levels 0..2, lenient level 1, shape level, lenient-shape level
    ("15/03/1980", "15/03/1980", "03/1980", "1980", "03/1980", 0, 0),
    ("5/3/1980", "5/3/1980", "3/1980", "1980", "3/1980", 0, 0),
    ("31/02/1980", "31/02/1980", "02/1980", "1980", "02/1980", 0, 0),
    ("03/1980", "*", "*", "*", "*", 1, 1),
    ("1980", "*", "*", "*", "*", 2, 2),
    ("1980-03-15", "*", "*", "*", "*", 2, 0),
    ("1/2/3/4", "*", "*", "*", "2/3", 2, 0),
    ("//", "//", "/", "", "/", 0, 0),
    ("*", "*", "*", "*", "*", 3, 0),
    ("", "*", "*", "*", "*", 2, 0),
    (None, "*", "*", "*", "*", None, None),
]


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame([(r[0],) for r in LOCATIONS], "v string")


@pytest.fixture(scope="module")
def dates(spark):
    return spark.createDataFrame([(r[0],) for r in DATES], "v string")


def test_paths(locations):
    v = F.col("v")
    rows = locations.select(
        "v", H.path_at(v, 0), H.path_at(v, 1), H.path_at(v, 2), H.path_rooted_at(v, 1),
        F.when(v.isNotNull(), H.shape_level(v)), F.when(v.isNotNull(), H.rooted_path_level(v)),
        H.path_at(v, 3), H.path_rooted_at(v, 2),
    ).collect()
    got = {r[0]: tuple(r[1:7]) for r in rows}
    for case in LOCATIONS:
        assert got[case[0]] == tuple(case[1:]), case[0]
    assert {r[7] for r in rows} == {"*"} and {r[8] for r in rows} == {"CE"}


def test_dates(dates):
    v = F.col("v")
    rows = dates.select(
        "v", H.date_at(v, 0), H.date_at(v, 1), H.date_at(v, 2), H.date_lenient_at(v, 1),
        F.when(v.isNotNull(), H.shape_level(v)), F.when(v.isNotNull(), H.lenient_date_level(v)),
        H.date_at(v, 3),
    ).collect()
    got = {r[0]: tuple(r[1:7]) for r in rows}
    for case in DATES:
        assert got[case[0]] == tuple(case[1:]), case[0]
    assert {r[7] for r in rows} == {"*"}


def test_categories(spark):
    values = ["PARDA", "INDÍGENA", "parda", "INDIGENA", "INDÍGENA", "", " PARDA", None]
    df = spark.createDataFrame([(x,) for x in values], "v string")
    got = [r[0] for r in df.select(H.recode_category(F.col("v"))).collect()]
    assert got == ["PARDA", "INDÍGENA"] + ["Sem informação"] * 6


def test_levels_outside_range_raise():
    with pytest.raises(ValueError):
        H.path_rooted_at(F.col("v"), 3)
    with pytest.raises(ValueError):
        H.date_lenient_at(F.col("v"), 3)


def test_coarsening_from_a_known_level_matches_coarsening_the_original(spark):
    originals = [r[0] for r in LOCATIONS if r[0] is not None] + ["x/y/*", "a//"]
    df = spark.createDataFrame([(x,) for x in originals], "v string")
    v = F.col("v")
    for start in (0, 1):
        for target in range(start + 1, 4):
            at_start = H.path_at(v, start)
            via = H.path_from_level(at_start, F.lit(start), target)
            rows = df.select(H.path_at(v, target).alias("a"), via.alias("b")).collect()
            assert all(r.a == r.b for r in rows), (start, target)
    dates = [r[0] for r in DATES if r[0] is not None]
    dd = spark.createDataFrame([(x,) for x in dates], "v string")
    for start in (0, 1):
        for target in range(start + 1, 4):
            via = H.date_from_level(H.date_at(v, start), F.lit(start), target)
            rows = dd.select(H.date_at(v, target).alias("a"), via.alias("b")).collect()
            assert all(r.a == r.b for r in rows), (start, target)

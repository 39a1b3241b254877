"""Hand-traced goldens and boundary cases of local recoding."""

from pyspark.sql import functions as F

from quasimask.operators import classes as C
from quasimask.operators import metrics as M
from quasimask.plans.local import k_anonymize, local_release
from quasimask.sources.release_writer import read_release

SCHEMA = "case_id long, name string, national_id string, location string, birth_date string, race_color string"

# Invented records: twelve people in four towns, traced by hand.
TWELVE = [
    (1, "Centro/Fortaleza/CE", "15/03/1980", "PARDA"),
    (2, "Centro/Fortaleza/CE", "15/03/1980", "BRANCA"),
    (3, "Aldeota/Fortaleza/CE", "01/07/1990", "PARDA"),
    (4, "Meireles/Fortaleza/CE", "20/07/1990", "PRETA"),
    (5, "Centro/Sobral/CE", "02/01/1975", "PARDA"),
    (6, "Junco/Sobral/CE", "09/01/1975", "PARDA"),
    (7, "Centro/Sobral/CE", "03/05/1960", "BRANCA"),
    (8, "Junco/Sobral/CE", "04/05/1960", "BRANCA"),
    (9, "Centro/Crato/CE", "10/10/2000", "PARDA"),
    (10, "Centro/Iguatu/CE", "11/11/2000", None),
    (11, "Papicu/Fortaleza/CE", "05/07/1990", "AMARELA"),
    (12, "Papicu/Fortaleza/CE", "05/07/1990", "AMARELA"),
]


def records(spark, rows=TWELVE):
    return spark.createDataFrame([(i, f"Person {i}", f"{i:011d}", loc, d, s) for i, loc, d, s in rows], SCHEMA)


def by_id(df, *cols):
    return {r["case_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_local_release_k2_l2(spark):
    rel = local_release(records(spark), 2, 2)
    got = by_id(rel.rows, "name", "national_id", "location", "birth_date", "class_size", "distinct_sensitive")
    assert {v[:2] for v in got.values()} == {("*", "*")}
    assert got[1][2:] == ("Centro/Fortaleza/CE", "15/03/1980", 2, 2)
    assert got[3][2:] == ("Fortaleza/CE", "07/1990", 4, 3)
    assert got[11][2:] == ("Fortaleza/CE", "07/1990", 4, 3)
    for i in (5, 6, 7, 8):
        assert got[i][2:] == ("Sobral/CE/", "*", 4, 2)
    for i in (9, 10):
        assert got[i][2:] == ("*", "*", 2, 2)
    assert round(rel.precision_after_k().first()[0], 4) == 66.6667
    assert rel.audit().first().asDict() == {
        "satisfies_k": True, "satisfies_l": True, "rows": 12, "classes": 4, "violating_rows": 0
    }
    assert sorted(tuple(r) for r in M.diversity_distribution(rel.classes).collect()) == [(2, 3), (3, 1)]
    assert sorted(tuple(r) for r in rel.diversity_histogram().collect()) == [(1, 0, 2), (2, 3, 2), (3, 1, 2)]
    assert M.average_class_size(rel.classes).first()["mean_class_size"] == 3.0


def test_local_release_k4_l3_and_k8_l4(spark):
    rel = local_release(records(spark), 4, 3)
    got = by_id(rel.rows, "location", "birth_date")
    fortaleza = {i for i, v in got.items() if v == ("Fortaleza/CE", "07/1990")}
    assert fortaleza == {3, 4, 11, 12}
    assert {v for i, v in got.items() if i not in fortaleza} == {("*", "*")}
    assert round(rel.precision_after_k().first()[0], 4) == 22.2222
    rel8 = local_release(records(spark), 8, 4)
    assert set(by_id(rel8.rows, "location", "birth_date", "class_size", "distinct_sensitive").values()) == {("*", "*", 12, 5)}
    assert rel8.precision_after_k().first()[0] == 0.0


def test_original_mode_uses_the_full_ladder(spark):
    rows, result = k_anonymize(records(spark), 2, mode="original")
    got = by_id(rows, "location", "birth_date")
    assert got[9] == ("CE", "2000") and got[10] == ("CE", "2000")
    assert round(M.shape_precision(result.state, result.work_columns, "_n").first()[0], 4) == 72.2222


def test_failing_release_is_reported_and_not_written(spark, tmp_path):
    rel = local_release(records(spark, [TWELVE[0], TWELVE[1], TWELVE[8]]), 2, 2)
    got = by_id(rel.rows, "location", "birth_date", "class_size", "distinct_sensitive")
    assert got[9] == ("*", "*", 1, 1)
    audit = rel.audit().first()
    assert not audit["satisfies_k"] and not audit["satisfies_l"]
    assert rel.write(str(tmp_path)) is None
    assert not any(tmp_path.iterdir())


def test_failing_release_empties_an_earlier_one(spark, tmp_path):
    path = local_release(records(spark), 2, 2).write(str(tmp_path))
    columns = local_release(records(spark), 2, 2).rows.columns
    assert read_release(spark, path, columns).count() == 12
    assert local_release(records(spark, [TWELVE[0], TWELVE[1], TWELVE[8]]), 2, 2).write(str(tmp_path)) is None
    assert read_release(spark, path, columns).count() == 0


def test_empty_input(spark):
    rel = local_release(spark.createDataFrame([], SCHEMA), 4, 3)
    assert rel.rows.count() == 0
    assert rel.precision_after_k().first()[0] == 0.0
    audit = rel.audit().first()
    assert audit["satisfies_k"] and audit["satisfies_l"] and audit["rows"] == 0
    assert M.average_class_size(rel.classes).first()["mean_class_size"] == 0.0
    assert [tuple(r) for r in rel.diversity_histogram().collect()] == [(1, 0, 3)]


def test_null_quasi_identifiers(spark):
    df = records(spark, [(1, None, None, "PARDA"), (2, None, None, "BRANCA")])
    rows, result = k_anonymize(df, 2)
    assert set(by_id(rows, "location", "birth_date", "class_size").values()) == {("", "", 2)}
    assert round(M.shape_precision(result.state, result.work_columns, "_n").first()[0], 4) == 33.3333
    assert C.suppress_small_classes(df, 2, ["location", "birth_date"]).count() == 0


def test_k1_changes_nothing(spark):
    rows, _ = k_anonymize(records(spark), 1)
    src = by_id(records(spark), "location", "birth_date")
    assert by_id(rows, "location", "birth_date") == src


def test_largest_classes_break_ties_by_values(spark):
    rows = [(i * 10 + j, f"D{i:02d}/C/CE", "01/01/2000", "PARDA") for i in range(16) for j in range(2)]
    rel = local_release(records(spark, rows), 2, 1)
    top = rel.largest_classes().orderBy("rank").collect()
    assert [r["location"] for r in top] == [f"D{i:02d}/C/CE" for i in range(15)]
    assert top[0]["label"] == "D00/C/CE\n01/01/2000" and top[0]["k"] == 2


def test_every_row_and_pass_through_column_is_kept(spark):
    df = records(spark).withColumn("note", F.concat(F.lit("n"), F.col("case_id").cast("string")))
    rel = local_release(df, 4, 3)
    out = rel.rows
    assert out.count() == df.count()
    assert by_id(out, "note") == by_id(df, "note")


def test_class_tables_are_not_broadcast_for_their_small_files(spark):
    rel = local_release(records(spark), 2, 2)
    plan = rel.rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Shape checks, the quarantine list and per-column quality on rows with every kind of flaw."""

from pyspark.sql import functions as F

from quasimask.operators import quality as Q

SCHEMA = "case_id long, received_at timestamp, national_id string, location string, birth_date string, race_color string"

# Made-up records; ids, places and dates are invented for the test.
ROWS = [
    (1, None, "01234567890", "Centro/Sobral/CE", "29/02/2000", "PARDA"),
    (2, None, "1234567890", "Centro/Sobral/CE", "29/02/2001", "PARDA"),
    (3, None, "01234567890", "Sobral/CE", "1/02/2000", " PARDA"),
    (4, None, None, "/Sobral/CE", "31/04/2000", "parda"),
    (5, None, "0123456789a", "A/B/C/D", "", None),
    (6, None, "01234567890", None, None, "INDÍGENA"),
    (7, None, "01234567890", "", "01/13/2000", "BRANCA"),
    (1, None, "01234567890", "Centro/Sobral/CE", "29/02/2000", "PARDA"),
]


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_flags(spark):
    rows = Q.validate_records(frame(spark)).collect()
    assert len(rows) == len(ROWS)
    flags = {r.case_id: tuple(r)[2:] for r in rows}
    assert flags[1] == (True, True, True, True, True)
    assert flags[2] == (True, False, True, False, False)  # not a leap year; a lost leading zero
    assert flags[3] == (False, False, False, True, False)  # two parts; one-digit day; padded text
    assert flags[4] == (False, False, False, False, False)  # empty first part; 31 April; lower case; null id
    assert flags[5] == (False, False, False, False, False)
    assert flags[6] == (False, False, True, True, False)
    assert flags[7] == (False, False, True, True, False)


def test_quarantine_keeps_all_columns_of_failing_rows(spark):
    bad = Q.quarantine_invalid(frame(spark))
    assert bad.columns[: len(frame(spark).columns)] == frame(spark).columns
    assert sorted(r.case_id for r in bad.collect()) == [2, 3, 4, 5, 6, 7]


def test_quasi_identifier_quality(spark):
    got = {r.column_name: tuple(r)[1:] for r in Q.quasi_identifier_quality(frame(spark)).collect()}
    # rows, nulls, empties, malformed, distinct non-null values
    assert got["location"] == (8, 1, 1, 3, 5)
    assert got["birth_date"] == (8, 1, 1, 4, 6)
    assert got["race_color"] == (8, 1, 0, 2, 5)


def test_line_break_after_a_national_id_and_empty_table(spark):
    rows = spark.createDataFrame([("12345678901",), ("12345678901\n",)], "national_id string")
    assert [r.ok for r in rows.select(Q.national_id_ok(F.col("national_id")).alias("ok")).collect()] == [True, False]
    empty = spark.createDataFrame([], "location string, birth_date string, race_color string")
    got = {r.column_name: r.rows for r in Q.quasi_identifier_quality(empty).collect()}
    assert got == {"location": 0, "birth_date": 0, "race_color": 0}

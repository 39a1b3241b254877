"""Written releases read back to the same text."""

import datetime as dt

from quasimask.sources.release_writer import read_release, text_columns, write_release


def test_round_trip(spark, tmp_path):
    # Made-up values with separators, quotes, a line break, an accent and nulls.
    df = spark.createDataFrame(
        [
            (1, 'a;"b"', "x\ny", ["TOSSE", "FEBRE"], ("U1", "Unidade Ãoco"), dt.datetime(2021, 5, 1, 12, 30, 0, 123456)),
            (2, None, "", None, None, None),
        ],
        "case_id long, name string, note string, symptoms array<string>, "
        "reporting_unit struct<unit_code:string,unit_name:string>, notified_at timestamp",
    )
    path = write_release(df, str(tmp_path), 4, 3)
    assert path.endswith("k=4/l=3")
    back = {r.case_id: r for r in read_release(spark, path, text_columns(df)).collect()}
    assert text_columns(df) == ["case_id", "name", "note", "symptoms", "unit_code", "unit_name", "notified_at"]
    one = back["1"]
    assert (one.name, one.note, one.symptoms, one.unit_name) == ('a;"b"', "x\ny", "TOSSE,FEBRE", "Unidade Ãoco")
    assert one.notified_at == "2021-05-01 12:30:00.123456"
    assert back["2"].name is None and back["2"].note is None
    header = next(p for p in (tmp_path / "k=4" / "l=3").iterdir() if p.name.endswith(".csv"))
    assert header.read_text(encoding="utf-8").splitlines()[0] == "case_id;name;note;symptoms;unit_code;unit_name;notified_at"
    write_release(df.limit(1), str(tmp_path), 4, 3)
    assert read_release(spark, path, text_columns(df)).count() == 1

"""Parsing raw export lines: quoting, headers, missing tokens, malformed lines, re-deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from quasimask.sources import case_files as CF

T1 = dt.datetime(2022, 1, 1, 10, 0, 0)
T2 = dt.datetime(2022, 2, 1, 10, 0, 0)

# Invented export lines; names, ids and places are made up for the test.
LINES = [
    ("a.csv", T1, 1, "﻿nome;cpf;localidade;data_nascimento;raca_cor;sexo;resultado_exame;data_notificacao"),
    ("a.csv", T1, 2, 'Pessoa 1;00000000001;Centro/Fortaleza/CE;15/03/1980;INDÍGENA;F;POSITIVO;01/02/2021'),
    ("a.csv", T1, 3, '"Pessoa ""Dois""";007;"Centro;Sobral/CE";;NA;M;NEGATIVO;2021-02-01 10:00:00\r'),
    ("a.csv", T1, 4, ""),
    ("a.csv", T1, 5, "#----------"),
    ("a.csv", T1, 6, "too;few;fields"),
    ("b.csv", T1, 1, "cpf;nome;raca_cor;localidade;data_nascimento;sexo;resultado_exame;data_notificacao;observacao"),
    ("b.csv", T1, 2, "123;Old;PARDA;X/Y/CE;01/01/2000;F;POSITIVO;01/01/2021;old"),
    ("b.csv", T2, 1, "cpf;nome;raca_cor;localidade;data_nascimento;sexo;resultado_exame;data_notificacao;observacao"),
    ("b.csv", T2, 2, '456;New;null;X/Y/CE;01/01/2000;F;POSITIVO;01/01/2021;"a;""b"""'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, received_at timestamp, line_no long, line string")


def test_records(spark):
    got = {(r.file_name, r.line_no): r.asDict() for r in CF.read_records(lines(spark)).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    assert got[("a.csv", 2)]["race_color"] == "INDÍGENA" and got[("a.csv", 2)]["note"] is None
    two = got[("a.csv", 3)]
    assert two["name"] == 'Pessoa "Dois"' and two["national_id"] == "007"
    assert two["location"] == "Centro;Sobral/CE" and two["birth_date"] is None and two["race_color"] is None
    assert two["notified_text"] == "2021-02-01 10:00:00"
    new = got[("b.csv", 2)]
    assert new["name"] == "New" and new["national_id"] == "456" and new["race_color"] is None
    assert new["note"] == 'a;"b"'


def test_quarantine_and_summary(spark):
    bad = [tuple(r) for r in CF.quarantine_lines(lines(spark)).collect()]
    assert bad == [("a.csv", 6, 8, 3)]
    summary = {r.file_name: r for r in CF.file_summary(lines(spark)).collect()}
    a, b = summary["a.csv"], summary["b.csv"]
    assert (a.deliveries, a.data_lines, a.malformed_lines, a.skipped_lines) == (1, 2, 1, 2)
    assert (b.deliveries, b.data_lines, b.malformed_lines, b.skipped_lines) == (2, 1, 0, 0)
    assert b.latest_received_at == T2


def test_quotes_that_do_not_pair_up_and_very_many_quotes(spark):
    texts = ['a;b;c"d', '"' + '""' * 100_000 + '";x', 'a;"b;c', "", ";"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(CF.split_fields(F.col("t")).alias("f")).collect()
    assert [r.f for r in rows] == [["a", "b", 'c"d'], ['"' * 100_000, "x"], ["a", '"b;c'], [""], ["", ""]]

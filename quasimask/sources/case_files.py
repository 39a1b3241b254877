"""Parse raw ``;``-separated case export lines into records.

Exports arrive as a table of physical lines (``file_name``, ``received_at``,
``line_no``, ``line``).  A file may be delivered more than once; only its
latest delivery counts.  Line 1 is the header, and each file maps its
columns by its own header names, so files with another column order or an
extra column read correctly.

Everything runs as DataFrame expressions: a ``groupBy`` finds each file's
latest delivery, the headers are joined to their data lines, and fields are
split at every ``;`` outside double quotes.
A data line with another field count than its header is *malformed*: it is
not returned, and :func:`quarantine_lines` lists it with both counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names of the export format and the record columns they become.
HEADER_NAMES = {
    "nome": "name",
    "cpf": "national_id",
    "localidade": "location",
    "data_nascimento": "birth_date",
    "raca_cor": "race_color",
    "sexo": "sex",
    "resultado_exame": "test_result",
    "data_notificacao": "notified_text",
    "observacao": "note",
}
RECORD_COLUMNS = tuple(HEADER_NAMES.values())

# Field texts read as missing, besides the empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

BOM = "\ufeff"  # byte-order mark that may start a header line
LINE_BREAK = "\n"  # never part of a physical line


def _unquote(x: Column) -> Column:
    """A field wrapped in double quotes loses them, and ``""`` inside becomes ``"``."""
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    return F.when(quoted, F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"')).otherwise(x)


def split_fields(text: Column) -> Column:
    """Array of the unquoted fields of one line.

    Every second stretch between quotes lies outside them; only there a ``;``
    separates fields.  The time is linear in the length of the line.
    """
    stretches = F.transform(
        F.split(text, '"', -1), lambda x, i: F.when(i % 2 == 0, F.translate(x, ";", LINE_BREAK)).otherwise(x)
    )
    return F.transform(F.split(F.array_join(stretches, '"'), LINE_BREAK, -1), _unquote)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery, with the line cleaned of its carriage return."""
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    kept = lines.join(latest, on=["file_name", "received_at"], how="left_semi")
    return kept.select(
        "file_name",
        "received_at",
        "line_no",
        F.when(F.col("line").endswith("\r"), F.col("line").substr(F.lit(1), F.length("line") - 1))
        .otherwise(F.col("line"))
        .alias("text"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line of each latest delivery with its role and fields.

    Columns: ``file_name``, ``received_at``, ``line_no``, ``kind`` (``header``,
    ``skipped``, ``data`` or ``malformed``), ``fields`` (array of unquoted
    fields, null for skipped lines), ``header`` (the file's mapped header
    names), ``expected_fields`` and ``found_fields``.
    """
    latest = latest_deliveries(lines)
    headers = latest.where(F.col("line_no") == 1).select(
        "file_name",
        "received_at",
        split_fields(F.regexp_replace("text", "^" + BOM, "")).alias("header"),
    )
    skipped = (F.trim(F.col("text")) == "") | F.col("text").startswith("#")
    body = latest.join(headers, on=["file_name", "received_at"], how="left")
    fields = F.when(skipped & (F.col("line_no") > 1), F.lit(None)).otherwise(split_fields(F.col("text")))
    body = body.withColumns(
        {
            "fields": fields,
            "expected_fields": F.size("header").cast("bigint"),
        }
    ).withColumn("found_fields", F.when(F.col("fields").isNull(), F.lit(None)).otherwise(F.size("fields")).cast("bigint"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(skipped, F.lit("skipped"))
        .when(F.col("found_fields") == F.col("expected_fields"), F.lit("data"))
        .otherwise(F.lit("malformed"))
    )
    return body.withColumn("kind", kind).drop("text")


def _missing_to_null(c: Column) -> Column:
    return F.when((c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def records_from_classified(classified: DataFrame) -> DataFrame:
    """Records from classified lines: one row per data line, columns mapped by header name."""
    data = classified.where(F.col("kind") == "data")
    out = [F.col("file_name"), F.col("line_no")]
    for source, target in HEADER_NAMES.items():
        pos = F.array_position(F.col("header"), source)
        value = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
        out.append(_missing_to_null(value).cast("string").alias(target))
    return data.select(*out)


def read_records(lines: DataFrame) -> DataFrame:
    """Parse export lines into one text record per valid data line."""
    return records_from_classified(classify_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines of latest deliveries whose field count differs from their header's."""
    return (
        classify_lines(lines)
        .where(F.col("kind") == "malformed")
        .select("file_name", "line_no", "expected_fields", "found_fields")
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: deliveries, latest arrival, and its latest delivery's line counts by kind."""
    deliveries = lines.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.max("received_at").alias("latest_received_at"),
    )
    kinds = (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.sum(F.when(F.col("kind") == "data", 1).otherwise(0)).cast("bigint").alias("data_lines"),
            F.sum(F.when(F.col("kind") == "malformed", 1).otherwise(0)).cast("bigint").alias("malformed_lines"),
            F.sum(F.when(F.col("kind") == "skipped", 1).otherwise(0)).cast("bigint").alias("skipped_lines"),
        )
    )
    return deliveries.join(kinds, on="file_name", how="left").select(
        "file_name",
        F.col("deliveries").cast("bigint"),
        "latest_received_at",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
        F.coalesce("skipped_lines", F.lit(0)).cast("bigint").alias("skipped_lines"),
    )

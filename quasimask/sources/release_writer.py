"""Write releases as ``;``-separated text, one folder per (k, l).

Nested columns are flattened the way a spreadsheet user expects: an array
becomes its items joined by ``,`` and a struct becomes one column per
field.  Timestamps are written as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in the
session time zone.  Fields holding ``;``, a quote or a line break are
quoted, with ``""`` for a quote; null and empty text are empty fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: arrays joined by ``,``, struct fields as their own columns."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, T.StructType):
            out.extend(c.getField(sub.name).cast("string").alias(sub.name) for sub in dt.fields)
        elif isinstance(dt, T.ArrayType):
            out.append(F.array_join(F.transform(c, lambda x: x.cast("string")), ",").alias(field.name))
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.date_format(c, TIMESTAMP_FORMAT).alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return df.select(*out)


def release_path(root: str, k: int, l: int) -> str:
    return f"{root.rstrip('/')}/k={k}/l={l}"


def write_release(df: DataFrame, root: str, k: int, l: int, compression: str = "none") -> str:
    """Write ``df`` under ``root/k=K/l=L``, replacing earlier content there; returns the folder."""
    path = release_path(root, k, l)
    as_text_columns(df).write.mode("overwrite").options(**CSV_OPTIONS, compression=compression).csv(path)
    return path


def withdraw_release(empty: DataFrame, root: str, k: int, l: int) -> None:
    """Replace an earlier release under ``root/k=K/l=L`` by one without rows, so that it does not look current.

    ``empty`` gives the columns.  Where there is no earlier release, nothing is written.
    """
    try:
        empty.sparkSession.read.text(release_path(root, k, l))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    write_release(empty.limit(0), root, k, l)


def write_releases(df: DataFrame, root: str) -> None:
    """Write small tables of several releases at once: ``df`` carries ``k`` and ``l`` columns.

    One job writes every ``root/k=K/l=L`` folder; the ``k`` and ``l``
    columns become the folder names and are not repeated in the files.
    Only the folders of the pairs present are replaced.
    """
    text = as_text_columns(df.withColumns({"k": df["k"].cast("int"), "l": df["l"].cast("int")}))
    (
        text.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("k", "l")
        .csv(root.rstrip("/"))
    )


def write_row_releases(df: DataFrame, root: str, pairs: Sequence[tuple[int, int]]) -> None:
    """Write the rows of several releases of the same records, each to its ``root/k=K/l=L`` folder.

    ``df`` is a union of releases with constant ``k`` and ``l`` columns, so that each write
    reads its own part.  Together the releases repeat every record many times, so
    they are compressed with gzip, and no rows are sorted by folder.
    """
    for k, l in pairs:
        write_release(df.where((df["k"] == k) & (df["l"] == l)).drop("k", "l"), root, k, l, "gzip")


def read_release(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written release back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def text_columns(df: DataFrame) -> list[str]:
    """Column names :func:`write_release` gives ``df``."""
    return as_text_columns(df).columns

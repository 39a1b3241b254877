"""Read ``;``-separated text by its path, every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quasimask.sources.case_files import BOM, MISSING_TOKENS


def read_delimited(spark: SparkSession, path: str, sep: str = ";", breaks_in_fields: bool = True) -> DataFrame:
    """The rows of a text file, or of a folder of them, with a header, as text columns.

    Fields in double quotes may hold separators, doubled quotes and line breaks.
    Values are kept exactly, outer blanks and leading zeros included; a field
    that is empty or one of the usual marks for missing values is null, quoted
    or not.  Files of a folder must share one column order.

    With ``breaks_in_fields`` one task reads each file, as no one can tell from
    the middle of a file whether a line break is quoted.  Exports without such
    breaks are cut into many tasks if it is false.
    """
    options = {
        "sep": sep, "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "inferSchema": "false",
        "multiLine": str(breaks_in_fields).lower(), "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    rows = spark.read.options(**options).csv(path)
    values = [
        F.when((F.col(f"`{name}`") != "") & ~F.col(f"`{name}`").isin(*MISSING_TOKENS), F.col(f"`{name}`")).alias(name.removeprefix(BOM))
        for name in rows.columns
    ]
    return rows.select(*values)

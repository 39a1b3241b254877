"""Data-quality checks of incoming case records.

Checks compare text exactly, with no trimming or case folding, because the
anonymiser groups exact text: ``' PARDA'`` and ``PARDA`` are different
classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H

DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
NATIONAL_ID_PATTERN = r"^[0-9]{11}\z"


def location_ok(c: Column) -> Column:
    """Non-null and exactly three non-empty ``/`` parts."""
    parts = [F.split_part(c, F.lit("/"), F.lit(i)) for i in (1, 2, 3)]
    ok = c.isNotNull() & (F.regexp_count(c, F.lit("/")) == 2)
    for p in parts:
        ok = ok & (p != "")
    return F.coalesce(ok, F.lit(False))


def birth_date_ok(c: Column) -> Column:
    """``dd/mm/yyyy`` with two-digit day and month, four-digit year, and a real calendar date."""
    parsed = F.try_to_timestamp(c, F.lit("dd/MM/yyyy"))
    same = F.date_format(parsed, "dd/MM/yyyy") == c
    return F.coalesce(c.rlike(DATE_PATTERN) & same, F.lit(False))


def category_ok(c: Column) -> Column:
    return F.coalesce(c.isin(*H.OFFICIAL_CATEGORIES), F.lit(False))


def national_id_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(NATIONAL_ID_PATTERN), F.lit(False))


def validate_records(records: DataFrame) -> DataFrame:
    """Per row: ``case_id``, ``received_at`` and one flag per check, plus ``valid``."""
    flags = records.select(
        "case_id",
        "received_at",
        location_ok(F.col("location")).alias("location_ok"),
        birth_date_ok(F.col("birth_date")).alias("birth_date_ok"),
        category_ok(F.col("race_color")).alias("race_color_ok"),
        national_id_ok(F.col("national_id")).alias("national_id_ok"),
    )
    return flags.withColumn(
        "valid", F.col("location_ok") & F.col("birth_date_ok") & F.col("race_color_ok") & F.col("national_id_ok")
    )


def quarantine_invalid(records: DataFrame) -> DataFrame:
    """Rows failing any check, with all their columns and the flags."""
    flags = [
        location_ok(F.col("location")).alias("location_ok"),
        birth_date_ok(F.col("birth_date")).alias("birth_date_ok"),
        category_ok(F.col("race_color")).alias("race_color_ok"),
        national_id_ok(F.col("national_id")).alias("national_id_ok"),
    ]
    flagged = records.select("*", *flags)
    valid = F.col("location_ok") & F.col("birth_date_ok") & F.col("race_color_ok") & F.col("national_id_ok")
    return flagged.where(~valid)


CHECKS = {"location": location_ok, "birth_date": birth_date_ok, "race_color": category_ok}


def quasi_identifier_quality(records: DataFrame) -> DataFrame:
    """Per checked column: rows, nulls, empties, malformed and exact distinct non-null values.

    The columns are unpivoted into (column, value, ok) so one aggregate with
    a single distinct count covers all three.  A table without rows gives zeros.
    """
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), check(F.col(name)).alias("ok"))
                for name, check in CHECKS.items()
            ]
        )
    )
    long = records.select(cells.alias("_c")).select("_c.*")
    counted = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "", 1).otherwise(0)).cast("bigint").alias("empties"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("value") != "") & ~F.col("ok"), 1).otherwise(0))
        .cast("bigint")
        .alias("malformed"),
        F.count_distinct("value").cast("bigint").alias("distinct_values"),
    )
    names = records.sparkSession.createDataFrame([(name,) for name in CHECKS], "column_name string")
    return names.join(counted, "column_name", "left").fillna(0)


def sensitive_value_counts(records: DataFrame, sensitive: str = "race_color") -> DataFrame:
    """Rows per raw sensitive text (null is one value) and the category it recodes to."""
    return records.groupBy(sensitive).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        sensitive, H.recode_category(F.col(sensitive)).alias("category"), "rows"
    )


def gazetteer_match(records: DataFrame, localities: DataFrame) -> DataFrame:
    """Matched rows per gazetteer (city, state) and one null row counting unmatched records.

    Records are first reduced to row counts per location text, so the join
    works on distinct locations only.
    """
    per_location = records.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    paths = localities.select(
        F.concat_ws("/", "district", "city", "state").alias("location"), "city", "state"
    )
    matched = per_location.join(paths, on="location", how="left")
    by_city = (
        matched.where(F.col("city").isNotNull())
        .groupBy("city", "state")
        .agg(F.sum("_n").cast("bigint").alias("matched_rows"))
    )
    cities = localities.select("city", "state").distinct()
    city_rows = cities.join(by_city, on=["city", "state"], how="left").select(
        "city",
        "state",
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        F.lit(0).cast("bigint").alias("unmatched_rows"),
    )
    unmatched = matched.where(F.col("city").isNull()).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("unmatched_rows")
    )
    null_row = unmatched.select(
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"),
        F.lit(0).cast("bigint").alias("matched_rows"),
        "unmatched_rows",
    )
    return city_rows.unionByName(null_row)

"""Tables that a stream keeps current while others read them.

A batch adds only the rows that it changed.  Every ``MERGE_EVERY`` batches the rows so far are
merged into a new base, so readers never go through a long history.  Nothing that a reader may
have open is overwritten: a small log, written last, says up to which batch the table goes.  A batch that is
repeated after a failure writes the same folder again.  Bases before the newest are left in place; whoever runs
the stream may delete them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 50


def _log(table: str, base: int, batch_id: int, spark: SparkSession) -> None:
    spark.range(base, base + 1, numPartitions=1).toDF("base").write.mode("overwrite").parquet(f"{table}/log/batch={batch_id}")


def replace_rows(rows: DataFrame, batch_id: int, table: str) -> None:
    """Let ``rows`` be the whole table from this batch on."""
    rows.write.mode("overwrite").parquet(f"{table}/rows/base={batch_id}/batch={batch_id}")
    _log(table, batch_id, batch_id, rows.sparkSession)


def upsert_rows(changed: DataFrame, batch_id: int, table: str, keys: Sequence[str]) -> None:
    """Add the rows that a batch changed; each replaces the earlier one with the same ``keys``."""
    base = batch_id - batch_id % MERGE_EVERY
    if batch_id == base > 0:
        earlier = _written(changed.sparkSession, table, batch_id)
        changed = _latest(earlier.unionByName(changed.withColumn("batch", F.lit(batch_id))), keys)
    changed.write.mode("overwrite").parquet(f"{table}/rows/base={base}/batch={batch_id}")
    _log(table, base, batch_id, changed.sparkSession)


def current_rows(spark: SparkSession, table: str, keys: Sequence[str] = ()) -> DataFrame:
    """The table as of its last complete batch; ``keys`` are those it is upserted by, none if it is replaced as a whole."""
    rows = _written(spark, table)
    return _latest(rows, keys) if keys else rows.drop("batch")


def _written(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Rows since the newest base with their ``batch``, of batches before ``before`` if given."""
    log = spark.read.parquet(f"{table}/log")
    if before is not None:
        log = log.where(F.col("batch") < before)
    last, base = log.agg(F.max(F.struct("batch", "base")).alias("last")).select("last.*").first()
    return spark.read.parquet(f"{table}/rows/base={base}").where(F.col("batch") <= last)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = [name for name in rows.columns if name not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("latest"))
    return latest.select(*[F.col(name) if name in keys else F.col("latest").getField(name).alias(name) for name in rows.columns if name != "batch"])

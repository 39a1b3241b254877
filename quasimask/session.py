"""Session settings and lineage helpers.

Local recoding is a chain of small aggregate-and-join rounds; the settings
below let adaptive query execution turn small joins into broadcasts at run
time (after measuring the real size), split skewed join partitions, and
coalesce tiny shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "quasimask.output.dir"


def build_session(master: str | None = None, app_name: str = "quasimask", **conf: str) -> SparkSession:
    """Create or get a session with the settings this library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None) or None


def _shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; a local master without one gets a private folder, a cluster must name one."""
    if checkpoint_dir(spark) is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quasimask-checkpoint-"))
    return checkpoint_dir(spark).rstrip("/")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and read it back.

    One job computes the plan a single time; later plans start from the
    files, and a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = f"{_shared_folder(spark)}/quasimask-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # The schema is given so that an empty result, which leaves no data files, reads back too.
    return spark.read.schema(df.schema).parquet(path)


def merge_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join tables that grow with the data by sorting both.

    Without this a stored table is broadcast if its files are small, though a few
    megabytes of Parquet can hold millions of rows, all of which would pass through the driver.
    """
    return left.join(right.hint("merge"), on=list(on), how=how)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write releases.

    Taken from the ``quasimask.output.dir`` setting, else from a folder
    beside the checkpoint folder.  A run on a local master with neither
    gets a fresh private folder; a cluster run must set one.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/quasimask-output"
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="quasimask-output-")
    raise RuntimeError(f"set {OUTPUT_DIR_CONF} to a shared folder before writing releases")

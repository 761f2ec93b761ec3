"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate output write under the
cluster's checkpoint folder (`spark.checkpoint.dir`), which every executor
can reach. It is read from the session; `local_session` sets one only when
the caller gives it, as tests and local runs do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, skew splitting, partition coalescing) and
# Arrow for the few pandas steps.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "recorte") -> SparkSession:
    """A local session with the job settings and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_dir_of(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared checkpoint folder.

    A local-mode session without a checkpoint folder gets a temporary one
    (driver and executors share the machine there); on a cluster the
    folder must be configured, since a machine-local path would not be
    shared.
    """
    base = checkpoint_dir_of(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recorte-ckpt-"))
        base = checkpoint_dir_of(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{base.rstrip('/')}/recorte-{purpose}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of `df`, written once to a work folder and read back, for use in several steps."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

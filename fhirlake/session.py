"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Duplicate JSON keys keep their last value, as
# in common JSON parsers; time stamps are shown in UTC; adaptive execution
# re-plans joins from runtime sizes and splits skewed partitions.
JOB_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def sized_conf(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` on a cluster.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    about one partition per ``partition_bytes`` of input (at least 200), and
    adaptive execution merges the small ones back toward that size.
    """
    n = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_CONF`` to a running session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "fhirlake", **conf: str) -> SparkSession:
    """A session with the job settings; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  Only when the session names none (a
    local run) is a fresh local folder created and registered.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            current = tempfile.mkdtemp(prefix="fhirlake-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Cuts the lineage, so later steps (and retried tasks) read the stored
    rows rather than recomputing or re-reading a table being replaced.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

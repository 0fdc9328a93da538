"""Session settings the jobs rely on, and where lineage cuts are written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that decide results: UTC for all timestamp arithmetic, and JSON objects that
# repeat a key stay readable (the last value counts).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings every job assumes: those above, adaptive
# execution for runtime re-planning (broadcast of small sides after measuring them,
# coalescing of tiny shuffle partitions, splitting of skewed join partitions).
RECOMMENDED_CONF = {
    **JOB_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Input bytes per shuffle partition and per scan split. Parquet input grows several
# times when decoded into shuffle rows, so 128 MiB of input keeps a partition within
# a few hundred MiB of executor memory before it spills.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Above this many shuffle partitions the per-block bookkeeping of every shuffle (map
# outputs times reduce partitions) costs more than larger partitions, which spill.
MAX_SHUFFLE_PARTITIONS = 100_000


def sized_conf(input_bytes: int, cores: int,
               target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for jobs that read about input_bytes on `cores` executor cores.

    Shuffles start with one partition per target_bytes of input (at least three per
    core, at most MAX_SHUFFLE_PARTITIONS), and adaptive execution coalesces the
    small ones; scans split files at the same size. The range-partitioned running
    helpers use the shuffle partition count as theirs, so a key holding a third of
    the rows is spread over a third of these partitions.
    """
    if input_bytes < 0 or cores < 1 or target_bytes < 1:
        raise ValueError("input_bytes must be >= 0, cores and target_bytes >= 1")
    wanted = -(-input_bytes // target_bytes)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(3 * cores, wanted))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def build_session(master: str | None = None, app_name: str = "buildlens",
                  extra: dict[str, str] | None = None, input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    With input_bytes and cores (the executor cores of the cluster), partition counts
    and split sizes come from sized_conf; settings in extra win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sized_conf(input_bytes, cores) if input_bytes is not None and cores else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage there. The folder must be on storage every
    executor can reach; it is read from the session and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df as a Parquet table in the shared checkpoint folder and return a plan
    that reads it.

    Survives executor loss (the data lives on shared storage, not on executors) and
    keeps the plans of iterative jobs from growing with each round. One job writes the
    table; reading it back is a plain file scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/buildlens-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage_counting(df: DataFrame, condition) -> tuple[DataFrame, int]:
    """cut_lineage that also counts the rows meeting `condition` while writing, so an
    iterative job learns whether to go on without running a second job."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    observation = Observation(f"rows-{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count_if(condition).alias("n"))
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/buildlens-tables/{uuid.uuid4().hex}"
    observed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(observation.get["n"] or 0)

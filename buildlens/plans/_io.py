"""Where jobs write their results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from buildlens.session import checkpoint_dir


def output_dir(df: DataFrame, name: str, output: str | None) -> str:
    """The folder a job writes to: the caller's, or a fresh one under the shared
    checkpoint folder the cluster names (never a machine-local temporary folder)."""
    if output:
        return output.rstrip("/")
    base = checkpoint_dir(df.sparkSession).rstrip("/")
    return f"{base}/buildlens-results/{name}-{uuid.uuid4().hex}"


def write_result(df: DataFrame, name: str, output: str | None = None,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Write df as Parquet and return a DataFrame that reads the written files.

    Reading back what was written makes the returned result independent of the
    lineage that produced it, so a lost executor never recomputes the job.
    """
    path = output_dir(df, name, output)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Where jobs write their tables, checkpoints and quarantines.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` so every executor (and a restarted job) sees the
same files. Each run writes into a fresh sub-folder of its own; nothing is
ever overwritten or removed outside the run that created it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh folder of its own, since
    there every task runs on this machine; a cluster without the setting is
    refused, because a machine-local folder would lose data with an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder shared by all executors before "
            "running jobs that write tables."
        )
    folder = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_root(spark), "orderlens", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match the glob ``pattern``, in order."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jvm_path)
    return sorted(status.getPath().toString() for status in found or [])


def write_attempt(df: DataFrame, folder: str, *partition_columns: str) -> str:
    """Write ``df`` to a new sub-folder of ``folder`` and return its path.

    A write that stopped half-way leaves a sub-folder without a success
    marker, which ``committed_attempts`` ignores; the next attempt starts a
    sub-folder of its own, so nothing is doubled and nothing need be removed.
    """
    path = os.path.join(folder, uuid.uuid4().hex)
    df.write.partitionBy(*partition_columns).parquet(path)
    return path


def committed_attempts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """For the name of each folder matching ``pattern``, one completed write in it."""
    markers = matching(spark, os.path.join(pattern, "*", "_SUCCESS"))
    attempts = [os.path.dirname(marker) for marker in reversed(markers)]
    return {os.path.basename(os.path.dirname(attempt)): attempt for attempt in attempts}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of what was written.

    Returning the read-back scan cuts the lineage: later steps start from
    the files, not from a recomputation of the input.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

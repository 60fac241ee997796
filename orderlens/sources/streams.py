"""Streaming reads of the raw tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import SCHEMAS

# Files per micro-batch: large enough that a feed of many files is merged
# in few batches, each of which rewrites a keyed table at most once.
FILES_PER_BATCH = 100
STATE_STORE = "spark.sql.streaming.stateStore"
# State on disk with a fixed share of memory; counting its rows would double the reads.
DISK_STATE = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, path: str, table: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``table`` at ``path`` with its declared schema.

    New files are taken in arrival order, ``files_per_batch`` per
    micro-batch. ``path`` is a folder of Parquet files, or a single local
    Parquet file, which is then streamed from its folder through a
    file-name filter.
    """
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("maxFilesPerTrigger", files_per_batch))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state on the executors' disks instead of in memory.

    A query keeps the settings it was started with, so the session gets its own back.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

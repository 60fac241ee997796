"""Writing tables safely: constraint checks, idempotent batch appends, typed tables.

* ``check_constraint`` rejects a whole batch before anything is written when
  any row makes the predicate FALSE (NULL passes, as a SQL CHECK does).
* ``append_batch`` appends a batch as its own ``load_batch`` partition
  folder. A batch that was already written completely is skipped and an
  interrupted write is never read, so a retried or replayed batch counts once
  and nothing written earlier is deleted; one batch can also be read alone.
* ``create_namespace`` / ``create_typed_table`` / ``append_rows`` declare
  catalog tables with explicit types and insert rows cast to those types.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.sources.storage import committed_attempts, write_attempt

BATCH_COLUMN = "load_batch"


class ConstraintViolation(Exception):
    """A batch broke a declared constraint; nothing was written."""


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is FALSE (NULL counts as passing)."""
    return df.where(~predicate)


def check_constraint(df: DataFrame, predicate: Column, name: str) -> None:
    """Raise ``ConstraintViolation`` if any row breaks ``predicate``.

    Stops at the first offending row found by any task.
    """
    if violations(df, predicate).limit(1).count() > 0:
        raise ConstraintViolation(f"constraint {name} failed; the batch was not written")


def append_batch(df: DataFrame, path: str, batch_id: str | int) -> bool:
    """Append ``df`` to the table at ``path`` as folder ``load_batch=<batch_id>``.

    A batch that is already stored completely (a retry or replay) is not
    written again; what an interrupted attempt left behind is never read.
    Returns whether rows were written.
    """
    folder = os.path.join(path, f"{BATCH_COLUMN}={batch_id}")
    if committed_attempts(df.sparkSession, folder):
        return False
    write_attempt(df, folder)
    return True


def read_batches(spark: SparkSession, path: str, schema: str,
                 batch_id: str | int | None = None, without: str | int | None = None) -> DataFrame:
    """The table at ``path``, or only the batch ``batch_id`` of it, or all but the batch ``without``."""
    batch = "*" if batch_id is None else batch_id
    stored = committed_attempts(spark, os.path.join(path, f"{BATCH_COLUMN}={batch}"))
    stored.pop(f"{BATCH_COLUMN}={without}", None)
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*stored.values())


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def create_typed_table(spark: SparkSession, namespace: str, table: str, ddl: str) -> str:
    """Declare ``namespace.table`` with the given column types (Parquet storage)."""
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")
    return name


def append_rows(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table``, casting each column to the declared type.

    Columns are matched by name; a column missing from ``df`` is inserted as
    a typed NULL. Nothing is trimmed, deduplicated or dropped.
    """
    target: StructType = df.sparkSession.table(table).schema
    present = set(df.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields]
    df.select(*cols).write.insertInto(table)

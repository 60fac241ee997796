"""Jobs that clean, validate and persist the raw feeds.

Every job writes under a folder of its own in the shared storage root (see
``orderlens.sources.storage``) and returns a scan of what it wrote, so the
returned rows are the stored rows and downstream steps start from files,
not from a recomputation.

Failing jobs (a strict cleaning that meets an unreadable value, a rating
batch with an out-of-range score) raise before anything is written; the
``run_*`` entry points turn that failure into an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.deliveries import clean_lines, typed_deliveries, unreadable
from orderlens.sources.storage import run_folder, write_table
from orderlens.sources.streams import FILES_PER_BATCH, read_stream
from orderlens.sources.tables import (
    CLEAN_DELIVERY_SCHEMA,
    RATING_SCHEMA,
    SCHEMAS,
    open_tables,
    table_path,
)
from orderlens.sources.writers import (
    ConstraintViolation,
    append_batch,
    append_rows,
    check_constraint,
    create_namespace,
    create_typed_table,
    read_batches,
)

RATING_RANGE = (1, 5)


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def clean_order_lines(raw_lines: DataFrame, out_path: str) -> DataFrame:
    """Write cleaned order lines (missing lists as NULL) and return the stored rows.

    Row for row: identical lines stay separate pizzas.
    """
    return write_table(clean_lines(raw_lines), out_path)


def clean_deliveries(raw_deliveries: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Typed deliveries, one per order, with unreadable rows also quarantined raw.

    Resent identical rows collapse. A present value that cannot be read
    becomes NULL in the typed table, and the row's raw text goes to the
    quarantine so it can be fixed and resent.
    """
    distinct_rows = raw_deliveries.distinct()
    write_table(distinct_rows.where(unreadable()), quarantine_path)
    return write_table(typed_deliveries(distinct_rows), out_path)


class UnreadableDeliveries(ConstraintViolation):
    """A courier row held a value that could not be read; nothing was written."""


def clean_deliveries_strict(raw_deliveries: DataFrame, out_path: str) -> DataFrame:
    """Typed deliveries row for row; the whole batch fails on any unreadable value."""
    if raw_deliveries.where(unreadable()).limit(1).count() > 0:
        raise UnreadableDeliveries("a courier row holds an unreadable value; nothing was written")
    return write_table(typed_deliveries(raw_deliveries), out_path)


# ---------------------------------------------------------------------------
# Ratings
# ---------------------------------------------------------------------------

def rating_in_range(lo: int = RATING_RANGE[0], hi: int = RATING_RANGE[1]):
    """The ratings table's check: a rating is NULL or within lo..hi."""
    return F.col("rating").isNull() | F.col("rating").between(lo, hi)


def load_ratings(ratings: DataFrame, table: str, batch_id: str | None = None) -> DataFrame:
    """Append a batch of ratings after checking every rating; all or nothing.

    Raises ``ConstraintViolation`` (and appends nothing) when any rating is
    outside the range. Returns the rows appended by this batch.
    """
    batch_id = batch_id or uuid.uuid4().hex
    rows = ratings.select("order_id", "runner_id", "rating")
    check_constraint(rows, rating_in_range(), "rating between 1 and 5")
    append_batch(rows, table, batch_id)
    return read_batches(ratings.sparkSession, table, RATING_SCHEMA, batch_id)


def load_ratings_quarantine(ratings: DataFrame, table: str, quarantine: str,
                            batch_id: str | None = None) -> DataFrame:
    """Append valid ratings; divert out-of-range ones to a quarantine table.

    Valid plus quarantined rows are exactly the input rows. Returns the
    valid rows appended by this batch.
    """
    batch_id = batch_id or uuid.uuid4().hex
    rows = ratings.select("order_id", "runner_id", "rating")
    valid = rating_in_range()
    append_batch(rows.where(valid), table, batch_id)
    append_batch(rows.where(~valid), quarantine, batch_id)
    return read_batches(ratings.sparkSession, table, RATING_SCHEMA, batch_id)


# ---------------------------------------------------------------------------
# Typed loyalty tables in a namespace
# ---------------------------------------------------------------------------

LOYALTY_TABLES = ("purchases", "menu", "members")


def load_loyalty_tables(spark: SparkSession, inputs: dict[str, DataFrame], namespace: str,
                        location: str) -> DataFrame:
    """Declare typed loyalty tables in ``namespace`` and append the raw rows unchanged.

    Returns one row per table with the number of rows read back from it.
    """
    create_namespace(spark, namespace, location)
    counts = []
    for name in LOYALTY_TABLES:
        table = create_typed_table(spark, namespace, name, SCHEMAS[name])
        append_rows(inputs[name], table)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


# ---------------------------------------------------------------------------
# Keyed merge of courier rows
# ---------------------------------------------------------------------------

def upsert_deliveries(spark: SparkSession, source: str, table: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge courier rows into a deliveries table keyed by order, batch by batch.

    The raw rows are read as a stream in file order, typed as in
    ``clean_deliveries`` and appended with their place in that order; readers
    take the newest row of each order (``current_deliveries``). So a batch
    replaces and inserts orders without rewriting any, and Spark's file sink
    makes a batch that is replayed after a stop count once.
    Returns the table after the last batch.
    """
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    rows = read_stream(spark, source, "runner_orders", files_per_batch).select("*", arrived.alias("arrived"))
    (typed_deliveries(rows, "arrived").writeStream.format("parquet").option("path", table)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return current_deliveries(spark.read.parquet(table))


def current_deliveries(rows: DataFrame) -> DataFrame:
    """One row per order: the one that ``arrived`` last."""
    values = [c for c in rows.columns if c not in ("order_id", "arrived")]
    return (rows.groupBy("order_id").agg(F.max_by(F.struct(*values), "arrived").alias("newest"))
            .select("order_id", "newest.*"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "clean_order_lines")
    return clean_order_lines(open_tables(spark, tables_dir).customer_orders,
                             os.path.join(out, "order_lines"))


def run_clean_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "clean_deliveries")
    return clean_deliveries(open_tables(spark, tables_dir).runner_orders,
                            os.path.join(out, "deliveries"), os.path.join(out, "quarantine"))


def run_clean_deliveries_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "clean_deliveries_strict")
    try:
        return clean_deliveries_strict(open_tables(spark, tables_dir).runner_orders,
                                       os.path.join(out, "deliveries"))
    except UnreadableDeliveries:
        return spark.createDataFrame([], CLEAN_DELIVERY_SCHEMA)


def run_load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "load_ratings")
    try:
        return load_ratings(open_tables(spark, tables_dir).runner_ratings,
                            os.path.join(out, "ratings"))
    except ConstraintViolation:
        return spark.createDataFrame([], RATING_SCHEMA)


def run_load_ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "load_ratings_quarantine")
    return load_ratings_quarantine(open_tables(spark, tables_dir).runner_ratings,
                                   os.path.join(out, "ratings"), os.path.join(out, "quarantine"))


def run_load_loyalty_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "load_loyalty_tables")
    t = open_tables(spark, tables_dir)
    namespace = "loyalty_" + os.path.basename(out).replace("-", "_").lower()
    inputs = {name: getattr(t, name) for name in LOYALTY_TABLES}
    return load_loyalty_tables(spark, inputs, namespace, os.path.join(out, "warehouse"))


def run_upsert_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "upsert_deliveries")
    return upsert_deliveries(spark, table_path(tables_dir, "runner_orders"),
                             os.path.join(out, "deliveries"), os.path.join(out, "checkpoint"))

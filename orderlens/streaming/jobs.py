"""Continuous versions of the cleaning, loading and counting jobs.

Each job reads a raw table as a Structured Streaming file source (new files
are picked up in arrival order, ``files_per_batch`` per micro-batch) and
keeps its result current in a table. The job's checkpoint records which
files each batch covered and the aggregation state, so a stopped job
resumes where it left off:

* appended tables use the Parquet file sink, whose commit log makes each
  batch visible exactly once even if the batch is retried;
* running totals keep their state in the state store, and each batch writes
  a complete snapshot of the totals under its batch number, also when it is
  replayed, so that its state is saved;
* split outputs (valid and quarantined ratings) are written per batch into
  folders named by the batch number; a replayed batch whose folders are
  already committed writes nothing;
* alerts are written per batch in the same way, and readers take one complete
  write of each batch, so a replayed batch repeats none.

Late rows (older timestamps arriving after newer ones) are counted like any
other: none of these results is windowed by event time, so no watermark
drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import columns as C
from orderlens.plans.deliveries import clean_lines, timed_deliveries
from orderlens.plans.loading import rating_in_range
from orderlens.plans.loyalty import menu_items
from orderlens.sources.snapshots import Snapshots
from orderlens.sources.storage import run_folder, write_attempt
from orderlens.sources.streams import FILES_PER_BATCH, disk_state, read_stream
from orderlens.sources.tables import RATING_SCHEMA, read_table, table_path
from orderlens.sources.writers import BATCH_COLUMN, append_batch, read_batches

RUN_TO_END = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or RUN_TO_END)).start())


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def _totals_writer(totals: DataFrame, result: str, schema: str):
    """Each micro-batch writes the complete running totals as a numbered snapshot."""
    snapshots = Snapshots(totals.sparkSession, result, schema)
    return (totals.writeStream.outputMode("complete")
            .foreachBatch(lambda df, batch_id: snapshots.write(df, batch_id)))


# ---------------------------------------------------------------------------
# Streaming queries: start them with any trigger (for example
# {"processingTime": "1 minute"}) and they keep their results current;
# the stream_* functions run them to the end of the available input.
# ---------------------------------------------------------------------------

def start_clean_order_lines(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH,
                            trigger: dict | None = None) -> StreamingQuery:
    """Clean order lines as they arrive and append them to the cleaned table."""
    lines = clean_lines(read_stream(spark, source, "customer_orders", files_per_batch))
    return _start(lines.writeStream.format("parquet").option("path", table), checkpoint, trigger)


def _spend_totals(spark: SparkSession, source: str, menu: DataFrame, files_per_batch: int) -> DataFrame:
    purchases = read_stream(spark, source, "purchases", files_per_batch)
    return (purchases.select("customer_id", "product_id")
            .join(menu_items(menu).select("product_id", "price"), "product_id")
            .groupBy("customer_id").agg(F.sum("price").alias("total_sales")))


SPEND_SCHEMA = "customer_id string, total_sales bigint"
HOUR_SCHEMA = "order_hour int, total_pizzas bigint"
RUNNER_SCHEMA = "runner_id bigint, successful_deliveries bigint"
ALERT_SCHEMA = ("order_id bigint, order_time timestamp_ntz, runner_id bigint, delivered_at timestamp_ntz, "
                "minutes_taken double")


def start_customer_spend(spark: SparkSession, source: str, menu: DataFrame, result: str,
                         checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running spend per customer, from streamed purchases and the static menu."""
    writer = _totals_writer(_spend_totals(spark, source, menu, files_per_batch), result, SPEND_SCHEMA)
    return _start(writer, checkpoint, trigger)


def _hour_totals(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    lines = read_stream(spark, source, "customer_orders", files_per_batch)
    return (lines.groupBy(F.hour("order_time").cast("int").alias("order_hour"))
            .agg(F.count("pizza_id").alias("total_pizzas")))


def start_volume_by_hour(spark: SparkSession, source: str, result: str, checkpoint: str,
                         files_per_batch: int = FILES_PER_BATCH,
                         trigger: dict | None = None) -> StreamingQuery:
    """Pizzas per hour of day, kept current as order lines arrive."""
    writer = _totals_writer(_hour_totals(spark, source, files_per_batch), result, HOUR_SCHEMA)
    return _start(writer, checkpoint, trigger)


def _runner_totals(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    rows = read_stream(spark, source, "runner_orders", files_per_batch)
    delivered = (rows.where(C.is_delivered("cancellation"))
                 .select("order_id", "runner_id").dropDuplicates(["order_id"]))
    return delivered.groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_deliveries"))


def start_runner_deliveries(spark: SparkSession, source: str, result: str, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH,
                            trigger: dict | None = None) -> StreamingQuery:
    """Delivered orders per courier, each order counted once despite resent rows.

    Deduplication keeps the delivered order ids seen so far in the state
    store, so a resent copy arriving in any later batch is recognised.
    """
    writer = _totals_writer(_runner_totals(spark, source, files_per_batch), result, RUNNER_SCHEMA)
    return _start(writer, checkpoint, trigger)


def start_ratings_quarantine(spark: SparkSession, source: str, table: str, quarantine: str,
                             checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append valid ratings and quarantine out-of-range ones as they are submitted."""
    ratings = read_stream(spark, source, "runner_ratings", files_per_batch)
    valid = rating_in_range()

    def split(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", "runner_id", "rating")
        append_batch(rows.where(valid), table, batch_id)
        append_batch(rows.where(~valid), quarantine, batch_id)

    return _start(ratings.writeStream.foreachBatch(split), checkpoint, trigger)


def start_late_delivery_alerts(spark: SparkSession, orders: str, deliveries: str, alerts: str, checkpoint: str,
                               promise_minutes: int = 45, files_per_batch: int = FILES_PER_BATCH,
                               trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per delivery that took longer than promised.

    Order lines and courier rows may arrive in any order and any time apart,
    so one short state row per order keeps its times and its delivery for good,
    on disk. A batch looks at the orders it has rows of, and leaves out alerts
    that earlier batches raised.
    """
    placed = read_stream(spark, orders, "customer_orders", files_per_batch).select("order_id", "order_time")
    done = (timed_deliveries(read_stream(spark, deliveries, "runner_orders", files_per_batch))
            .select("order_id", F.struct("delivered_at", "runner_id").alias("delivery")))
    known = (placed.unionByName(done, allowMissingColumns=True).groupBy("order_id")
             .agg(F.collect_set("order_time").alias("order_times"), F.min("delivery").alias("delivery")))
    taken = C.elapsed_micros("order_time", "delivered_at")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        late = (batch.select("order_id", F.explode("order_times").alias("order_time"), "delivery.runner_id",
                             "delivery.delivered_at")
                .where(taken > promise_minutes * C.MICROS_PER_MINUTE)
                .withColumn("minutes_taken", taken / C.MICROS_PER_MINUTE))
        raised = read_batches(batch.sparkSession, alerts, ALERT_SCHEMA, without=batch_id)
        # Also when a batch is replayed, since its state is saved while its alerts are computed.
        write_attempt(late.join(raised, ["order_id", "order_time"], "left_anti"), f"{alerts}/{BATCH_COLUMN}={batch_id}")

    with disk_state(spark):
        return _start(known.writeStream.outputMode("update").foreachBatch(raise_alerts), checkpoint, trigger)


def stream_clean_order_lines(spark: SparkSession, source: str, table: str, checkpoint: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the order-line cleaning to the end of its input; return the cleaned table."""
    _finish(start_clean_order_lines(spark, source, table, checkpoint, files_per_batch))
    return spark.read.parquet(table)


def stream_customer_spend(spark: SparkSession, source: str, menu: DataFrame, result: str,
                          checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the spend totals to the end of their input; return the current totals."""
    _finish(start_customer_spend(spark, source, menu, result, checkpoint, files_per_batch))
    return Snapshots(spark, result, SPEND_SCHEMA).latest()


def stream_volume_by_hour(spark: SparkSession, source: str, result: str, checkpoint: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the hourly volume to the end of its input; return the current counts."""
    _finish(start_volume_by_hour(spark, source, result, checkpoint, files_per_batch))
    return Snapshots(spark, result, HOUR_SCHEMA).latest()


def stream_runner_deliveries(spark: SparkSession, source: str, result: str, checkpoint: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the courier delivery counts to the end of their input; return them."""
    _finish(start_runner_deliveries(spark, source, result, checkpoint, files_per_batch))
    return Snapshots(spark, result, RUNNER_SCHEMA).latest()


def stream_ratings_quarantine(spark: SparkSession, source: str, table: str, quarantine: str,
                              checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the rating split to the end of its input; return the ratings table."""
    _finish(start_ratings_quarantine(spark, source, table, quarantine, checkpoint, files_per_batch))
    return read_batches(spark, table, RATING_SCHEMA)


def stream_late_delivery_alerts(spark: SparkSession, orders: str, deliveries: str, alerts: str, checkpoint: str,
                                promise_minutes: int = 45, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the alerts to the end of their input; return the alerts table."""
    _finish(start_late_delivery_alerts(spark, orders, deliveries, alerts, checkpoint, promise_minutes, files_per_batch))
    return read_batches(spark, alerts, ALERT_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_stream_clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_clean_order_lines")
    return stream_clean_order_lines(spark, table_path(tables_dir, "customer_orders"),
                                    os.path.join(out, "order_lines"), os.path.join(out, "checkpoint"))


def run_stream_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_customer_spend")
    return stream_customer_spend(spark, table_path(tables_dir, "purchases"),
                                 read_table(spark, tables_dir, "menu"),
                                 os.path.join(out, "totals"), os.path.join(out, "checkpoint"))


def run_stream_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_volume_by_hour")
    return stream_volume_by_hour(spark, table_path(tables_dir, "customer_orders"),
                                 os.path.join(out, "totals"), os.path.join(out, "checkpoint"))


def run_stream_runner_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_runner_deliveries")
    return stream_runner_deliveries(spark, table_path(tables_dir, "runner_orders"),
                                    os.path.join(out, "totals"), os.path.join(out, "checkpoint"))


def run_stream_ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_ratings_quarantine")
    return stream_ratings_quarantine(spark, table_path(tables_dir, "runner_ratings"),
                                     os.path.join(out, "ratings"), os.path.join(out, "quarantine"),
                                     os.path.join(out, "checkpoint"))


def run_stream_late_delivery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_late_delivery_alerts")
    return stream_late_delivery_alerts(spark, table_path(tables_dir, "customer_orders"),
                                       table_path(tables_dir, "runner_orders"),
                                       os.path.join(out, "alerts"), os.path.join(out, "checkpoint"))

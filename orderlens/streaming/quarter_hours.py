"""Pizzas per quarter of an hour, published once and never changed.

A quarter hour closes when an order has arrived that was placed ``lateness``
after its end. Lines that come later go to a table of their own, so published
figures stay as they are and still no line is lost. What a batch needs from
earlier ones is small: the counts of the quarter hours that are still open, and
the latest order time so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import columns as C
from orderlens.sources.snapshots import Snapshots
from orderlens.sources.storage import run_folder
from orderlens.sources.streams import FILES_PER_BATCH, read_stream
from orderlens.sources.tables import SCHEMAS, table_path
from orderlens.sources.writers import append_batch, read_batches

QUARTER = 15 * C.MICROS_PER_MINUTE
LATENESS_DAYS = 3
LOAD_SCHEMA = "quarter_start timestamp_ntz, pizzas bigint"
# Open quarter hours by their start in microseconds; a row without a start holds the latest order time.
OPEN_SCHEMA = "start bigint, pizzas bigint, clock bigint"


def start_quarter_hour_load(spark: SparkSession, source: str, root: str, checkpoint: str,
                            lateness_days: int = LATENESS_DAYS, files_per_batch: int = FILES_PER_BATCH,
                            trigger: dict | None = None) -> StreamingQuery:
    """Publish each quarter hour under ``root``/published when it closes, and later lines under ``root``/late."""
    still_open = Snapshots(spark, f"{root}/open", OPEN_SCHEMA)
    closed_after = QUARTER + lateness_days * 24 * 60 * C.MICROS_PER_MINUTE

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored = still_open.latest(before=batch_id)
        clock = stored.agg(F.max("clock")).first()[0]
        placed = C.micros_since_epoch("order_time")
        lines = batch.withColumn("start", placed - F.pmod(placed, F.lit(QUARTER)))
        is_late = F.lit(clock is not None) & (F.col("start") + closed_after <= F.lit(clock or 0))
        append_batch(lines.where(is_late).drop("start"), f"{root}/late", batch_id)

        # One pass over the lines counts them and finds the latest order time.
        counts = (lines.where(~is_late).groupBy("start")
                  .agg(F.count("pizza_id").alias("pizzas"), F.max(placed).alias("clock"))
                  .unionByName(stored).groupBy("start").agg(F.sum("pizzas").alias("pizzas"), F.max("clock").alias("clock")))
        counts = counts.persist()
        clock = max(clock or 0, counts.agg(F.max("clock")).first()[0] or 0)
        closes = F.col("start") + closed_after <= clock
        append_batch(counts.where(closes & (F.col("pizzas") > 0))
                     .select(C.timestamp_of_micros("start").alias("quarter_start"), "pizzas"), f"{root}/published", batch_id)
        newest = spark.createDataFrame([(None, None, clock)], OPEN_SCHEMA)
        still_open.write(counts.where(~closes).unionByName(newest).coalesce(1), batch_id)
        counts.unpersist()

    lines = read_stream(spark, source, "customer_orders", files_per_batch)
    return (lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def published_load(spark: SparkSession, root: str) -> DataFrame:
    """The figures as published."""
    return read_batches(spark, f"{root}/published", LOAD_SCHEMA)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that arrived after their quarter hour had been published."""
    return read_batches(spark, f"{root}/late", SCHEMAS["customer_orders"])


def final_load(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas per closed quarter hour, published and late ones together."""
    placed = C.micros_since_epoch("order_time")
    late = (late_lines(spark, root).where("pizza_id IS NOT NULL")
            .select(C.timestamp_of_micros(placed - F.pmod(placed, F.lit(QUARTER))).alias("quarter_start"),
                    F.lit(1).cast("bigint").alias("pizzas")))
    return (published_load(spark, root).unionByName(late).groupBy("quarter_start").agg(F.sum("pizzas").alias("pizzas")))


def run_stream_quarter_hour_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_quarter_hour_load")
    start_quarter_hour_load(spark, table_path(tables_dir, "customer_orders"), out, f"{out}/checkpoint").awaitTermination()
    return final_load(spark, out)

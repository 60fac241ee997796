"""How many customers were active in any range of days, from stored daily summaries.

Each day's customers are kept as a sketch of bounded size. Sketches of several
days join into one that counts every customer once, so a range is answered
without reading its orders again. A load that brings orders for earlier days
adds further sketches for these days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import run_folder
from orderlens.sources.tables import open_tables
from orderlens.sources.writers import append_batch, read_batches

SUMMARY_SCHEMA = "day date, customers binary"
# 2**14 registers: a standard error below 1%.
SKETCH_BITS = 14


def store_daily_customers(lines: DataFrame, table: str, batch_id: str | int) -> DataFrame:
    """Add one summary per day of ``lines`` to ``table``; return all stored summaries.

    A batch that is stored already changes nothing.
    """
    daily = (lines.groupBy(F.to_date("order_time").alias("day"))
             .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")))
    append_batch(daily, table, batch_id)
    return read_batches(lines.sparkSession, table, SUMMARY_SCHEMA)


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> float:
    """Estimated number of different customers active from ``first`` to ``last``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return float(chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def active_customers_trailing(summaries: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """Customers active in the ``short`` and ``long`` ranges up to each day, days without orders included.

    Days are dealt out in blocks as long as the longer range; each block also
    gets the block before it, so that every range is complete in one task.
    """
    number = F.date_diff("day", F.lit(dt.date(1970, 1, 1)))
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    daily = summaries.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    known = calendar.join(daily, "day", "left").withColumn("number", number)
    own = F.floor(F.col("number") / long)
    blocks = known.withColumn("own", own).withColumn("block", F.explode(F.array(own, own + 1)))

    def active(size: int) -> F.Column:
        up_to_day = Window.partitionBy("block").orderBy("number").rangeBetween(1 - size, 0)
        estimate = F.hll_sketch_estimate(F.hll_union_agg("customers").over(up_to_day))
        return F.coalesce(estimate.cast("double"), F.lit(0.0))

    ranges = blocks.withColumns({f"customers_{short}d": active(short), f"customers_{long}d": active(long)})
    return ranges.where("block = own").select("day", f"customers_{short}d", f"customers_{long}d")


def run_active_customers_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = open_tables(spark, tables_dir).customer_orders
    return active_customers_trailing(store_daily_customers(lines, run_folder(spark, "daily_customers"), 0))

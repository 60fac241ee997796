"""When pizzas are ordered: sales with all subtotals, unusual days, orders that wait in the kitchen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.deliveries import delivered_lines, deliveries
from orderlens.plans.prices import price_periods
from orderlens.sources.tables import open_tables

HOUR = 60 * C.MICROS_PER_MINUTE


def sales_subtotals(lines: DataFrame, raw_deliveries: DataFrame, prices: DataFrame) -> DataFrame:
    """Delivered pizzas and revenue by pizza type, weekday and hour, with every subtotal.

    In a subtotal, NULL stands for all values of a column. Pizzas cost what
    was valid on their order date; without a known price they add nothing.
    They are counted per date and hour before they meet their price.
    """
    sold = (delivered_lines(lines, raw_deliveries).where("pizza_id IS NOT NULL")
            .groupBy("pizza_id", F.to_date("order_time").alias("day"), F.hour("order_time").alias("hour"))
            .agg(F.count("*").alias("units")))
    periods = price_periods(prices.withColumnRenamed("pizza_id", "product_id"))
    valid = ((F.col("pizza_id") == F.col("product_id")) & (F.col("day") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))))
    paid = F.col("units") * F.coalesce("price", F.lit(0))
    return (sold.join(periods, valid, "left").withColumn("weekday", C.sunday_first_weekday("day"))
            .cube("pizza_id", "weekday", "hour")
            .agg(F.sum("units").alias("pizzas"), F.sum(paid).cast("bigint").alias("revenue")))


def _median(values: Column, size: int) -> Column:
    """Median of an array with an even number of values."""
    in_order = F.array_sort(values)
    return (in_order[size // 2 - 1] + in_order[size // 2]) / 2


def unusual_demand_days(lines: DataFrame, factor: float = 5, weeks: int = 4) -> DataFrame:
    """Days on which a pizza type was ordered far more or less than on the same weekday of the weeks around.

    Expected demand is the median over ``weeks`` weeks before and after the
    day, which a single odd day cannot move. Lines are counted per type and
    day first; what follows is one short series per type.
    """
    counted = (lines.groupBy("pizza_id", F.to_date("order_time").alias("day")).agg(F.count("*").alias("ordered")))
    # NULL is no type, but its dates belong to the calendar.
    dates = counted.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every_day = F.sequence(dates.select("first").scalar(), dates.select("last").scalar())
    series = (counted.where("pizza_id IS NOT NULL").select("pizza_id").distinct()
              .withColumn("day", F.explode(every_day)).join(counted, ["pizza_id", "day"], "left")
              .withColumn("ordered", F.coalesce("ordered", F.lit(0))))
    same_weekday = Window.partitionBy("pizza_id", F.dayofweek("day")).orderBy("day")
    around = [F.lag("ordered", k).over(same_weekday) for k in range(-weeks, weeks + 1) if k]
    judged = (series.withColumn("around", F.array(*around)).where(F.forall("around", lambda n: n.isNotNull()))
              .withColumn("expected", _median(F.col("around"), 2 * weeks)))
    distance = F.transform("around", lambda n: F.abs(n - F.col("expected")))
    return (judged.withColumn("spread", F.greatest(_median(distance, 2 * weeks), F.lit(1.0)))
            .where(F.abs(F.col("ordered") - F.col("expected")) > factor * F.col("spread"))
            .select("pizza_id", "day", "ordered", "expected", "spread"))


def kitchen_backlog(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Most orders waiting at once, and their mean number, in every hour with a waiting order.

    Waits are cut at full hours. Starts and ends at the same moment are added
    up before they are put in order, so an hour holds one row per moment.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    waits = (placed.join(deliveries(raw_deliveries, "pickup_time"), "order_id")
             .select(C.micros_since_epoch("order_time").alias("begin"), C.micros_since_epoch("pickup_time").alias("end"))
             .where("end > begin"))
    first = F.col("begin") - F.pmod("begin", F.lit(HOUR))
    parts = (waits.withColumn("slot", F.explode(F.sequence(first, F.col("end") - 1, F.lit(HOUR))))
             .select("slot", F.greatest("begin", "slot").alias("begin"), F.least("end", F.col("slot") + HOUR).alias("end")))
    changes = parts.select("slot", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("slot", "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("slot").orderBy("at")
    waiting = moments.select("slot", F.sum("change").over(in_order).alias("orders"),
                             (F.lead("at").over(in_order) - F.col("at")).alias("micros"))
    return (waiting.groupBy("slot").agg(F.max("orders").alias("peak_orders"),
                                        (F.sum(F.col("orders") * F.col("micros")) / HOUR).alias("mean_orders"))
            .select(C.timestamp_of_micros("slot").alias("hour_start"), "peak_orders", "mean_orders"))


def run_sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sales_subtotals(t.customer_orders, t.runner_orders, t.pizza_prices)


def run_unusual_demand_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_demand_days(open_tables(spark, tables_dir).customer_orders)


def run_kitchen_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return kitchen_backlog(t.customer_orders, t.runner_orders)

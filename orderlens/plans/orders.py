"""Order volume analyses over delivery order lines.

A line is one pizza; identical lines are separate pizzas. Counts of pizzas
count lines with a pizza_id (cancelled orders included unless a report says
"delivered"). Reports that need the delivery outcome reduce the lines per
order (or per order and customer) before joining, so the join moves one row
per order rather than one per pizza.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.ranking import top_k, top_with_ties
from orderlens.plans.deliveries import deliveries, delivered_lines, delivered_order_ids
from orderlens.sources.tables import open_tables


def items_ordered(lines: DataFrame) -> DataFrame:
    """Total pizzas ordered, cancelled orders included."""
    return lines.agg(F.count("pizza_id").alias("total_pizzas_ordered"))


def unique_customers(lines: DataFrame, key: str = "customer_id",
                     alias: str = "unique_customers") -> DataFrame:
    """Distinct values of ``key`` over all lines (customers by default)."""
    return lines.agg(F.count_distinct(key).alias(alias))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders placed, whatever their outcome."""
    return unique_customers(lines, key="order_id", alias="unique_orders")


def deliveries_per_runner(raw_deliveries: DataFrame) -> DataFrame:
    """Delivered orders per courier; couriers without any are absent."""
    return (raw_deliveries.where(C.is_delivered("cancellation"))
            .select("runner_id", "order_id").distinct()
            .groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_deliveries")))


def delivered_by_item(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza type, unknown types included.

    The two needed columns of the lines meet the delivered order ids in one
    shuffle on ``order_id``; the count per type then combines map-side.
    """
    typed = lines.where(F.col("pizza_id").isNotNull()).select("order_id", "pizza_id")
    return (delivered_lines(typed, raw_deliveries)
            .groupBy("pizza_id").agg(F.count(F.lit(1)).alias("number_sold")))


def items_by_customer(lines: DataFrame) -> DataFrame:
    """Pizzas per customer and pizza type, long form, cancelled included."""
    return (lines.where(F.col("pizza_id").isNotNull())
            .groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("number_sold")))


def _largest(per_order: DataFrame) -> DataFrame:
    return top_k(per_order, [F.col("pizzas_in_order").desc(), F.col("order_id").asc()], 1)


def largest_order(lines: DataFrame) -> DataFrame:
    """The order with most pizzas (smallest id on a tie), any outcome."""
    return _largest(lines.groupBy("order_id").agg(F.count("pizza_id").alias("pizzas_in_order")))


def largest_delivered_order(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """The delivered order with most pizzas (smallest id on a tie)."""
    per_order = lines.groupBy("order_id").agg(F.count("pizza_id").alias("pizzas_in_order"))
    return _largest(per_order.join(delivered_order_ids(raw_deliveries), "order_id", "left_semi"))


def _changed(col: str):
    return C.is_present(col, C.LIST_MISSING)


def changes_per_customer(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Per customer: delivered pizzas with a topping change, and without."""
    change = _changed("exclusions") | _changed("extras")
    flagged = lines.select("order_id", "customer_id", change.alias("changed"))
    return (delivered_lines(flagged, raw_deliveries)
            .groupBy("customer_id")
            .agg(F.count_if(F.col("changed")).alias("with_changes"),
                 F.count_if(~F.col("changed")).alias("no_changes")))


def items_with_both_changes(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra."""
    both = _changed("exclusions") & _changed("extras")
    per_order = lines.where(both).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    delivered = per_order.join(delivered_order_ids(raw_deliveries), "order_id", "left_semi")
    return delivered.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("both_changes"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day (0-23), over all dates."""
    return (lines.groupBy(F.hour("order_time").cast("int").alias("order_hour"))
            .agg(F.count("pizza_id").alias("total_pizzas")))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per weekday, Sunday = 0 to Saturday = 6."""
    return (lines.groupBy(C.sunday_first_weekday("order_time").alias("order_weekday"))
            .agg(F.count("pizza_id").alias("total_volume")))


def hourly_weekday_heatmap(lines: DataFrame) -> DataFrame:
    """Orders and pizzas per (weekday, hour) cell."""
    return (lines.groupBy(C.sunday_first_weekday("order_time").alias("weekday"),
                          F.hour("order_time").cast("int").alias("hour"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count("pizza_id").alias("pizzas")))


def customer_order_summary(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, outcomes and first and last order time."""
    per_order = (lines.groupBy("customer_id", "order_id")
                 .agg(F.count("pizza_id").alias("pizzas"),
                      F.min("order_time").alias("first_time"),
                      F.max("order_time").alias("last_time")))
    outcome = deliveries(raw_deliveries, "runner_id").select("order_id", "delivered")
    rows = per_order.join(outcome, "order_id", "left")
    return (rows.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("pizzas").alias("pizzas"),
                 F.count(F.when(F.col("delivered"), F.lit(1))).alias("delivered_orders"),
                 F.count(F.when(~F.col("delivered"), F.lit(1))).alias("cancelled_orders"),
                 F.min("first_time").alias("first_order_time"),
                 F.max("last_time").alias("last_order_time")))


def order_funnel_daily(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Daily funnel: placed, assigned, picked up, delivered and cancelled orders."""
    placed = lines.select("order_id", F.to_date("order_time").alias("day")).distinct()
    outcome = deliveries(raw_deliveries, "pickup_time").select(
        "order_id", F.lit(True).alias("assigned"), "pickup_time", "delivered")
    rows = placed.join(outcome, "order_id", "left")
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("placed"),
                 F.count(F.when(F.col("assigned"), F.lit(1))).alias("assigned"),
                 F.count("pickup_time").alias("picked_up"),
                 F.count(F.when(F.col("delivered"), F.lit(1))).alias("delivered"),
                 F.count(F.when(~F.col("delivered"), F.lit(1))).alias("cancelled")))


def customer_reorder_gaps(lines: DataFrame) -> DataFrame:
    """Mean and longest gap in hours between a customer's consecutive orders.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1),
    so it needs no ordering. The longest gap is the larger of the gaps inside
    each clock hour and the gaps across consecutive hours with orders; both
    are windows over bounded groups (one customer-hour, or one customer's
    hours with orders), so a customer with a huge share of all orders is
    split by hour instead of being sorted in a single task.
    """
    orders = (lines.groupBy("customer_id", "order_id").agg(F.min("order_time").alias("t"))
              .withColumn("hour", F.date_trunc("hour", "t")))
    micros = C.elapsed_micros

    in_hour = Window.partitionBy("customer_id", "hour").orderBy("t")
    inner = (orders.withColumn("gap", micros(F.lag("t").over(in_hour), F.col("t")))
             .groupBy("customer_id", "hour")
             .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"),
                  F.max("t").alias("last"), F.max("gap").alias("inner_gap")))
    across = Window.partitionBy("customer_id").orderBy("hour")
    per_day = inner.withColumn("cross_gap", micros(F.lag("last").over(across), F.col("first")))
    stats = (per_day.groupBy("customer_id")
             .agg(F.sum("n").alias("orders"),
                  F.min("first").alias("first"), F.max("last").alias("last"),
                  F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap")))
    hour = 3600.0 * C.MICROS_PER_SECOND
    return (stats.where(F.col("orders") >= 2)
            .select("customer_id", "orders",
                    (micros(F.col("first"), F.col("last")) / hour / (F.col("orders") - 1))
                    .alias("mean_gap_hours"),
                    (F.col("max_gap") / hour).alias("max_gap_hours")))


def approx_unique_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++ sketches).

    Each task builds a fixed-size sketch per month and only sketches are
    shuffled, so the cost does not grow with the number of customers.
    """
    return (lines.groupBy(F.trunc(F.to_date("order_time"), "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")))


def order_contents(lines: DataFrame) -> DataFrame:
    """(customer_id, order_id, order_time, mark, second_mark): orders with equal marks hold the same pizzas.

    The order of lines and of toppings does not matter. Each pizza has two
    64-bit hashes, and their sums over an order's lines stand for its contents,
    so the lines are grouped once, by order, and an order of any size takes one
    short row. Halves of the hashes are summed, which cannot overflow. The time
    is the latest on the order's lines.
    """
    pizza = F.to_json(F.struct("pizza_id", *[F.array_sort(C.split_list(c)).alias(c) for c in ("exclusions", "extras")]))
    hashed = (lines.select("customer_id", "order_id", "order_time", pizza.alias("pizza"))
              .select("customer_id", "order_id", "order_time", F.xxhash64("pizza").alias("hash"),
                      F.xxhash64(F.reverse("pizza")).alias("second_hash")))

    def total(name: str) -> Column:
        halves = F.shiftrightunsigned(name, 32), F.col(name).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.struct(*[F.sum(half) for half in halves])

    return (hashed.groupBy("customer_id", "order_id")
            .agg(F.max("order_time").alias("order_time"), F.xxhash64(total("hash")).alias("mark"),
                 F.xxhash64(total("second_hash")).alias("second_mark")))


def repeat_order_contents(lines: DataFrame) -> DataFrame:
    """How often each customer orders exactly the same pizzas and toppings again."""
    return (order_contents(lines)
            .groupBy("customer_id", "mark", "second_mark").agg(F.count(F.lit(1)).alias("orders"))
            .groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("distinct_contents"))
            .withColumn("repeat_orders", F.col("orders") - F.col("distinct_contents"))
            .withColumn("repeat_share", F.col("repeat_orders") / F.col("orders")))


def reorder_shortlist(lines: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` most repeated order contents, ties kept, with the latest such order.

    Contents ordered only once are no repeats, so customers without any are absent.
    """
    repeated = (order_contents(lines).groupBy("customer_id", "mark", "second_mark")
                .agg(F.count(F.lit(1)).alias("times_ordered"), F.max(F.struct("order_time", "order_id")).alias("last"))
                .where("times_ordered > 1"))
    return (top_with_ties(repeated, "customer_id", F.col("times_ordered").desc(), k, rank="rank")
            .select("customer_id", F.col("last.order_id").alias("last_order_id"), "rank", "times_ordered"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_items_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_ordered(open_tables(spark, tables_dir).customer_orders)


def run_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_customers(open_tables(spark, tables_dir).customer_orders)


def run_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_orders(open_tables(spark, tables_dir).customer_orders)


def run_deliveries_per_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries_per_runner(open_tables(spark, tables_dir).runner_orders)


def run_delivered_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return delivered_by_item(t.customer_orders, t.runner_orders)


def run_items_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_by_customer(open_tables(spark, tables_dir).customer_orders)


def run_largest_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_order(open_tables(spark, tables_dir).customer_orders)


def run_largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return largest_delivered_order(t.customer_orders, t.runner_orders)


def run_changes_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return changes_per_customer(t.customer_orders, t.runner_orders)


def run_items_with_both_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return items_with_both_changes(t.customer_orders, t.runner_orders)


def run_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_hour(open_tables(spark, tables_dir).customer_orders)


def run_volume_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_weekday(open_tables(spark, tables_dir).customer_orders)


def run_hourly_weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_weekday_heatmap(open_tables(spark, tables_dir).customer_orders)


def run_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_order_summary(t.customer_orders, t.runner_orders)


def run_order_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return order_funnel_daily(t.customer_orders, t.runner_orders)


def run_customer_reorder_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_reorder_gaps(open_tables(spark, tables_dir).customer_orders)


def run_approx_unique_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_customers_by_month(open_tables(spark, tables_dir).customer_orders)


def run_repeat_order_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_order_contents(open_tables(spark, tables_dir).customer_orders)


def run_reorder_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorder_shortlist(open_tables(spark, tables_dir).customer_orders)

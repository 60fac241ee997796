"""Revenue, courier cost and margin of delivered pizzas.

Prices are fixed per pizza name (exact match); a pizza whose type or name is
unknown, or whose name has no price, earns nothing. Lines are matched with
delivered orders in one shuffle on the order id and then counted per pizza
type with map-side combining.

Totals that mix grains (revenue per line, courier pay per order) are built
as one union of line-level and order-level contributions followed by a
single aggregate, instead of joining two one-row results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.deliveries import deliveries, delivered_lines
from orderlens.sources.tables import open_tables

# Price of each pizza type, in whole currency units, by exact pizza name.
PIZZA_PRICES: dict[str, int] = {
    "Smokehouse": 12,
    "Garden Patch": 10,
    "Four Cheese": 11,
    "Firecracker": 13,
    "Harbour Catch": 14,
    "Truffle Shroom": 15,
}
# Courier pay per kilometre of a delivered order.
PER_KM = "0.30"
# Charge per extra topping.
EXTRA_FEE = 1


def _delivered_by_type(lines: DataFrame, raw_deliveries: DataFrame, *aggs: Column,
                       keys: tuple[str, ...] = ()) -> DataFrame:
    """Delivered lines reduced to (keys, pizza_id) with the given aggregates.

    Lines meet the delivered order ids in one shuffle on ``order_id``; the
    aggregation per pizza type then combines map-side.
    """
    return delivered_lines(lines, raw_deliveries).groupBy(*keys, "pizza_id").agg(*aggs)


def pizza_prices(names: DataFrame, prices: Mapping[str, int]) -> DataFrame:
    """(pizza_id, price), the price NULL when the name has none."""
    return names.select("pizza_id", C.lookup(prices, "pizza_name").cast("bigint").alias("price"))


def delivered_revenue(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                      prices: Mapping[str, int] = PIZZA_PRICES) -> DataFrame:
    """Revenue of delivered pizzas; NULL when no delivered pizza is priced."""
    by_type = (_delivered_by_type(lines.where(F.col("pizza_id").isNotNull()), raw_deliveries,
                                  F.count(F.lit(1)).alias("n"))
               .groupBy("pizza_id").agg(F.sum("n").alias("n")))
    return (by_type.join(pizza_prices(names, prices), "pizza_id")
            .agg(F.sum(F.col("n") * F.col("price")).alias("total_revenue")))


def revenue_with_extras(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                        prices: Mapping[str, int] = PIZZA_PRICES, fee: int = EXTRA_FEE) -> DataFrame:
    """Delivered pizza revenue plus ``fee`` for every extra listed.

    Every extra element is charged, even if it names no known topping or
    its pizza type is unknown.
    """
    by_type = (_delivered_by_type(lines, raw_deliveries, F.count(F.lit(1)).alias("n"),
                                  F.sum(F.size(C.split_list("extras"))).alias("extras"))
               .groupBy("pizza_id").agg(F.sum("n").alias("n"), F.sum("extras").alias("extras")))
    priced = by_type.join(pizza_prices(names, prices), "pizza_id", "left")
    return (priced.agg(F.coalesce(F.sum(F.col("n") * F.col("price")), F.lit(0)).cast("bigint")
                       .alias("base_total"),
                       (F.coalesce(F.sum("extras"), F.lit(0)) * fee).cast("bigint").alias("extras_total"))
            .withColumn("grand_total", F.col("base_total") + F.col("extras_total")))


def _revenue_and_distance(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                          prices: Mapping[str, int]) -> DataFrame:
    """One row: delivered revenue (NULL if nothing priced) and delivered km."""
    by_type = _delivered_by_type(lines.where(F.col("pizza_id").isNotNull()), raw_deliveries,
                                 F.count(F.lit(1)).alias("n"))
    revenue = (by_type.join(pizza_prices(names, prices), "pizza_id")
               .select((F.col("n") * F.col("price")).cast("decimal(38,0)").alias("revenue"),
                       F.lit(None).cast("decimal(12,3)").alias("distance")))
    distance = (deliveries(raw_deliveries, "distance").where("delivered")
                .select(F.lit(None).cast("decimal(38,0)").alias("revenue"), "distance"))
    return (revenue.unionByName(distance)
            .agg(F.sum("revenue").cast("bigint").alias("revenue"),
                 F.coalesce(F.sum("distance"), F.lit(0)).cast("decimal(22,3)").alias("km")))


def net_revenue(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                prices: Mapping[str, int] = PIZZA_PRICES, per_km: str = PER_KM) -> DataFrame:
    """Delivered revenue minus courier pay per km, each order's km counted once."""
    totals = _revenue_and_distance(lines, raw_deliveries, names, prices)
    cost = F.col("km") * F.lit(per_km).cast("decimal(10,5)")
    return totals.select((F.col("revenue") - cost).cast("decimal(20,5)").alias("actual_revenue"))


def profit_margin(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                  prices: Mapping[str, int] = PIZZA_PRICES, per_km: str = PER_KM) -> DataFrame:
    """Revenue, courier cost, net and their percentages of revenue (1 place)."""
    totals = _revenue_and_distance(lines, raw_deliveries, names, prices)
    cost = (F.col("km") * F.lit(per_km).cast("decimal(10,5)")).cast("decimal(20,5)")
    out = totals.select(F.col("revenue"), cost.alias("runner_cost"))
    out = out.withColumn("net", (F.col("revenue") - F.col("runner_cost")).cast("decimal(20,5)"))
    return out.select("revenue", "runner_cost", "net",
                      _percent_of_revenue("net").cast("decimal(10,1)").alias("margin_pct"),
                      _percent_of_revenue("runner_cost").cast("decimal(10,1)").alias("cost_pct"))


def _percent_of_revenue(amount: str):
    """100 * amount / revenue, rounded half away from zero to 1 place (amount has 5 places)."""
    return C.round_ratio(C.decimal_units(amount, 5) * 100,
                         F.col("revenue").cast("decimal(38,0)") * 100000, 1)


def daily_revenue(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                  prices: Mapping[str, int] = PIZZA_PRICES) -> DataFrame:
    """Delivered pizzas and their revenue per calendar day of the order."""
    dated = lines.withColumn("day", F.to_date("order_time"))
    by_type = (_delivered_by_type(dated, raw_deliveries, F.count("pizza_id").alias("n"), keys=("day",))
               .groupBy("day", "pizza_id").agg(F.sum("n").alias("n")))
    priced = by_type.join(pizza_prices(names, prices), "pizza_id", "left")
    return (priced.groupBy("day")
            .agg(F.sum("n").alias("pizzas"),
                 F.coalesce(F.sum(F.col("n") * F.col("price")), F.lit(0)).cast("bigint")
                 .alias("revenue")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_delivered_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return delivered_revenue(t.customer_orders, t.runner_orders, t.pizza_names)


def run_revenue_with_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return revenue_with_extras(t.customer_orders, t.runner_orders, t.pizza_names)


def run_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return net_revenue(t.customer_orders, t.runner_orders, t.pizza_names)


def run_profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return profit_margin(t.customer_orders, t.runner_orders, t.pizza_names)


def run_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return daily_revenue(t.customer_orders, t.runner_orders, t.pizza_names)

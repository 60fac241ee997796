"""The order table behind the sales, courier and revenue dashboards.

One row per delivery order, stored in a folder per order date. Each build writes
a new complete version and readers take the newest, so that building again
never doubles an order, also when its date was corrected in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.deliveries import deliveries
from orderlens.plans.revenue import EXTRA_FEE, PER_KM, PIZZA_PRICES, pizza_prices
from orderlens.sources.snapshots import Snapshots
from orderlens.sources.storage import run_folder
from orderlens.sources.tables import open_tables

FACTS = ("order_id bigint, customer_id bigint, order_time timestamp_ntz, outcome string, runner_id bigint, "
         "pizzas bigint, revenue bigint, courier_pay decimal(20,5), distance decimal(12,3), "
         "duration decimal(12,3), rating double")
DATE = "order_date"


def order_facts(lines: DataFrame, raw_deliveries: DataFrame, ratings: DataFrame, names: DataFrame,
                prices: Mapping[str, int] = PIZZA_PRICES, fee: int = EXTRA_FEE, per_km: str = PER_KM) -> DataFrame:
    """Outcome, revenue, courier pay and rating of every order that has lines.

    Lines, courier rows and ratings are each reduced to one row per order
    before they meet. Revenue and pay are 0 unless the order was delivered;
    the rating is the mean of the different valid ones.
    """
    value = F.coalesce("price", F.lit(0)) + F.size(C.split_list("extras")) * fee
    placed = (lines.join(pizza_prices(names, prices), "pizza_id", "left").groupBy("order_id")
              .agg(F.min(F.struct("order_time", "customer_id")).alias("first"), F.count("pizza_id").alias("pizzas"),
                   F.sum(value).alias("value")))
    scores = (ratings.where(F.col("rating").between(1, 5)).groupBy("order_id")
              .agg(F.collect_set("rating").alias("scores")))
    total = F.aggregate("scores", F.lit(0), lambda a, b: a + b)
    delivered = F.coalesce("delivered", F.lit(False))
    pay = F.col("distance") * F.lit(per_km).cast("decimal(7,2)")
    return (placed.join(deliveries(raw_deliveries, "runner_id", "distance", "duration"), "order_id", "left")
            .join(scores, "order_id", "left")
            .select("order_id", "first.customer_id", "first.order_time",
                    F.when(F.col("delivered").isNull(), "unassigned").when(delivered, "delivered")
                    .otherwise("cancelled").alias("outcome"),
                    "runner_id", "pizzas", F.when(delivered, F.col("value")).otherwise(0).cast("bigint").alias("revenue"),
                    F.coalesce(F.when(delivered, pay), F.lit(0)).cast("decimal(20,5)").alias("courier_pay"),
                    "distance", "duration", (total / F.size("scores")).alias("rating")))


def build_order_facts(facts: DataFrame, table: str) -> DataFrame:
    """Store ``facts`` as the newest version of the table at ``table`` and return the stored rows."""
    versions = Snapshots(facts.sparkSession, table, f"{FACTS}, {DATE} date")
    dated = facts.withColumn(DATE, F.to_date("order_time")).hint("rebalance", DATE)
    versions.write(dated, versions.next_number(), DATE)
    return read_order_facts(facts.sparkSession, table)


def read_order_facts(spark: SparkSession, table: str, day: dt.date | None = None) -> DataFrame:
    """The stored orders, or only those of one ``day``, whose folder alone is then read."""
    stored = Snapshots(spark, table, f"{FACTS}, {DATE} date").latest()
    return (stored if day is None else stored.where(F.col(DATE) == F.lit(day))).drop(DATE)


def run_build_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    facts = order_facts(t.customer_orders, t.runner_orders, t.runner_ratings, t.pizza_names)
    return build_order_facts(facts, run_folder(spark, "build_order_facts"))

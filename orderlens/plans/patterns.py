"""Bundles and journeys: products that many customers buy together or one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.baskets import visits
from orderlens.sources.storage import run_folder, write_table
from orderlens.sources.tables import open_tables

# The miners round their threshold; they get a slightly lower one, and exact counts decide.
ROUNDING = 1 - 1e-9
ANY_LENGTH = 2 ** 31 - 1


def product_bundles(purchases: DataFrame, menu: DataFrame, min_products: int = 3, one_in: int = 200) -> DataFrame:
    """Sets of ``min_products`` or more products that at least one in ``one_in`` visits contains.

    ``lift`` compares the set's share of visits with the one expected if its
    products were bought independently.
    """
    baskets = write_table(visits(purchases, menu).select("items"), run_folder(purchases.sparkSession, "visits"))
    total = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=ROUNDING / one_in).fit(baskets)
    sets = (model.freqItemsets.where(F.col("freq") * one_in >= total)
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("visits")))
    sets = write_table(sets, run_folder(purchases.sparkSession, "frequent_sets"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("visits") / total).alias("share"))
    shares = (sets.where(F.size("items") >= min_products).select("items", "visits", F.explode("items").alias("item"))
              .join(single, "item").groupBy("items", "visits").agg(F.product("share").alias("by_chance")))
    support = F.col("visits") / total
    return shares.select(F.array_join(F.col("items").cast("array<string>"), ", ").alias("products"),
                         F.size("items").alias("size"), "visits", support.alias("support"),
                         (support / F.col("by_chance")).alias("lift"))


def purchase_journeys(purchases: DataFrame, menu: DataFrame, one_in: int = 5) -> DataFrame:
    """Products that at least one in ``one_in`` customers buy in this order, each on a later date.

    A customer's history is bounded by the calendar and the menu.
    """
    by_date = F.array_sort(F.collect_list(F.struct("order_date", "items")))
    histories = (visits(purchases, menu).groupBy("customer_id")
                 .agg(F.transform(by_date, lambda visit: visit["items"]).alias("sequence")).select("sequence"))
    histories = write_table(histories, run_folder(purchases.sparkSession, "visit_histories"))
    total = histories.count()
    miner = PrefixSpan(minSupport=ROUNDING / one_in, maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories)
    one_each = F.forall("sequence", lambda items: F.size(items) == 1)
    return (found.where((F.size("sequence") > 1) & one_each & (F.col("freq") * one_in >= total))
            .select(F.array_join(F.flatten("sequence").cast("array<string>"), " > ").alias("journey"),
                    F.size("sequence").alias("length"), F.col("freq").alias("customers"),
                    (F.col("freq") / total).alias("share")))


def run_product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return product_bundles(t.purchases, t.menu)


def run_purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return purchase_journeys(t.purchases, t.menu)

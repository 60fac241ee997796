"""What loyalty customers buy together and in sequence.

A *visit* is a customer's purchases on one date; its products are the
distinct menu products among them. Pair and transition counts are built
with per-task matrix products (see ``orderlens.operators.cooccurrence``),
so a visit with many products never turns into many pair rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.cooccurrence import pair_counts, transition_counts
from orderlens.operators.random_walk import walk_scores
from orderlens.operators.ranking import top_k
from orderlens.sources.storage import run_folder, write_table
from orderlens.sources.tables import open_tables


def visits(purchases: DataFrame, menu: DataFrame, every_visit: bool = False) -> DataFrame:
    """One row per visit with at least one menu product: its distinct products.

    With ``every_visit`` visits without one are listed too, with an empty set.
    The set per visit is bounded by the menu, whatever the number of rows.
    """
    on_menu = menu.select("product_id", F.col("product_id").alias("item"))
    return (purchases.where(F.col("order_date").isNotNull())
            .select("customer_id", "order_date", "product_id")
            .join(on_menu, "product_id", "left" if every_visit else "inner")
            .groupBy("customer_id", "order_date")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def approx_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased product ids with their counts, in one pass.

    Counting per product with map-side combining is a single scan whose
    shuffle carries at most one row per product per task, and its counts are
    exact, which is within any error a sketch would allow. Ties go to the
    smaller product id.
    """
    counts = (purchases.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("count_est")))
    return top_k(counts, [F.col("count_est").desc(), F.col("product_id").asc()], k)


def product_affinity_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products bought together in a visit, with support and confidence.

    One row per product pair (a < b) seen together in at least one visit.
    """
    # The visits are counted and paired, so they are computed once and stored.
    baskets = write_table(visits(purchases, menu).select("items"), run_folder(purchases.sparkSession, "visits"))
    total = baskets.count()
    counts = pair_counts(baskets)
    singles = counts.where(F.col("item_a") == F.col("item_b")).select(
        F.col("item_a").alias("product"), F.col("n").alias("with_product"))
    pairs = counts.where(F.col("item_a") < F.col("item_b"))
    return (pairs
            .join(singles.withColumnRenamed("product", "item_a")
                  .withColumnRenamed("with_product", "with_a"), "item_a")
            .join(singles.withColumnRenamed("product", "item_b")
                  .withColumnRenamed("with_product", "with_b"), "item_b")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("n").alias("visits"),
                    (F.col("n") / F.lit(float(total))).alias("support"),
                    (F.col("n") / F.col("with_a")).alias("confidence_a_b"),
                    (F.col("n") / F.col("with_b")).alias("confidence_b_a")))


def product_transition_rank(purchases: DataFrame, menu: DataFrame, damping: float = 0.85) -> DataFrame:
    """Long-run share of attention per product as customers go from visit to visit.

    Each product of a visit links to each product of the customer's next
    visit; the scores are the stationary distribution of a damped random
    walk over those links. Consecutive visits are paired with a window per
    customer over their visit dates, which are bounded by the calendar. A
    visit without a menu product links to nothing, nor do its neighbours
    link across it.
    """
    baskets = visits(purchases, menu, every_visit=True)
    nxt = Window.partitionBy("customer_id").orderBy("order_date")
    steps = (baskets.withColumn("next_items", F.lead("items").over(nxt))
             .where((F.size("items") > 0) & (F.size("next_items") > 0)))
    links = transition_counts(steps).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("n").alias("weight"))
    nodes = baskets.select(F.explode("items").alias("node")).distinct()
    return (walk_scores(nodes, links, damping=damping)
            .select(F.col("node").cast("int").alias("product_id"), "score"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_products(open_tables(spark, tables_dir).purchases)


def run_product_affinity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return product_affinity_pairs(t.purchases, t.menu)


def run_product_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return product_transition_rank(t.purchases, t.menu)

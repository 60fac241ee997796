"""Reports that follow the menu's prices through time.

``menu_prices`` lists prices with the date from which they hold. Of several
entries for one product and date, the one entered last applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.loyalty import DEFAULT_RULES, PointsRules, unit_rate
from orderlens.sources.storage import run_folder, write_table
from orderlens.sources.tables import open_tables


def price_periods(prices: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_until, price, old_price), one row per product and date of an entry.

    ``valid_until`` is the first day of the next price, NULL for the last one.
    """
    applying = (prices.groupBy("product_id", "valid_from")
                .agg(F.max(F.struct("entry_id", "price"))["price"].alias("price")))
    by_date = Window.partitionBy("product_id").orderBy("valid_from")
    return (applying.withColumn("valid_until", F.lead("valid_from").over(by_date))
            .withColumn("old_price", F.lag("price").over(by_date)))


def menu_price_history(purchases: DataFrame, menu: DataFrame, prices: DataFrame,
                       rules: PointsRules = DEFAULT_RULES) -> DataFrame:
    """Spend and points per customer at the prices valid on each purchase date.

    A purchase whose price is not known on its date adds nothing. Equal
    purchases of a day are counted before they meet their price.
    """
    units = purchases.groupBy("customer_id", "product_id", "order_date").agg(F.count(F.lit(1)).alias("units"))
    periods = price_periods(prices).withColumnRenamed("product_id", "priced_id")
    valid = ((F.col("product_id") == F.col("priced_id")) & (F.col("order_date") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until"))))
    paid = F.col("price") * F.col("units")
    return (units.join(menu.select("product_id", "product_name"), "product_id").join(periods, valid, "left")
            .groupBy("customer_id")
            .agg(F.sum(paid).alias("total_sales"),
                 F.coalesce(F.sum(paid * unit_rate(rules)), F.lit(0)).cast("bigint").alias("total_points")))


def price_change_effect(purchases: DataFrame, prices: DataFrame, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` before and after each change of a menu price.

    Changes too close to the first or last purchase date to see all those
    days are left out.
    """
    sold = (purchases.where(F.col("order_date").isNotNull())
            .groupBy(F.col("product_id").alias("sold_id"), "order_date").agg(F.count(F.lit(1)).alias("units")))
    sold = write_table(sold, run_folder(purchases.sparkSession, "daily_units"))
    first, last = sold.agg(F.min("order_date"), F.max("order_date")).first()
    changes = (price_periods(prices).where(F.col("old_price") != F.col("price"))
               .where((F.date_sub("valid_from", days) >= F.lit(first))
                      & (F.date_add("valid_from", days - 1) <= F.lit(last)))
               .select("product_id", F.col("valid_from").alias("changed_on"), "old_price",
                       F.col("price").alias("new_price")))
    near = ((F.col("product_id") == F.col("sold_id")) & (F.col("order_date") >= F.date_sub("changed_on", days))
            & (F.col("order_date") < F.date_add("changed_on", days)))
    before = F.col("order_date") < F.col("changed_on")
    return (changes.join(sold, near, "left").groupBy(*changes.columns)
            .agg(F.sum(F.when(before, F.col("units")).otherwise(0)).alias("units_before"),
                 F.coalesce(F.sum(F.when(~before, F.col("units"))), F.lit(0)).alias("units_after")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_menu_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return menu_price_history(t.purchases, t.menu, t.menu_prices)


def run_price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return price_change_effect(t.purchases, t.menu_prices)

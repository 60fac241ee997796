"""Loyalty programme analyses over purchases, the menu and enrolments.

Conventions shared by every analysis here:

* A purchase row is one unit bought; identical rows are separate purchases
  and are never deduplicated.
* A purchase *counts* when its product_id is on the menu; NULL or unknown
  ids drop out of price-based results.
* Customer codes are compared exactly (case and trailing spaces matter).
* Members are enrolment rows with a join date; a resent identical row counts
  once, and a row without a date does not make a member.

Plans are written so that a very hot customer code (a house account) never
lands whole in one task: grouped results use partial aggregation, and
per-customer selections (first date, favourite, as-of purchases) work on
rows already collapsed per (customer, date, product), whose number per
customer is bounded by the calendar and the menu, not by how much the
customer buys.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.asof import first_on_or_after, last_before
from orderlens.operators.ranking import rows_at_group_extreme, top_k, top_with_ties
from orderlens.sources.tables import open_tables


@dataclass(frozen=True)
class PointsRules:
    """How purchases earn loyalty points.

    ``base_rate`` points per unit of price; products named in
    ``bonus_products`` earn ``bonus_rate`` instead. During a member's first
    ``promo_days`` days (join date included) every purchase earns
    ``promo_rate``; the promotion and the bonus do not stack. ``promo_month``
    is the calendar month (any year) the promotion report covers.
    """

    base_rate: int = 10
    bonus_products: tuple[str, ...] = ("salmon nigiri",)
    bonus_rate: int = 20
    promo_rate: int = 20
    promo_days: int = 7
    promo_month: int = 1


DEFAULT_RULES = PointsRules()


# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------

def menu_items(menu: DataFrame) -> DataFrame:
    """Menu columns used by the analyses, with a marker for matched rows."""
    return menu.select("product_id", "product_name", "price", F.lit(True).alias("on_menu"))


def counted_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with its name and price.

    The menu is a small dimension; Spark broadcasts it when its size
    statistics allow and falls back to a sort-merge join otherwise.
    """
    return purchases.join(menu_items(menu), "product_id")


def members_enrolled(members: DataFrame) -> DataFrame:
    """One row per member with a join date; resent identical rows collapse."""
    return members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date").distinct()


def purchase_units(purchases: DataFrame) -> DataFrame:
    """Dated purchases collapsed to (customer, date, product) with a unit count.

    Aggregating before any per-customer shuffle bounds the rows a single
    customer can send to one task by the number of days times products.
    """
    return (purchases.where(F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date", "product_id")
            .agg(F.count(F.lit(1)).alias("units")))


def unit_rate(rules: PointsRules) -> Column:
    """Points per unit of price outside the promotion."""
    return (F.when(F.col("product_name").isin(list(rules.bonus_products)), F.lit(rules.bonus_rate))
            .otherwise(F.lit(rules.base_rate)))


# ---------------------------------------------------------------------------
# Spend, visits and favourites
# ---------------------------------------------------------------------------

def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price paid per customer, largest spenders first.

    Every date counts, including purchases without a date. A NULL price adds
    nothing; the total is NULL only when all of a customer's prices are.
    """
    return (counted_purchases(purchases.select("customer_id", "product_id"), menu)
            .groupBy("customer_id")
            .agg(F.sum("price").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc()))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer (0 when all dates are NULL)."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("days_visited")))


def first_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct product names each customer bought on their first date."""
    named = (counted_purchases(purchases.where(F.col("order_date").isNotNull()), menu)
             .select("customer_id", "order_date", "product_name").distinct())
    first = rows_at_group_extreme(named, "customer_id", "order_date", largest=False)
    return first.select("customer_id", "product_name").distinct()


def best_selling_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most bought product names (ids sharing a name add up).

    Ties are broken by the name in code-point order.
    """
    counts = (counted_purchases(purchases.select("product_id"), menu)
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("total_purchases")))
    return top_k(counts, [F.col("total_purchases").desc(), F.col("product_name").asc()], k)


def favourite_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """Each customer's ``k`` most bought product names, all ties kept."""
    counts = (counted_purchases(purchases.select("customer_id", "product_id"), menu)
              .groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("order_count")))
    return (top_with_ties(counts, "customer_id", F.col("order_count").desc(), k)
            .select("customer_id", "product_name", "order_count"))


# ---------------------------------------------------------------------------
# Purchases around the join date
# ---------------------------------------------------------------------------

def _named_units(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return purchase_units(purchases).join(menu_items(menu), "product_id")


def _expand_units(df: DataFrame) -> DataFrame:
    """One row per unit again, after working on (customer, date, product) counts."""
    return df.select("customer_id", "product_name",
                     F.explode(F.array_repeat(F.lit(True), F.col("units").cast("int"))).alias("_unit")
                     ).drop("_unit")


def first_member_purchase(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """What each member bought on their first purchase date on or after joining.

    One row per purchase row on that date: repeats are kept.
    """
    picked = first_on_or_after(_named_units(purchases, menu), members_enrolled(members),
                               "customer_id", "order_date", "join_date")
    return _expand_units(picked)


def last_premember_purchase(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """What each member bought on the last purchase date before joining."""
    picked = last_before(_named_units(purchases, menu), members_enrolled(members),
                         "customer_id", "order_date", "join_date")
    return _expand_units(picked)


def premember_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    before = (_named_units(purchases, menu).join(members_enrolled(members), "customer_id")
              .where(F.col("order_date") < F.col("join_date")))
    return (before.groupBy("customer_id")
            .agg(F.sum("units").alias("total_items"),
                 F.sum(F.col("units") * F.col("price")).alias("total_amount_spent")))


def non_member_customers(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Buying customers without a dated enrolment, with their purchase rows."""
    counts = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_rows"))
    return counts.join(members_enrolled(members).select("customer_id"), "customer_id", "left_anti")


# ---------------------------------------------------------------------------
# Points
# ---------------------------------------------------------------------------

def loyalty_points(purchases: DataFrame, menu: DataFrame,
                   rules: PointsRules = DEFAULT_RULES) -> DataFrame:
    """All-time points per customer at the base and bonus-product rates."""
    earned = F.coalesce(F.col("price") * unit_rate(rules), F.lit(0))
    return (counted_purchases(purchases.select("customer_id", "product_id"), menu)
            .groupBy("customer_id")
            .agg(F.sum(earned).cast("bigint").alias("total_points")))


def credit_mistyped_codes(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                          rules: PointsRules = DEFAULT_RULES) -> DataFrame:
    """Purchases and points booked under a mistyped code, with the code that was meant.

    A code is mistyped when it has spaces at an end or lower-case letters
    (a to z). Each misspelling is a row of its own; ``is_member`` tells whether
    the intended code is enrolled. Points are those of ``loyalty_points``.
    """
    intended = F.translate(F.trim("customer_id"), ascii_lowercase, ascii_uppercase)
    earned = F.coalesce(F.col("price") * unit_rate(rules), F.lit(0))
    booked = (counted_purchases(purchases.where(F.col("customer_id") != intended), menu)
              .groupBy("customer_id", intended.alias("intended_id"))
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum(earned).cast("bigint").alias("points")))
    enrolled = members.select(F.col("customer_id").alias("intended_id"), F.lit(True).alias("enrolled")).distinct()
    return (booked.join(enrolled, "intended_id", "left")
            .select("customer_id", "intended_id", "purchases", "points",
                    F.coalesce("enrolled", F.lit(False)).alias("is_member")))


def _promotion_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                      rules: PointsRules) -> DataFrame:
    """Per customer: points in the promotion month and whether any purchase counted.

    One scan of purchases covers every phase (before joining, the promotion
    week, afterwards, non-members): the phase is a per-row condition inside
    a single conditional sum.
    """
    units = (purchases.groupBy("customer_id", "order_date", "product_id")
             .agg(F.count(F.lit(1)).alias("units")))
    rows = (units.join(menu_items(menu), "product_id", "left")
            .join(members_enrolled(members), "customer_id", "left"))
    counted = F.coalesce(F.col("on_menu"), F.lit(False)) & \
        (F.month("order_date") == rules.promo_month)
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), rules.promo_days - 1))
    rate = F.when(F.coalesce(in_promo, F.lit(False)), F.lit(rules.promo_rate)).otherwise(unit_rate(rules))
    earned = F.when(counted, F.coalesce(F.col("price") * rate * F.col("units"), F.lit(0))).otherwise(0)
    return (rows.groupBy("customer_id")
            .agg(F.sum(earned).cast("bigint").alias("total_points"),
                 F.max(F.coalesce(counted, F.lit(False))).alias("_counted")))


def promo_points_by_phase(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                          rules: PointsRules = DEFAULT_RULES) -> DataFrame:
    """Promotion-month points for every customer who ever bought (0 if none)."""
    return _promotion_points(purchases, menu, members, rules).select("customer_id", "total_points")


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 rules: PointsRules = DEFAULT_RULES) -> DataFrame:
    """Promotion-month points, only for customers with a counted purchase that month."""
    return (_promotion_points(purchases, menu, members, rules)
            .where(F.col("_counted")).select("customer_id", "total_points"))


def points_ledger_daily(purchases: DataFrame, menu: DataFrame,
                        rules: PointsRules = DEFAULT_RULES) -> DataFrame:
    """Points earned per customer and day, with the running balance.

    The running sum is a window per customer over that customer's days,
    whose number is bounded by the calendar, not by how much they buy.
    """
    earned = F.coalesce(F.col("price") * unit_rate(rules), F.lit(0))
    daily = (counted_purchases(purchases.where(F.col("order_date").isNotNull())
                               .select("customer_id", "order_date", "product_id"), menu)
             .groupBy("customer_id", "order_date")
             .agg(F.sum(earned).cast("bigint").alias("points_earned")))
    w = (Window.partitionBy("customer_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance", F.sum("points_earned").over(w).cast("bigint"))


# ---------------------------------------------------------------------------
# Customer value and retention
# ---------------------------------------------------------------------------

def customer_rfm(purchases: DataFrame, menu: DataFrame, as_of: str = "2023-01-01") -> DataFrame:
    """Recency (days), frequency (distinct dates) and monetary value per customer."""
    dated = purchases.where(F.col("order_date").isNotNull())
    rows = dated.join(menu_items(menu).select("product_id", "price"), "product_id", "left")
    return (rows.groupBy("customer_id")
            .agg(F.max("order_date").alias("last_purchase"),
                 F.count_distinct("order_date").alias("frequency"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("monetary"))
            .select("customer_id", "last_purchase",
                    F.date_diff(F.lit(as_of).cast("date"), F.col("last_purchase"))
                    .cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def monthly_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers buying N months later.

    Purchases collapse to distinct (customer, month) rows first; a
    customer's cohort is the earliest of their months (a window over at
    most one row per month), and a cohort's size is its count of active
    customers in month 0 (a window over at most one row per month offset).
    """
    active = (purchases.where(F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    since = (active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
             .select("cohort_month",
                     F.months_between("month", "cohort_month").cast("int").alias("months_since")))
    counts = since.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def member_spend_uplift(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Spend and visit days per member before and after joining."""
    daily = (counted_purchases(purchases.where(F.col("order_date").isNotNull())
                               .select("customer_id", "order_date", "product_id"), menu)
             .groupBy("customer_id", "order_date")
             .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))
    rows = members_enrolled(members).join(daily, "customer_id", "left")
    before = F.col("order_date") < F.col("join_date")
    after = F.col("order_date") >= F.col("join_date")
    return (rows.groupBy("customer_id", "join_date")
            .agg(F.coalesce(F.sum(F.when(before, F.col("spend"))), F.lit(0)).cast("bigint")
                 .alias("spend_before"),
                 F.count(F.when(before, F.lit(1))).alias("days_before"),
                 F.coalesce(F.sum(F.when(after, F.col("spend"))), F.lit(0)).cast("bigint")
                 .alias("spend_after"),
                 F.count(F.when(after, F.lit(1))).alias("days_after")))


def member_enrolments_by_month(members: DataFrame) -> DataFrame:
    """New members per calendar month of their join date."""
    return (members_enrolled(members)
            .groupBy(F.trunc("join_date", "month").alias("join_month"))
            .agg(F.count_distinct("customer_id").alias("new_members")))


def menu_item_performance(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per menu product: units sold, revenue, distinct buyers and member share.

    Every menu row is listed (0 units when nothing sold). Revenue is units
    times price (NULL when the price is). ``member_share`` is the share of
    units bought by enrolled members on or after their join date, NULL when
    nothing sold. Purchases are first collapsed per (customer, product,
    date), so the join with enrolments moves at most one row per customer,
    product and day.
    """
    units = (purchases.groupBy("customer_id", "product_id", "order_date")
             .agg(F.count(F.lit(1)).alias("units")))
    flagged = (units.join(members_enrolled(members), "customer_id", "left")
               .withColumn("member", F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False))))
    per_product = (flagged.groupBy("product_id")
                   .agg(F.sum("units").alias("units_sold"),
                        F.count_distinct("customer_id").alias("buyers"),
                        F.sum(F.when(F.col("member"), F.col("units")).otherwise(0)).alias("member_units")))
    return (menu.select("product_id", "product_name", "price")
            .join(per_product, "product_id", "left")
            .select("product_id", "product_name",
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    (F.coalesce("units_sold", F.lit(0)) * F.col("price")).cast("bigint").alias("revenue"),
                    F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
                    (F.col("member_units") / F.col("units_sold")).alias("member_share")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_spend(t.purchases, t.menu)


def run_customer_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_visit_days(open_tables(spark, tables_dir).purchases)


def run_first_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return first_purchases(t.purchases, t.menu)


def run_best_selling_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return best_selling_product(t.purchases, t.menu)


def run_favourite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return favourite_products(t.purchases, t.menu)


def run_first_member_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return first_member_purchase(t.purchases, t.menu, t.members)


def run_last_premember_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return last_premember_purchase(t.purchases, t.menu, t.members)


def run_premember_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return premember_spend(t.purchases, t.menu, t.members)


def run_non_member_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return non_member_customers(t.purchases, t.members)


def run_loyalty_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loyalty_points(t.purchases, t.menu)


def run_promo_points_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return promo_points_by_phase(t.purchases, t.menu, t.members)


def run_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return promo_points(t.purchases, t.menu, t.members)


def run_points_ledger_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return points_ledger_daily(t.purchases, t.menu)


def run_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_rfm(t.purchases, t.menu)


def run_monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_cohort_retention(open_tables(spark, tables_dir).purchases)


def run_member_spend_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return member_spend_uplift(t.purchases, t.menu, t.members)


def run_member_enrolments_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_enrolments_by_month(open_tables(spark, tables_dir).members)


def run_menu_item_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return menu_item_performance(t.purchases, t.menu, t.members)


def run_credit_mistyped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return credit_mistyped_codes(t.purchases, t.menu, t.members)

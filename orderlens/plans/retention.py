"""What keeps loyalty customers coming: the time until they return, and the effect of membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.loyalty import counted_purchases, members_enrolled
from orderlens.sources.storage import run_folder, write_table
from orderlens.sources.tables import open_tables


def return_time_curve(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Share of customers still away after each number of days, for members and others.

    Kaplan-Meier estimate: a customer who has not returned yet counts for as
    long as they could be observed, so recent visits do not bias the curve.
    Visits are reduced to counts per wait before the curve is summed up, and
    those are bounded by the calendar.
    """
    visits = purchases.where("order_date IS NOT NULL").select("customer_id", "order_date").distinct()
    joined = members_enrolled(members).groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    last_day = purchases.select(F.max("order_date")).scalar()
    next_visit = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = (visits.withColumn("back_on", next_visit).join(joined, "customer_id", "left")
             .select(F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False)).alias("is_member"),
                     F.date_diff(F.coalesce("back_on", last_day), "order_date").alias("days"),
                     F.col("back_on").isNotNull().alias("ended"))
             .groupBy("is_member", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("returned")))
    by_days = Window.partitionBy("is_member").orderBy("days")
    lasted = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = waits.withColumn("at_risk", F.sum("waits").over(lasted)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days)
    return curve.select("is_member", "days", "at_risk", "returned", still_away.alias("still_away"))


def _month(date: str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def membership_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame, months: int = 3) -> DataFrame:
    """Spend after joining against that of equally active customers who never joined, by month of joining.

    Activity is the number of purchase dates in the ``months`` before the month
    of joining, spend that of the ``months`` after it. Non-members are first
    reduced to their mean spend per month and activity.
    """
    monthly = (counted_purchases(purchases, menu).where("order_date IS NOT NULL")
               .groupBy("customer_id", "order_date").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spend"))
               .groupBy("customer_id", _month("order_date").alias("month"))
               .agg(F.count("*").alias("dates"), F.sum("spend").alias("spend")))
    monthly = write_table(monthly, run_folder(purchases.sparkSession, "monthly_purchases"))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    # Every month counts towards the activity before the next ones and the spend after the earlier ones.
    offsets = F.array(*[F.lit(k) for k in range(-months, months + 1) if k])
    around = (monthly.withColumn("offset", F.explode(offsets)).withColumn("joining", F.col("month") + F.col("offset"))
              .where(F.col("joining").between(F.lit(first) + months, F.lit(last) - months))
              .groupBy("customer_id", "joining")
              .agg(F.sum(F.when(F.col("offset") > 0, F.col("dates"))).alias("activity"),
                   F.coalesce(F.sum(F.when(F.col("offset") < 0, F.col("spend"))), F.lit(0)).alias("spend"))
              .where("activity > 0"))
    joined = members_enrolled(members).groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    known = around.join(joined, "customer_id", "left")
    similar = (known.where("join_date IS NULL").groupBy("joining", "activity").agg(F.avg("spend").alias("similar_spend")))
    new = known.where(_month("join_date") == F.col("joining"))
    first_day = F.make_date(F.floor(F.col("joining") / 12).cast("int"), F.col("joining") % 12 + 1, F.lit(1))
    return (new.join(similar, ["joining", "activity"]).groupBy(first_day.alias("join_month"))
            .agg(F.count("*").alias("members"), F.avg("spend").alias("member_spend"),
                 F.avg("similar_spend").alias("similar_spend"))
            .withColumn("effect", F.col("member_spend") - F.col("similar_spend")))


def run_return_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return return_time_curve(t.purchases, t.members)


def run_membership_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return membership_effect(t.purchases, t.menu, t.members)

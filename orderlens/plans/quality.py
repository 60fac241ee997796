"""Data-quality counts for each load of order lines, courier rows and loyalty data.

Each check is one counted condition; the report lists every check, with 0
when nothing is wrong. Checks on the same table are computed in one
aggregate pass and unpivoted into (check, rows). Counting never changes the
data: codes are not trimmed, case-folded or deduplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.deliveries import deliveries, unreadable
from orderlens.sources.tables import open_tables

# Leading or trailing white space, or any lower-case letter, in a loyalty code.
UNTIDY_CODE = r"^\s|\s$|\p{Ll}"


def _report(row: DataFrame, checks: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (check, rows)."""
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
        for c in checks])).alias("r")).select("r.check", "r.rows")


def repeated_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: how many rows are identical copies of an earlier row."""
    return (df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("extra"))
            .agg(F.sum("extra").alias(name)))


def validate_order_lines(lines: DataFrame, raw_deliveries: DataFrame, names: DataFrame,
                         toppings: DataFrame) -> DataFrame:
    """Counts of problems in order lines and courier rows, one row per check.

    Two passes: the lines joined once with a per-order courier summary
    (which answers both the missing-courier and the early-pickup checks),
    and one grouping of identical courier rows (which answers both the
    repeated-row and the unreadable-value checks).
    """
    known = toppings.agg(F.collect_set("topping_id")).scalar()
    elements = F.concat(C.id_list("exclusions"), C.id_list("extras"))
    known_type = names.select("pizza_id", F.lit(True).alias("known_type"))
    couriers = (deliveries(raw_deliveries, "pickup_time")
                .withColumn("has_courier", F.lit(True)))
    early = F.col("delivered") & (F.col("pickup_time") < F.col("order_time"))
    flagged = (lines.select("order_id", "pizza_id", "order_time",
                            (F.size(F.array_except(elements, known)) > 0).alias("unknown_topping"))
               .join(known_type, "pizza_id", "left")
               .join(couriers, "order_id", "left"))
    line_counts = flagged.agg(
        F.count_if(F.col("pizza_id").isNull()).alias("null_pizza_id"),
        F.count_if(F.col("pizza_id").isNotNull() & F.col("known_type").isNull())
        .alias("unknown_pizza_id"),
        F.count_if("unknown_topping").alias("unknown_topping"),
        F.count_if(F.col("has_courier").isNull()).alias("line_without_courier"),
        F.count_distinct(F.when(early, F.col("order_id"))).alias("pickup_before_order"))

    copies = raw_deliveries.groupBy(*raw_deliveries.columns).agg(F.count(F.lit(1)).alias("copies"))
    courier_counts = copies.agg(
        F.sum(F.col("copies") - 1).alias("repeated_courier_row"),
        F.count_distinct(F.when(unreadable(), F.col("order_id"))).alias("unparsable_delivery_value"))

    return (_report(line_counts, ["null_pizza_id", "unknown_pizza_id", "unknown_topping",
                                  "line_without_courier", "pickup_before_order"])
            .unionByName(_report(courier_counts, ["repeated_courier_row", "unparsable_delivery_value"])))


def validate_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Counts of problems in purchases and enrolments, one row per check."""
    on_menu = menu.select("product_id", F.lit(True).alias("on_menu"))
    purchase_counts = (purchases.join(on_menu, "product_id", "left").agg(
        F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("product_id").isNotNull() & F.col("on_menu").isNull())
        .alias("unknown_product_id"),
        F.count_if(F.col("customer_id").rlike(UNTIDY_CODE)).alias("untidy_customer_id")))
    member_counts = members.agg(F.count_if(F.col("join_date").isNull()).alias("null_join_date"))
    return (_report(purchase_counts, ["null_order_date", "null_product_id", "unknown_product_id",
                                      "untidy_customer_id"])
            .unionByName(_report(member_counts, ["null_join_date"]))
            .unionByName(_report(repeated_rows(members, "repeated_member_row"),
                                 ["repeated_member_row"])))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_validate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return validate_order_lines(t.customer_orders, t.runner_orders, t.pizza_names, t.pizza_toppings)


def run_validate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return validate_purchases(t.purchases, t.menu, t.members)

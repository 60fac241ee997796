"""Cleaning of raw order lines and courier rows, shared by every delivery report.

Order lines (``customer_orders``) hold one row per pizza: identical lines are
separate pizzas and always count. Courier rows (``runner_orders``) hold one
row per order handed to a courier, all measurements as text; a resent row is
an identical copy and counts once.

An order is *delivered* when it has a courier row whose cancellation is
NULL, '' or exactly 'null'; orders without a courier row are neither
delivered nor cancelled.

Reports join lines to deliveries on ``order_id``. They first reduce the
lines to what they need per order (count of lines, of pizzas, the order
time), so the shuffle carries one row per order instead of one per pizza,
and deliveries are collapsed to one row per order by a hash aggregate on
``order_id`` whose partitioning the join reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C

MEASURES = ("runner_id", "pickup_time", "distance", "duration")


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Order lines with missing topping lists turned into real NULLs.

    NULL, '' and exactly 'null' become NULL; any other text, including
    'NULL' or a blank, is kept byte for byte. Row count is unchanged.
    """
    return raw_lines.select(
        "order_id", "customer_id", "pizza_id",
        C.null_if_in("exclusions", C.LIST_MISSING).alias("exclusions"),
        C.null_if_in("extras", C.LIST_MISSING).alias("extras"),
        "order_time",
    )


def typed_deliveries(raw_deliveries: DataFrame, *unchanged: str) -> DataFrame:
    """Courier rows parsed row for row into typed columns.

    'null' and NULL are missing in the three measurements; NULL, '' and
    'null' mean "not cancelled". Distance (km) and duration (minutes) lose
    every ASCII letter and white-space character and are read as decimals;
    units are dropped, not converted. Unreadable values become NULL.
    Columns named as ``unchanged`` are passed on.
    """
    return raw_deliveries.select(
        "order_id", "runner_id",
        C.parse_pickup("pickup_time").alias("pickup_time"),
        C.parse_measure("distance").alias("distance"),
        C.parse_measure("duration").alias("duration"),
        C.null_if_in("cancellation", C.LIST_MISSING).alias("cancellation"),
        *unchanged,
    )


def unreadable() -> F.Column:
    """TRUE for a raw courier row holding a present value that cannot be read."""
    return (C.pickup_unreadable("pickup_time") | C.measure_unreadable("distance")
            | C.measure_unreadable("duration"))


def deliveries(raw_deliveries: DataFrame, *columns: str) -> DataFrame:
    """One typed delivery per order: ``order_id``, the given ``columns`` and ``delivered``.

    Resent rows are identical copies, so any one of an order's rows stands
    for it. Grouping by ``order_id`` keeps the result hash-partitioned by
    order, so a following join with lines aggregated per order needs no
    further shuffle; the typed columns are fixed-width, which keeps the
    aggregation a hash aggregation. The scan reads only the named columns
    (plus the cancellation text behind ``delivered``); by default courier,
    pickup time, distance and duration.
    """
    typed = typed_deliveries(raw_deliveries).withColumn("delivered", F.col("cancellation").isNull())
    wanted = [c for c in dict.fromkeys(columns or MEASURES) if c not in ("order_id", "delivered")]
    return (typed.groupBy("order_id")
            .agg(*[F.any_value(c).alias(c) for c in wanted], F.any_value("delivered").alias("delivered")))


def timed_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """(order_id, runner_id, pickup_time, delivered_at) of courier rows with a known pickup and duration.

    Works row for row, so it serves streams too; resent copies stay.
    """
    return (typed_deliveries(raw_deliveries)
            .where("cancellation IS NULL AND pickup_time IS NOT NULL AND duration IS NOT NULL")
            .select("order_id", "runner_id", "pickup_time", C.plus_minutes("pickup_time", "duration").alias("delivered_at")))


def delivered_order_ids(raw_deliveries: DataFrame) -> DataFrame:
    """Distinct ids of delivered orders (only the two columns are shuffled)."""
    return (raw_deliveries.where(C.is_delivered("cancellation"))
            .select("order_id").distinct())


def delivered_lines(raw_lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Order lines of delivered orders, every identical line kept."""
    return raw_lines.join(delivered_order_ids(raw_deliveries), "order_id", "left_semi")


def order_sizes(raw_lines: DataFrame) -> DataFrame:
    """Per order: number of lines, of pizzas (non-NULL pizza_id), and its time.

    All lines of an order carry the same order time; the earliest is taken.
    """
    return (raw_lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("pizza_id").alias("pizzas"),
                 F.min("order_time").alias("order_time")))

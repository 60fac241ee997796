"""Courier and customer-experience analyses.

Times are minutes or hours computed from exact microsecond differences;
results the reports round (to 1 or 2 places) are rounded half away from
zero from the exact ratio with whole-number arithmetic, never from a float.

Where a report averages an order-level value over pizzas ("weighted by
pizzas"), lines are first counted per order, and the order's value is
multiplied by that count: the join then moves one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.quantiles import exact_median
from orderlens.plans.deliveries import deliveries, order_sizes
from orderlens.sources.storage import shared_root
from orderlens.sources.tables import open_tables

MICROS_PER_MINUTE = C.MICROS_PER_MINUTE
WHOLE = "decimal(38,0)"


def _speed_units(places: int = 2):
    """km/h rounded to ``places`` from distance (km) and duration (minutes)."""
    return C.round_ratio(C.decimal_units("distance", 3) * 60, C.decimal_units("duration", 3), places)


def _pickup_micros():
    return C.elapsed_micros("order_time", "pickup_time")


def signups_per_week(runners: DataFrame, anchor: str = "2021-01-01", days: int = 7) -> DataFrame:
    """Couriers registering per ``days``-day period counted from ``anchor``."""
    return (runners.groupBy(C.week_number("registration_date", anchor, days).alias("week"))
            .agg(F.count(F.lit(1)).alias("signups")))


def avg_pickup_minutes(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier, weighted by lines."""
    per_order = lines.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("lines"))
    d = deliveries(raw_deliveries, "runner_id", "pickup_time").where(
        F.col("delivered") & F.col("pickup_time").isNotNull())
    rows = per_order.join(d.select("order_id", "runner_id", "pickup_time"), "order_id")
    weighted = F.col("lines").cast(WHOLE) * _pickup_micros().cast(WHOLE)
    return (rows.groupBy("runner_id")
            .agg(F.sum(weighted).alias("num"), F.sum("lines").alias("den"))
            .select("runner_id",
                    C.round_ratio("num", F.col("den") * MICROS_PER_MINUTE, 2)
                    .cast("decimal(12,2)").alias("avg_pickup_minutes")))


def _prep_per_order(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Delivered orders with a known pickup: pizza count and prep microseconds."""
    d = deliveries(raw_deliveries, "runner_id", "pickup_time").where(
        F.col("delivered") & F.col("pickup_time").isNotNull())
    return (order_sizes(lines).join(d.select("order_id", "runner_id", "pickup_time"), "order_id")
            .select("order_id", "runner_id", F.col("pizzas").alias("pizza_count"),
                    _pickup_micros().alias("prep_micros")))


def prep_time_by_size(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Mean preparation minutes by pizzas per order.

    Each order's minutes are rounded to 2 places first, then averaged and
    rounded to 1 place, as the report has always done.
    """
    prep = _prep_per_order(lines, raw_deliveries)
    hundredths = C.decimal_units(C.round_ratio("prep_micros", F.lit(MICROS_PER_MINUTE), 2), 2)
    return (prep.groupBy("pizza_count")
            .agg(F.sum(hundredths).alias("num"), F.count(F.lit(1)).alias("den"))
            .select("pizza_count",
                    C.round_ratio("num", F.col("den") * 100, 1).cast("decimal(12,1)")
                    .alias("avg_prep_time")))


def avg_customer_distance(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, weighted by lines."""
    per_order = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("lines"))
    d = deliveries(raw_deliveries, "distance").where("delivered").select("order_id", "distance")
    rows = per_order.join(d, "order_id")
    known = F.col("distance").isNotNull()
    return (rows.groupBy("customer_id")
            .agg(F.sum(F.col("lines").cast(WHOLE) * C.decimal_units("distance", 3)).alias("num"),
                 F.sum(F.when(known, F.col("lines"))).alias("den"))
            .select("customer_id",
                    C.round_ratio("num", F.col("den") * 1000, 1).cast("decimal(12,1)")
                    .alias("avg_distance_km")))


def delivery_time_range(raw_deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest known duration, over every order.

    Maximum and minimum ignore repeats, so resent rows need no collapsing.
    """
    duration = C.parse_measure("duration")
    return raw_deliveries.agg(
        (F.max(duration) - F.min(duration)).cast("decimal(12,3)").alias("delivery_time_diff"))


def delivery_speed(raw_deliveries: DataFrame) -> DataFrame:
    """Speed in km/h (2 places) of each delivered order with known measures."""
    d = deliveries(raw_deliveries, "runner_id", "distance", "duration").where(
        F.col("delivered") & F.col("distance").isNotNull() & F.col("duration").isNotNull())
    return d.select("runner_id", "order_id", "distance", "duration",
                    _speed_units(2).cast("decimal(12,2)").alias("speed_kmh"))


def runner_success_rate(raw_deliveries: DataFrame) -> DataFrame:
    """Percentage of each courier's assigned orders that were delivered."""
    return (deliveries(raw_deliveries, "runner_id").groupBy("runner_id")
            .agg((F.count(F.when(F.col("delivered"), F.lit(1))) * 100.0 / F.count(F.lit(1)))
                 .alias("success_pct")))


def runner_payouts(raw_deliveries: DataFrame, per_km: str = "0.30") -> DataFrame:
    """Distance driven on delivered orders and pay at ``per_km`` per km."""
    rate = F.lit(per_km).cast("decimal(10,5)")
    return (deliveries(raw_deliveries, "runner_id", "distance").where("delivered")
            .groupBy("runner_id")
            .agg(F.sum("distance").cast("decimal(18,3)").alias("total_distance"))
            .withColumn("total_payment", (F.col("total_distance") * rate).cast("decimal(20,5)")))


def runner_daily_stats(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Per courier and order day: assignments, outcomes, km and mean speed."""
    days = lines.groupBy("order_id").agg(F.to_date(F.min("order_time")).alias("day"))
    rows = deliveries(raw_deliveries, "runner_id", "distance", "duration").join(days, "order_id")
    moving = (F.col("delivered") & F.col("distance").isNotNull()
              & F.col("duration").isNotNull() & (F.col("duration") > 0))
    speed = F.col("distance").cast("double") / F.col("duration").cast("double") * 60.0
    return (rows.groupBy("runner_id", "day")
            .agg(F.count(F.lit(1)).alias("assigned"),
                 F.count(F.when(F.col("delivered"), F.lit(1))).alias("delivered"),
                 F.count(F.when(~F.col("delivered"), F.lit(1))).alias("cancelled"),
                 F.sum(F.when(F.col("delivered"), F.col("distance"))).cast("decimal(18,3)")
                 .alias("km"),
                 F.avg(F.when(moving, speed)).alias("mean_speed_kmh")))


def on_time_rate_by_week(lines: DataFrame, raw_deliveries: DataFrame,
                         promise_minutes: int = 45) -> DataFrame:
    """Weekly share of delivered orders reaching the customer within the promise.

    Total time is pickup minus order time plus the trip duration, compared
    exactly in microseconds. Weeks start on Monday.
    """
    d = deliveries(raw_deliveries, "pickup_time", "duration").where(
        F.col("delivered") & F.col("pickup_time").isNotNull() & F.col("duration").isNotNull())
    rows = order_sizes(lines).join(d.select("order_id", "pickup_time", "duration"), "order_id")
    total = _pickup_micros().cast("decimal(38,3)") + F.col("duration") * MICROS_PER_MINUTE
    on_time = total <= promise_minutes * MICROS_PER_MINUTE
    return (rows.groupBy(C.monday_week_start("order_time").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("measured"),
                 F.count(F.when(on_time, F.lit(1))).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("measured")))


def valid_ratings(ratings: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Ratings within ``lo``..``hi``; identical resubmissions count once."""
    return ratings.where(F.col("rating").between(lo, hi)).distinct()


def runner_rating_summary(ratings: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Ratings per courier, attributed through the order's courier row."""
    couriers = deliveries(raw_deliveries, "runner_id").select(
        "order_id", F.col("runner_id").alias("courier"))
    rows = valid_ratings(ratings).join(couriers, "order_id")
    return (rows.groupBy(F.col("courier").alias("runner_id"))
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.avg("rating").alias("avg_rating"),
                 F.count(F.when(F.col("rating") <= 2, F.lit(1))).alias("low_ratings")))


def delivery_report(lines: DataFrame, raw_deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated order and rating: customer, courier, times, speed, size.

    No cancellation filter: cancelled orders that were rated are reported
    with their (usually NULL) pickup and speed.
    """
    rated = (ratings.where(F.col("rating").isNull() | F.col("rating").between(1, 5))
             .select("order_id", "rating").distinct())
    per_order = (lines.groupBy("order_id")
                 .agg(F.min("customer_id").alias("customer_id"),
                      F.min("order_time").alias("order_time"),
                      F.count("pizza_id").alias("total_pizzas")))
    d = deliveries(raw_deliveries, "runner_id", "pickup_time", "distance", "duration")
    rows = rated.join(d, "order_id").join(per_order, "order_id")
    return rows.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        C.truncating_div(_pickup_micros(), F.lit(C.MICROS_PER_SECOND)).alias("prep_seconds"),
        "duration",
        _speed_units(2).cast("decimal(12,2)").alias("speed_kmh"),
        "total_pizzas")


def delivery_outliers(lines: DataFrame, raw_deliveries: DataFrame, factor: float = 1.5) -> DataFrame:
    """Delivered orders far above the typical speed or preparation time.

    Speed is compared with the median over all delivered orders; prep time
    with the median over orders of the same pizza count. Both metrics go
    through one exact-median pass keyed by (metric, size), with size NULL for
    speed, and are matched back to their baseline with a null-safe join.
    """
    d = deliveries(raw_deliveries, "distance", "duration").where("delivered")
    speeds = (d.where(F.col("distance").isNotNull() & (F.col("duration") > 0))
              .select("order_id", F.lit("speed").alias("metric"),
                      F.lit(None).cast("bigint").alias("size"),
                      (F.col("distance").cast("double") / F.col("duration").cast("double") * 60.0)
                      .alias("value")))
    preps = (_prep_per_order(lines, raw_deliveries)
             .select("order_id", F.lit("prep_time").alias("metric"),
                     F.col("pizza_count").alias("size"),
                     (F.col("prep_micros") / float(MICROS_PER_MINUTE)).alias("value")))
    # Several passes read the values; checkpointing them to the shared folder
    # computes the joins and parsing once and cuts the lineage.
    shared_root(d.sparkSession)
    values = speeds.unionByName(preps).checkpoint()
    base = exact_median(values, "value", ["metric", "size"], alias="baseline").select(
        F.col("metric").alias("b_metric"), F.col("size").alias("b_size"), "baseline")
    matched = values.join(base, (values.metric == base.b_metric)
                          & values.size.eqNullSafe(base.b_size))
    return (matched.where(F.col("value") > factor * F.col("baseline"))
            .select("order_id", "metric", "value", "baseline"))


def prep_time_per_item(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Least-squares slope and Pearson correlation of prep minutes on pizzas.

    Both are NULL when all orders have the same size, and the correlation also
    when all took equally long: a line or a trend needs two different points.
    """
    prep = _prep_per_order(lines, raw_deliveries).select(
        F.col("pizza_count").cast("double").alias("x"),
        (F.col("prep_micros") / float(MICROS_PER_MINUTE)).alias("y"))
    return prep.agg(F.count(F.lit(1)).alias("n_orders"),
                    F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope"),
                    F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"))


def approx_duration_quantiles(raw_deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivered durations per courier.

    A mergeable quantile sketch per courier; rank error at most
    ``n / accuracy``.
    """
    d = deliveries(raw_deliveries, "runner_id", "duration").where(
        F.col("delivered") & F.col("duration").isNotNull())
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9], accuracy)
    return (d.groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("runner_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def courier_scorecard(raw_deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per courier: workload, success, distance, speed and ratings.

    assigned and delivered count orders (resent rows once); success_pct is
    100 * delivered / assigned; km sums delivered distance (NULL when none
    is known); mean_speed_kmh averages distance / duration * 60 over
    delivered orders with both known and duration > 0; ratings and
    avg_rating cover ratings from 1 to 5 (identical resubmissions once),
    attributed through the order's courier row. Both parts are aggregated
    per courier before they are joined, so the join moves one row per
    courier.
    """
    d = deliveries(raw_deliveries, "runner_id", "distance", "duration")
    moving = (F.col("delivered") & F.col("distance").isNotNull() & (F.col("duration") > 0))
    speed = F.col("distance").cast("double") / F.col("duration").cast("double") * 60.0
    work = (d.groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("assigned"),
                 F.count_if(F.col("delivered")).alias("delivered"),
                 F.sum(F.when(F.col("delivered"), F.col("distance"))).cast("decimal(18,3)").alias("km"),
                 F.avg(F.when(moving, speed)).alias("mean_speed_kmh")))
    rated = (valid_ratings(ratings).join(d.select("order_id", F.col("runner_id").alias("courier")), "order_id")
             .groupBy(F.col("courier").alias("runner_id"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))
    return (work.join(rated, "runner_id", "left")
            .select("runner_id", "assigned", "delivered",
                    (F.col("delivered") * 100.0 / F.col("assigned")).alias("success_pct"),
                    "km", "mean_speed_kmh",
                    F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"), "avg_rating"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_signups_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signups_per_week(open_tables(spark, tables_dir).runners)


def run_avg_pickup_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return avg_pickup_minutes(t.customer_orders, t.runner_orders)


def run_prep_time_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return prep_time_by_size(t.customer_orders, t.runner_orders)


def run_avg_customer_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return avg_customer_distance(t.customer_orders, t.runner_orders)


def run_delivery_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_time_range(open_tables(spark, tables_dir).runner_orders)


def run_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_speed(open_tables(spark, tables_dir).runner_orders)


def run_runner_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_success_rate(open_tables(spark, tables_dir).runner_orders)


def run_runner_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_payouts(open_tables(spark, tables_dir).runner_orders)


def run_runner_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return runner_daily_stats(t.customer_orders, t.runner_orders)


def run_on_time_rate_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return on_time_rate_by_week(t.customer_orders, t.runner_orders)


def run_runner_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return runner_rating_summary(t.runner_ratings, t.runner_orders)


def run_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return delivery_report(t.customer_orders, t.runner_orders, t.runner_ratings)


def run_delivery_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return delivery_outliers(t.customer_orders, t.runner_orders)


def run_prep_time_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return prep_time_per_item(t.customer_orders, t.runner_orders)


def run_approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_duration_quantiles(open_tables(spark, tables_dir).runner_orders)


def run_courier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return courier_scorecard(t.runner_orders, t.runner_ratings)

"""Learned predictions for delivery operations, fitted with Spark ML.

Every model is trained on orders placed before a cut-off date and scores the
orders placed on or after it, so a score never uses the outcome it
predicts. Features are built with DataFrame aggregations per order; the
courier enters through its smoothed outcome rate in the training period
(target encoding), which keeps the feature vector small however many
couriers there are. Fitting uses Spark ML's distributed optimisers, so the
data is never gathered on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.deliveries import deliveries
from orderlens.sources.storage import shared_root
from orderlens.sources.tables import open_tables

CUTOFF = "2022-10-01"


def order_features(lines: DataFrame) -> DataFrame:
    """Per order: size, topping changes, the customer, and when it was placed."""
    change = C.is_present("exclusions") | C.is_present("extras")
    return (lines.groupBy("order_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("order_time").alias("order_time"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count("pizza_id").alias("pizzas"),
                 F.count_distinct("pizza_id").alias("pizza_types"),
                 F.count(F.when(change, F.lit(1))).alias("changed"),
                 F.sum(F.size(C.split_list("extras"))).alias("extras"))
            .withColumn("hour", F.hour("order_time"))
            .withColumn("weekday", C.sunday_first_weekday("order_time"))
            .withColumn("is_training", F.col("order_time") < F.lit(CUTOFF).cast("timestamp_ntz")))


def with_rate(examples: DataFrame, key: str, label: str, name: str,
              prior_weight: float = 20.0) -> DataFrame:
    """Add column ``name``: the smoothed training mean of ``label`` for the row's ``key``."""
    train = examples.where("is_training")
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    per_key = (train.groupBy(key)
               .agg(((F.sum(label) + F.lit(prior_weight * overall)) /
                     (F.count(label) + F.lit(prior_weight))).alias(name)))
    return (examples.join(per_key, key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(float(overall)))))


def _materialised(examples: DataFrame) -> DataFrame:
    """Checkpoint model examples once: fitting and scoring read them several times."""
    shared_root(examples.sparkSession)
    return examples.checkpoint()


def _hour_weekday_encoder():
    return OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"],
                         handleInvalid="keep")


def _probability(name: str) -> Column:
    """Probability of the positive class from a fitted classifier's output."""
    return vector_to_array("probability")[1].alias(name)


def with_customer_volume(examples: DataFrame) -> DataFrame:
    """Add ``customer_orders``: log of the customer's order count in the training period.

    Large accounts behave differently from households; the count is taken
    from training orders only, so scored orders add nothing to it.
    """
    volume = (examples.where("is_training").groupBy("customer_id")
              .agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("customer_orders")))
    return (examples.join(volume, "customer_id", "left")
            .withColumn("customer_orders", F.coalesce("customer_orders", F.lit(0.0))))


def predict_cancellation(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Probability that an assigned order is cancelled, for orders after the cut-off.

    Uses only the order's lines, its time and the customer's order volume,
    never the courier row's own outcome fields.
    """
    outcome = deliveries(raw_deliveries, "runner_id").select(
        "order_id", (~F.col("delivered")).cast("double").alias("label"))
    examples = with_customer_volume(order_features(lines).join(outcome, "order_id"))
    # Each size up to ten on its own, larger ones by doublings, however large.
    doublings = F.lit(10) + F.ceil(F.log2(F.col("lines") / F.lit(10.0)))
    size = F.when(F.col("lines") <= 10, F.col("lines")).otherwise(doublings)
    examples = _materialised(examples.withColumn("size", size.cast("int")))
    encoder = OneHotEncoder(inputCols=["hour", "weekday", "size"],
                            outputCols=["hour_vec", "weekday_vec", "size_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["hour_vec", "weekday_vec", "size_vec", "pizza_types", "changed", "extras",
                   "customer_orders"], outputCol="raw_features")
    pipeline = Pipeline(stages=[
        encoder, assembler,
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=30)])
    model = pipeline.fit(examples.where("is_training"))
    scored = model.transform(examples.where(~F.col("is_training")))
    return scored.select("order_id", _probability("p_cancel"))


def predict_delivery_duration(lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Predicted trip minutes for delivered orders after the cut-off.

    A robust (Huber-loss) linear model on distance, the courier's smoothed
    minutes per km in the training period, order size and the hour and
    weekday of the order.
    """
    trips = (deliveries(raw_deliveries, "runner_id", "distance", "duration")
             .where(F.col("delivered") & F.col("distance").isNotNull() & F.col("duration").isNotNull())
             .select("order_id", "runner_id", F.col("distance").cast("double").alias("distance"),
                     F.col("duration").cast("double").alias("label")))
    examples = order_features(lines).join(trips, "order_id")
    pace = F.when(F.col("distance") > 0, F.col("label") / F.col("distance"))
    examples = with_rate(examples.withColumn("pace", pace), "runner_id", "pace", "runner_pace")
    examples = _materialised(
        examples.withColumn("paced_distance", F.col("distance") * F.col("runner_pace")))
    assembler = VectorAssembler(
        inputCols=["distance", "paced_distance", "runner_pace", "lines", "pizzas", "hour_vec",
                   "weekday_vec"], outputCol="features")
    pipeline = Pipeline(stages=[
        _hour_weekday_encoder(), assembler,
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=50,
                         regParam=0.0)])
    model = pipeline.fit(examples.where("is_training"))
    scored = model.transform(examples.where(~F.col("is_training")))
    return scored.select("order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_minutes"))


def predict_low_rating(lines: DataFrame, raw_deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Probability that a rated order gets 1 or 2 stars, for orders after the cut-off.

    An order rated several times counts with its lowest valid rating.
    """
    lowest = (ratings.where(F.col("rating").between(1, 5))
              .groupBy("order_id").agg(F.min("rating").alias("rating")))
    d = deliveries(raw_deliveries, "runner_id", "pickup_time", "distance", "duration")
    examples = (order_features(lines).join(d, "order_id").join(lowest, "order_id")
                .withColumn("label", (F.col("rating") <= 2).cast("double")))
    minutes = C.elapsed_micros("order_time", "pickup_time") / float(C.MICROS_PER_MINUTE)
    examples = (examples
                .withColumn("cancelled", (~F.col("delivered")).cast("double"))
                .withColumn("prep", F.coalesce(minutes, F.lit(0.0)))
                .withColumn("no_pickup", F.col("pickup_time").isNull().cast("double"))
                .withColumn("km", F.coalesce(F.col("distance").cast("double"), F.lit(0.0)))
                .withColumn("minutes", F.coalesce(F.col("duration").cast("double"), F.lit(0.0)))
                .withColumn("speed", F.coalesce(F.col("km") / F.nullif(F.col("minutes"), F.lit(0.0)),
                                                F.lit(0.0))))
    examples = _materialised(with_rate(examples, "runner_id", "label", "runner_rate"))
    assembler = VectorAssembler(
        inputCols=["hour_vec", "weekday_vec", "lines", "pizzas", "changed", "cancelled", "prep",
                   "no_pickup", "km", "minutes", "speed", "runner_rate"], outputCol="raw_features")
    pipeline = Pipeline(stages=[
        _hour_weekday_encoder(), assembler,
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30)])
    model = pipeline.fit(examples.where("is_training"))
    scored = model.transform(examples.where(~F.col("is_training")))
    return scored.select("order_id", _probability("p_low"))


def demand_forecast_hourly(lines: DataFrame, half_life_weeks: float = 8.0, horizon_hours: int = 168) -> DataFrame:
    """Forecast order lines per hour for the ``horizon_hours`` after the last order.

    The forecast for an hour is the weighted mean number of lines in the same
    weekday and hour of all past weeks, hours without orders counting as
    zero. A week's weight halves every ``half_life_weeks`` weeks, so the
    forecast follows a trend without forgetting quiet or busy seasons.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    hourly = (lines.groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("lines")))
    last = hourly.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    slots = last.select("last", F.explode(F.sequence("first", "last", hour)).alias("hour_start"))
    age = F.floor(F.date_diff("last", "hour_start") / F.lit(7.0))
    history = (slots.join(hourly, "hour_start", "left")
               .select(C.sunday_first_weekday("hour_start").alias("weekday"),
                       F.hour("hour_start").alias("hour"),
                       F.coalesce("lines", F.lit(0)).alias("lines"),
                       F.pow(F.lit(0.5), age / F.lit(half_life_weeks)).alias("weight")))
    profile = history.groupBy("weekday", "hour").agg(
        (F.sum(F.col("lines") * F.col("weight")) / F.sum("weight")).alias("forecast_lines"))
    ahead = F.expr(f"INTERVAL {horizon_hours} HOURS")
    future = last.select(F.explode(F.sequence(F.col("last") + hour, F.col("last") + ahead, hour))
                         .alias("hour_start"))
    return (future.select("hour_start", C.sunday_first_weekday("hour_start").alias("weekday"),
                          F.hour("hour_start").alias("hour"))
            .join(profile, ["weekday", "hour"])
            .select("hour_start", "weekday", "hour", "forecast_lines"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_predict_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return predict_cancellation(t.customer_orders, t.runner_orders)


def run_predict_delivery_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return predict_delivery_duration(t.customer_orders, t.runner_orders)


def run_predict_low_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return predict_low_rating(t.customer_orders, t.runner_orders, t.runner_ratings)


def run_demand_forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast_hourly(open_tables(spark, tables_dir).customer_orders)

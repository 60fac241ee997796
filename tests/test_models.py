"""Learned queries judged on held-out data: later orders, later months."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.plans import customer_models as CM
from orderlens.plans import models as M
from orderlens.plans.deliveries import deliveries
from orderlens.sources.tables import open_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return open_tables(spark, sf001)


def auc(scores, column, labels):
    joined = scores.join(labels, "order_id" if "order_id" in labels.columns else "customer_id")
    return BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label").evaluate(joined)


def after_cutoff(tables):
    return (tables.customer_orders.groupBy("order_id").agg(F.min("order_time").alias("t"))
            .where(F.col("t") >= F.lit(M.CUTOFF).cast("timestamp_ntz")).select("order_id"))


def test_cancellation_ranks_and_is_calibrated(tables):
    scores = M.predict_cancellation(tables.customer_orders, tables.runner_orders)
    truth = deliveries(tables.runner_orders).select(
        "order_id", (~F.col("delivered")).cast("double").alias("label"))
    assert scores.join(after_cutoff(tables), "order_id", "left_anti").count() == 0
    assert auc(scores, "p_cancel", truth) >= 0.55
    mean_p, rate = scores.join(truth, "order_id").agg(F.avg("p_cancel"), F.avg("label")).first()
    assert abs(mean_p - rate) <= 0.25 * rate


def test_duration_beats_the_median(tables):
    scores = M.predict_delivery_duration(tables.customer_orders, tables.runner_orders)
    d = deliveries(tables.runner_orders).where("delivered").select(
        "order_id", F.col("duration").cast("double").alias("y"))
    train = (d.join(tables.customer_orders.groupBy("order_id").agg(F.min("order_time").alias("t")), "order_id")
             .where(F.col("t") < F.lit(M.CUTOFF).cast("timestamp_ntz")).where(F.col("y").isNotNull()))
    median = train.agg(F.median("y")).first()[0]
    model_error, baseline_error = (scores.join(d, "order_id")
                                   .agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("y"))),
                                        F.avg(F.abs(F.lit(median) - F.col("y")))).first())
    assert model_error <= 0.75 * baseline_error
    assert scores.where(F.col("predicted_minutes") < 0).count() == 0


def test_low_rating_ranks(tables):
    scores = M.predict_low_rating(tables.customer_orders, tables.runner_orders, tables.runner_ratings)
    lowest = (tables.runner_ratings.where(F.col("rating").between(1, 5)).groupBy("order_id")
              .agg((F.min("rating") <= 2).cast("double").alias("label")))
    assert auc(scores, "p_low", lowest) >= 0.65


def test_churn_on_a_window_whose_outcome_is_known(tables):
    as_of = "2022-07-01"
    scores = CM.loyalty_churn_prediction(tables.purchases, tables.menu, tables.members, as_of=as_of)
    bought = (tables.purchases.where(F.col("order_date").between(F.lit(as_of), F.lit("2022-12-27")))
              .select("customer_id").distinct().withColumn("label", F.lit(0.0)))
    labels = scores.select("customer_id").join(bought, "customer_id", "left").fillna(1.0, ["label"])
    assert auc(scores, "p_churn", labels) >= 0.6


def test_segments_cover_every_buying_customer(tables):
    segments = CM.customer_segments_kmeans(tables.purchases, tables.menu, tables.members)
    buyers = (tables.purchases.where(F.col("order_date").isNotNull()).select("customer_id").distinct())
    assert segments.count() == buyers.count()
    assert segments.select("segment").distinct().count() == 5


def test_recommendations_are_menu_products(tables):
    recs = CM.next_product_recommendation(tables.purchases, tables.menu)
    assert recs.join(tables.menu, "product_id", "left_anti").count() == 0
    assert recs.groupBy("customer_id").count().where("count > 3").count() == 0


def test_forecast_beats_a_flat_average_on_the_last_week(tables):
    lines = tables.customer_orders
    last = lines.agg(F.max("order_time")).first()[0]
    cut = last.replace(minute=0, second=0, microsecond=0)
    import datetime as dt
    start = cut - dt.timedelta(hours=167)
    history = lines.where(F.col("order_time") < F.lit(start))
    forecast = M.demand_forecast_hourly(history)
    actual = (lines.where(F.col("order_time") >= F.lit(start))
              .groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("actual")))
    joined = forecast.join(actual, "hour_start", "left").fillna(0, ["actual"])
    flat = joined.agg(F.avg("actual")).first()[0]
    model_error, flat_error = joined.agg(F.avg(F.abs(F.col("forecast_lines") - F.col("actual"))),
                                         F.avg(F.abs(F.lit(flat) - F.col("actual")))).first()
    assert forecast.count() == 168
    assert model_error < flat_error


def test_recommendations_are_no_worse_than_the_most_popular_products(tables):
    import datetime as dt
    known = tables.purchases.join(tables.menu, "product_id", "left_semi")
    cut = F.lit(dt.date(2022, 7, 1))
    before, later = known.where(F.col("order_date") < cut), known.where(F.col("order_date") >= cut)
    later = later.select("customer_id", "product_id").distinct()
    hits = CM.next_product_recommendation(before, tables.menu).join(later, ["customer_id", "product_id"], "left_semi")
    popular = before.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(3)
    by_popularity = later.join(before, "customer_id", "left_semi").join(popular, "product_id", "left_semi")
    assert hits.count() >= 0.99 * by_popularity.count()


def test_recommendations_follow_customers_who_differ(spark):
    rows = [(f"c{i}", None, 1 + i % 4) for i in range(40) for _ in range(5)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id int")
    menu = purchases.select("product_id").distinct()
    best = CM.next_product_recommendation(purchases, menu, k=1).collect()
    assert {(r.customer_id, r.product_id) for r in best} == {(c, p) for c, _, p in rows}

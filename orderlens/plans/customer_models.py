"""Learned views of loyalty customers: churn risk, segments, next products.

All three start from per-customer aggregates built with DataFrame
operations (partial aggregation keeps a house account's millions of rows
to one row per task). Churn and segments then fit a Spark ML model whose
training is distributed; recommendations weigh own against common taste.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.loyalty import members_enrolled, menu_items
from orderlens.sources.storage import shared_root
from orderlens.sources.tables import open_tables

HORIZON_DAYS = 180
# Strength of the common taste when customers differ no more than by chance.
ALL_ALIKE = 1e9


def day_after_last_purchase(purchases: DataFrame) -> str:
    """The first day that ``purchases`` say nothing about."""
    return str(purchases.agg(F.date_add(F.max("order_date"), 1)).first()[0])


def customer_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                     as_of: str) -> DataFrame:
    """Per customer, from dated purchases strictly before ``as_of``.

    recency and tenure in days, distinct visit days (all time and in the
    last 90 days), spend on menu items, distinct products, the share of
    units going to the customer's most bought product, and membership.
    """
    cut = F.lit(as_of).cast("date")
    dated = purchases.where(F.col("order_date").isNotNull() & (F.col("order_date") < cut))
    priced = dated.join(menu_items(menu).select("product_id", "price"), "product_id", "left")
    per_product = (dated.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("units")))
    mix = (per_product.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("products"),
                (F.max("units") / F.sum("units")).alias("top_share")))
    base = (priced.groupBy("customer_id")
            .agg(F.date_diff(cut, F.max("order_date")).alias("recency"),
                 F.date_diff(cut, F.min("order_date")).alias("tenure"),
                 F.count_distinct("order_date").alias("visits"),
                 F.count_distinct(F.when(F.date_diff(cut, F.col("order_date")) <= 90,
                                         F.col("order_date"))).alias("recent_visits"),
                 F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))
    enrolled = (members_enrolled(members).where(F.col("join_date") < cut)
                .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))
    return (base.join(mix, "customer_id")
            .join(enrolled, "customer_id", "left")
            .withColumn("member", F.col("join_date").isNotNull().cast("double"))
            .withColumn("log_spend", F.log1p(F.col("spend").cast("double")))
            .withColumn("spend_per_visit", F.col("spend") / F.col("visits"))
            .drop("join_date"))


PROFILE_FEATURES = ["recency", "tenure", "visits", "recent_visits", "log_spend",
                    "spend_per_visit", "products", "top_share", "member"]


def loyalty_churn_prediction(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             as_of: str | None = None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability that each customer makes no purchase in the ``horizon_days`` after ``as_of``.

    The model learns from the previous window: profiles as of
    ``as_of - horizon`` labelled by whether the customer bought again
    before ``as_of``. It then scores profiles as of ``as_of``, by default the
    day after the last purchase.
    """
    as_of = as_of or day_after_last_purchase(purchases)
    past = (dt.date.fromisoformat(as_of) - dt.timedelta(days=horizon_days)).isoformat()
    train = customer_profile(purchases, menu, members, past)
    window = (F.col("order_date") >= F.lit(past).cast("date")) & (F.col("order_date") < F.lit(as_of).cast("date"))
    came_back = (purchases.where(window).select("customer_id").distinct()
                 .withColumn("returned", F.lit(True)))
    shared_root(purchases.sparkSession)
    train = (train.join(came_back, "customer_id", "left")
             .withColumn("label", F.col("returned").isNull().cast("double"))).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)])
    model = pipeline.fit(train)
    scored = model.transform(customer_profile(purchases, menu, members, as_of))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("p_churn"))


def customer_segments_kmeans(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             k: int = 5, as_of: str | None = None, seed: int = 11) -> DataFrame:
    """Segment customers by visits, spend, product mix and membership with k-means.

    Features are standardised so no single scale dominates the distance.
    Returns each customer's segment with the profile it was assigned from, by
    default that of the day after the last purchase.
    """
    as_of = as_of or day_after_last_purchase(purchases)
    shared_root(purchases.sparkSession)
    profile = customer_profile(purchases, menu, members, as_of).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)])
    assigned = pipeline.fit(profile).transform(profile)
    return assigned.select("customer_id", F.col("segment").cast("int").alias("segment"),
                           "visits", "spend", "products", "top_share", "member")


def next_product_recommendation(purchases: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` menu products each customer is most likely to buy next.

    A product's chance lies between the customer's own share of it and its
    share among all customers. How far customers differ from each other beyond
    chance is measured first: the less they do, and the fewer purchases one has
    made, the more the common share counts.
    """
    units = (purchases.join(menu.select("product_id"), "product_id", "left_semi")
             .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("units")))
    shared_root(purchases.sparkSession)
    customers = (units.groupBy("customer_id")
                 .agg(F.sum("units").alias("n"), F.sum(F.col("units") * (F.col("units") - 1)).alias("repeats"),
                      F.map_from_entries(F.collect_list(F.struct("product_id", "units"))).alias("own"))
                 .checkpoint())
    sold = (customers.select(F.explode("own").alias("product_id", "units")).groupBy("product_id")
            .agg(F.sum("units").alias("units")).orderBy(F.desc("units"), "product_id").collect())  # one row a product
    total = sum(row.units for row in sold)
    common = {row.product_id: row.units / total for row in sold}
    likeness = (customers.where("n > 1").agg(F.sum(F.col("repeats") / (F.col("n") - 1)) / F.sum("n")).first()[0]) or 0
    by_chance = sum(share ** 2 for share in common.values())
    strength = min((1 - likeness) / (likeness - by_chance), ALL_ALIKE) if likeness > by_chance else ALL_ALIKE

    # A product that the customer never bought is among the best only if it is among the most popular.
    candidates = F.array_union(F.map_keys("own"), F.array(*[F.lit(p) for p in list(common)[:k]]))
    bought = F.coalesce(F.try_element_at("own", F.col("product_id")), F.lit(0))
    score = (bought + strength * C.lookup(common, "product_id")) / (F.col("n") + strength)
    scored = (customers.select("customer_id", "n", "own", F.explode(candidates).alias("product_id"))
              .select("customer_id", "product_id", score.alias("score")))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select("customer_id", "product_id", "rank", "score")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_loyalty_churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return loyalty_churn_prediction(t.purchases, t.menu, t.members)


def run_customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_segments_kmeans(t.purchases, t.menu, t.members)


def run_next_product_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return next_product_recommendation(t.purchases, t.menu)

"""Physical plans have the intended shape, and related reports agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import couriers, ingredients, loyalty, orders, revenue
from orderlens.sources.tables import SCHEMAS, open_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm_and_avoid_cartesian_joins(spark, sf001):
    t = open_tables(spark, sf001)
    reports = [
        loyalty.customer_spend(t.purchases, t.menu),
        loyalty.promo_points_by_phase(t.purchases, t.menu, t.members),
        loyalty.first_member_purchase(t.purchases, t.menu, t.members),
        orders.changes_per_customer(t.customer_orders, t.runner_orders),
        couriers.avg_pickup_minutes(t.customer_orders, t.runner_orders),
        couriers.delivery_outliers(t.customer_orders, t.runner_orders),
        ingredients.kitchen_tickets(t.customer_orders, t.pizza_names, t.pizza_toppings),
        revenue.profit_margin(t.customer_orders, t.runner_orders, t.pizza_names),
    ]
    for df in reports:
        plan = physical(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, node


def test_promotion_points_read_purchases_once(spark, sf001):
    t = open_tables(spark, sf001)
    plan = physical(loyalty.promo_points_by_phase(t.purchases, t.menu, t.members))
    assert plan.count("purchases.parquet") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    t = open_tables(spark, sf001)
    plan = physical(orders.volume_by_hour(t.customer_orders))
    assert "ReadSchema: struct<pizza_id:int,order_time:timestamp_ntz>" in plan


def test_hour_and_weekday_volumes_add_up_to_items_ordered(spark, odd):
    t = open_tables(spark, odd)
    total = orders.items_ordered(t.customer_orders).first()[0]
    assert orders.volume_by_hour(t.customer_orders).agg(F.sum("total_pizzas")).first()[0] == total
    assert orders.volume_by_weekday(t.customer_orders).agg(F.sum("total_volume")).first()[0] == total
    assert orders.hourly_weekday_heatmap(t.customer_orders).agg(F.sum("pizzas")).first()[0] == total


def test_change_counts_add_up_to_delivered_lines(spark, odd):
    t = open_tables(spark, odd)
    changes = orders.changes_per_customer(t.customer_orders, t.runner_orders).agg(
        F.sum(F.col("with_changes") + F.col("no_changes"))).first()[0]
    from orderlens.plans.deliveries import delivered_lines
    assert changes == delivered_lines(t.customer_orders, t.runner_orders).count()


def test_promo_points_are_a_subset_of_all_phases(spark, odd):
    t = open_tables(spark, odd)
    every = {tuple(r) for r in loyalty.promo_points_by_phase(t.purchases, t.menu, t.members).collect()}
    some = {tuple(r) for r in loyalty.promo_points(t.purchases, t.menu, t.members).collect()}
    assert some <= every
    assert len({c for c, _ in every}) == t.purchases.select("customer_id").distinct().count()


def test_funnel_and_revenue_laws(spark, odd):
    t = open_tables(spark, odd)
    funnel = orders.order_funnel_daily(t.customer_orders, t.runner_orders)
    assert funnel.where((F.col("delivered") + F.col("cancelled") != F.col("assigned"))
                        | (F.col("assigned") > F.col("placed"))).count() == 0
    daily = revenue.daily_revenue(t.customer_orders, t.runner_orders, t.pizza_names).agg(
        F.sum("revenue")).first()[0]
    total = revenue.delivered_revenue(t.customer_orders, t.runner_orders, t.pizza_names).first()[0]
    assert total is None or daily == total
    ledger = loyalty.points_ledger_daily(t.purchases, t.menu)
    last = ledger.groupBy("customer_id").agg(F.max("balance").alias("b"), F.sum("points_earned").alias("s"))
    assert last.where(F.col("b") != F.col("s")).count() == 0


@pytest.mark.parametrize("parts", [1, 13])
def test_repartitioning_changes_nothing(spark, odd, parts):
    t = open_tables(spark, odd)
    base = sorted(tuple(r) for r in couriers.avg_customer_distance(t.customer_orders, t.runner_orders).collect())
    shuffled = couriers.avg_customer_distance(t.customer_orders.repartition(parts),
                                              t.runner_orders.repartition(parts))
    assert sorted(tuple(r) for r in shuffled.collect()) == base


def test_order_contents_group_the_lines_once_and_count_equal_pizzas(spark):
    pizza, other, plain = (1, "2, 4", None), (1, "2", "4"), (None, "", "null")
    same = [[pizza, pizza, other], [other, (1, "4, 2", ""), pizza]]
    different = [[pizza, other, other], [pizza, other], [pizza, pizza], [plain], [plain, plain], [plain, plain, plain]]
    rows = [(order, 9, *line, None) for order, lines in enumerate(same + different) for line in lines]
    contents = orders.order_contents(spark.createDataFrame(rows, SCHEMAS["customer_orders"]))
    marks = [(r.mark, r.second_mark) for r in contents.orderBy("order_id").collect()]
    assert marks[0] == marks[1]
    for part in zip(*marks[1:]):
        assert len(set(part)) == 1 + len(different)
    assert physical(contents).count("Exchange hashpartitioning") == 1

"""Delivery analyses on a small pizza shop's feed, with known answers.

Ten orders, fourteen pizzas, three couriers. The raw text carries every
dirty spelling the feed sends: '' and 'null' lists, units glued to numbers
('20km', '27mins'), and 'null' or '' cancellations meaning "delivered".
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import couriers as B
from orderlens.plans import ingredients as I
from orderlens.plans import orders as A
from orderlens.plans import revenue as D
from orderlens.sources.tables import SCHEMAS

PRICES = {"Meatlovers": 12, "Vegetarian": 10}


def ts(day: int, h: int, m: int, s: int = 0) -> dt.datetime:
    return dt.datetime(2021, 3, day, h, m, s)


@pytest.fixture(scope="module")
def shop(spark):
    lines = [
        (1, 101, 1, "", None, ts(3, 11, 0)),
        (2, 101, 2, "null", "1", ts(3, 13, 0)),
        (3, 102, 1, "4", "", ts(3, 13, 30)),
        (3, 102, 1, "4", "", ts(3, 13, 30)),
        (4, 103, 1, "4, 6", "1, 7", ts(4, 18, 0)),
        (4, 103, 1, None, "null", ts(4, 18, 0)),
        (4, 103, 2, "", "", ts(4, 18, 0)),
        (5, 104, 1, None, None, ts(5, 19, 0)),
        (6, 105, 2, "4", "1, 5", ts(6, 21, 0)),
        (7, 105, 1, "null", "null", ts(6, 21, 15)),
        (8, 102, 1, "", "1", ts(6, 21, 30)),
        (9, 101, 1, "", "", ts(10, 23, 0)),
        (10, 104, 1, None, "", ts(13, 23, 50)),
        (10, 104, 2, "7", "null", ts(13, 23, 50)),
    ]
    couriers = [
        (1, 1, "2021-03-03 11:10:15", "20km", "32 minutes", None),
        (2, 1, "2021-03-03 13:10:24", "20", "27mins", "null"),
        (3, 1, "2021-03-03 13:48:00", "13.4 km", "20", ""),
        (4, 2, "2021-03-04 18:29:18", "23.4 km", "40", None),
        (5, 3, "2021-03-05 19:10:28", "10 km", "15 minutes", ""),
        (6, 2, "null", "null", "null", "by customer"),
        (7, 2, "2021-03-06 21:25:30", "25km", "25mins", None),
        (8, 2, "2021-03-06 21:50:12", "23.4", "15", "null"),
        (9, 3, "null", "null", "null", "by store"),
        (10, 1, "2021-03-14 00:08:43", "10", "10 minutes", ""),
    ]
    runners = [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 7)), (3, dt.date(2021, 1, 8)),
               (4, dt.date(2021, 1, 21))]
    names = [(1, "Meatlovers"), (2, "Vegetarian")]
    recipes = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
    toppings = list(enumerate(["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms",
                               "Onions", "Pepperoni", "Peppers", "Salami", "Tomatoes",
                               "Tomato Sauce"], start=1))
    make = spark.createDataFrame
    return {
        "lines": make(lines, SCHEMAS["customer_orders"]),
        "couriers": make(couriers, SCHEMAS["runner_orders"]),
        "runners": make(runners, SCHEMAS["runners"]),
        "names": make(names, SCHEMAS["pizza_names"]),
        "recipes": make(recipes, SCHEMAS["pizza_recipes"]),
        "toppings": make(toppings, SCHEMAS["pizza_toppings"]),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_counts(shop):
    lines, couriers = shop["lines"], shop["couriers"]
    assert rows(A.items_ordered(lines)) == [(14,)]
    assert rows(A.unique_customers(lines)) == [(5,)]
    assert rows(A.unique_orders(lines)) == [(10,)]
    assert rows(A.deliveries_per_runner(couriers)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(A.largest_order(lines)) == [(4, 3)]
    assert rows(A.items_with_both_changes(lines, couriers)) == [(1,)]


def test_items_by_type_and_customer(shop):
    lines, couriers = shop["lines"], shop["couriers"]
    assert rows(A.delivered_by_item(lines, couriers)) == [(1, 9), (2, 3)]
    assert rows(A.items_by_customer(lines)) == [
        (101, 1, 2), (101, 2, 1), (102, 1, 3), (103, 1, 2), (103, 2, 1),
        (104, 1, 2), (104, 2, 1), (105, 1, 1), (105, 2, 1)]
    assert rows(A.changes_per_customer(lines, couriers)) == [
        (101, 1, 1), (102, 3, 0), (103, 1, 2), (104, 1, 2), (105, 0, 1)]


def test_volume_by_hour_and_weekday(shop):
    lines = shop["lines"]
    assert rows(A.volume_by_hour(lines)) == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert rows(A.volume_by_weekday(lines)) == [(3, 5), (4, 3), (5, 1), (6, 5)]


def test_courier_timings(shop):
    lines, couriers = shop["lines"], shop["couriers"]
    assert rows(B.signups_per_week(shop["runners"])) == [(1, 2), (2, 1), (3, 1)]
    assert rows(B.avg_pickup_minutes(lines, couriers)) == [
        (1, Decimal("15.68")), (2, Decimal("23.72")), (3, Decimal("10.47"))]
    assert rows(B.prep_time_by_size(lines, couriers)) == [
        (1, Decimal("12.4")), (2, Decimal("18.4")), (3, Decimal("29.3"))]
    assert rows(B.avg_customer_distance(lines, couriers)) == [
        (101, Decimal("20.0")), (102, Decimal("16.7")), (103, Decimal("23.4")),
        (104, Decimal("10.0")), (105, Decimal("25.0"))]
    assert rows(B.delivery_time_range(couriers)) == [(Decimal("30.000"),)]


def test_speeds_and_success(shop):
    couriers = shop["couriers"]
    speeds = [(r.runner_id, r.order_id, float(r.speed_kmh)) for r in B.delivery_speed(couriers).collect()]
    assert sorted(speeds) == [(1, 1, 37.5), (1, 2, 44.44), (1, 3, 40.2), (1, 10, 60.0),
                              (2, 4, 35.1), (2, 7, 60.0), (2, 8, 93.6), (3, 5, 40.0)]
    assert rows(B.runner_success_rate(couriers)) == [(1, 100.0), (2, 75.0), (3, 50.0)]


def test_ingredients(shop):
    assert rows(I.recipe_ingredients(shop["recipes"], shop["names"], shop["toppings"])) == [
        ("Meatlovers", "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"),
        ("Vegetarian", "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce")]
    assert rows(I.top_extra(shop["lines"], shop["toppings"])) == [("Bacon", 4)]
    assert rows(I.top_exclusion(shop["lines"], shop["toppings"])) == [("Cheese", 4)]


def test_revenue(shop):
    lines, couriers, names = shop["lines"], shop["couriers"], shop["names"]
    assert rows(D.delivered_revenue(lines, couriers, names, PRICES)) == [(138,)]
    assert rows(D.revenue_with_extras(lines, couriers, names, PRICES)) == [(138, 4, 142)]
    assert rows(D.net_revenue(lines, couriers, names, PRICES)) == [(Decimal("94.44000"),)]
    assert rows(D.profit_margin(lines, couriers, names, PRICES)) == [
        (138, Decimal("43.56000"), Decimal("94.44000"), Decimal("68.4"), Decimal("31.6"))]


def test_kitchen_ticket_text(shop):
    tickets = dict(((r.order_id, r.ticket) for r in
                    I.kitchen_tickets(shop["lines"], shop["names"], shop["toppings"]).collect()
                    if r.order_id in (4, 6)))
    assert tickets[6] == "Vegetarian - Exclude Cheese - Extra Bacon, Chicken"


def test_unpriced_only_and_missing_lookups(spark, shop):
    # Only pizzas without a price are delivered: plain revenue is NULL, the
    # revenue with extras counts their extras, including an unknown topping.
    lines = spark.createDataFrame([(1, 1, 3, None, "1, 99", ts(1, 12, 0)),
                                   (1, 1, None, None, "2", ts(1, 12, 0))], SCHEMAS["customer_orders"])
    couriers = spark.createDataFrame([(1, 1, "2021-03-01 12:10:00", "5km", "10", None)],
                                     SCHEMAS["runner_orders"])
    assert rows(D.delivered_revenue(lines, couriers, shop["names"], PRICES)) == [(None,)]
    assert rows(D.revenue_with_extras(lines, couriers, shop["names"], PRICES)) == [(0, 3, 3)]
    assert rows(I.top_extra(lines, shop["toppings"])) in ([("BBQ Sauce", 1)], [("Bacon", 1)])


def test_sentinels_are_exact(spark):
    # 'NULL' and ' ' are real cancellation reasons; duration 0 gives no speed.
    couriers = spark.createDataFrame([
        (1, 1, "2021-03-01 12:10:00", "5km", "0", None),
        (2, 1, "2021-03-01 12:10:00", "5km", "10", "NULL"),
        (3, 1, "2021-03-01 12:10:00", "5km", "10", " "),
        (4, 1, "2021-03-01 12:10:00", "", "km", None),
    ], SCHEMAS["runner_orders"])
    assert rows(A.deliveries_per_runner(couriers)) == [(1, 2)]
    assert rows(B.delivery_speed(couriers)) == [(1, 1, Decimal("5.000"), Decimal("0.000"), None)]


def test_registration_before_anchor_and_sunday(spark):
    runners = spark.createDataFrame([(1, dt.date(2020, 12, 29)), (2, dt.date(2020, 12, 24))],
                                    SCHEMAS["runners"])
    assert rows(B.signups_per_week(runners)) == [(0, 1), (1, 1)]
    lines = spark.createDataFrame([(1, 1, 1, None, None, dt.datetime(2021, 3, 7, 10, 0))],
                                  SCHEMAS["customer_orders"])
    assert rows(A.volume_by_weekday(lines)) == [(0, 1)]


def test_empty_inputs(spark):
    lines = spark.createDataFrame([], SCHEMAS["customer_orders"])
    couriers = spark.createDataFrame([], SCHEMAS["runner_orders"])
    names = spark.createDataFrame([], SCHEMAS["pizza_names"])
    assert rows(A.items_ordered(lines)) == [(0,)]
    assert rows(A.unique_customers(lines)) == [(0,)]
    assert rows(A.items_with_both_changes(lines, couriers)) == [(0,)]
    assert rows(D.delivered_revenue(lines, couriers, names)) == [(None,)]
    assert rows(D.revenue_with_extras(lines, couriers, names)) == [(0, 0, 0)]
    assert rows(B.delivery_time_range(couriers)) == [(None,)]
    assert rows(A.volume_by_hour(lines)) == []
    assert rows(B.runner_success_rate(couriers)) == []


def test_ties_go_to_the_smallest_order_and_first_topping(spark, shop):
    lines = spark.createDataFrame([(7, 1, 1, "2", "1", ts(1, 12, 0)), (3, 1, 1, "1", "2", ts(1, 12, 0))],
                                  SCHEMAS["customer_orders"])
    assert rows(A.largest_order(lines)) == [(3, 1)]
    assert rows(I.top_extra(lines, shop["toppings"])) == [("BBQ Sauce", 1)]


def test_rated_cancelled_order_is_reported_with_empty_times(spark, shop):
    ratings = spark.createDataFrame([(6, None, 1), (6, None, 1), (1, None, 2), (1, None, 9)],
                                    SCHEMAS["runner_ratings"])
    report = {(r.order_id, r.rating): r for r in
              B.delivery_report(shop["lines"], shop["couriers"], ratings).collect()}
    assert set(report) == {(6, 1), (1, 2)}
    cancelled = report[(6, 1)]
    assert (cancelled.customer_id, cancelled.runner_id, cancelled.pickup_time, cancelled.prep_seconds,
            cancelled.duration, cancelled.speed_kmh, cancelled.total_pizzas) == (105, 2, None, None, None, None, 1)
    delivered = report[(1, 2)]
    assert (delivered.prep_seconds, delivered.speed_kmh) == (615, Decimal("37.50"))


@pytest.mark.parametrize("sizes, slope", [((1, 1, 1), None), ((2, 2), None), ((1, 2, 3), 10.0), ((4,), None), ((), None)])
def test_no_trend_without_different_order_sizes(spark, sizes, slope):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    lines = [(i, 1, 1, None, None, ts(3, 11, 0)) for i, size in enumerate(sizes) for _ in range(size)]
    couriers = [(i, 1, f"2021-03-03 11:{10 * size + i % 2 * (slope is None)}:00", "1", "1", None)
                for i, size in enumerate(sizes)]
    found = B.prep_time_per_item(spark.createDataFrame(lines, SCHEMAS["customer_orders"]),
                                 spark.createDataFrame(couriers, SCHEMAS["runner_orders"])).first()
    assert found.n_orders == len(sizes)
    assert (found.slope, found.correlation) == ((None, None) if slope is None else pytest.approx((slope, 1.0)))


def test_equal_preparation_times_have_no_correlation(spark):
    lines = [(i, 1, 1, None, None, ts(3, 11, 0)) for i in (1, 2, 2)]
    couriers = [(i, 1, "2021-03-03 11:10:00", "1", "1", None) for i in (1, 2)]
    found = B.prep_time_per_item(spark.createDataFrame(lines, SCHEMAS["customer_orders"]),
                                 spark.createDataFrame(couriers, SCHEMAS["runner_orders"])).first()
    assert tuple(found) == (2, 0.0, None)

"""Bundles, journeys and active customers against plain counts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from math import prod

import pytest

from orderlens.plans import activity, patterns
from orderlens.sources.tables import SCHEMAS, open_tables
from tests.test_jobs import scratch


def visits_of(purchases, menu):
    """Menu products by customer and date."""
    on_menu = {r.product_id for r in menu.collect()}
    found = defaultdict(lambda: defaultdict(set))
    for r in purchases.collect():
        if r.order_date is not None and r.product_id in on_menu:
            found[r.customer_id][r.order_date].add(r.product_id)
    return found


@pytest.mark.parametrize("folder, one_in", [("tiny", 200), ("odd", 100)])
def test_bundles_match_growing_every_set(spark, request, folder, one_in):
    t = open_tables(spark, request.getfixturevalue(folder))
    baskets = [items for days in visits_of(t.purchases, t.menu).values() for items in days.values()]
    holding = lambda items: sum(items <= b for b in baskets)
    expected, open_ends = {}, [(item,) for item in sorted(set().union(*baskets))]
    while open_ends:
        items = open_ends.pop()
        n = holding(set(items))
        if one_in * n < len(baskets):
            continue
        open_ends += [(*items, more) for more in sorted(set().union(*baskets)) if more > items[-1]]
        by_chance = prod(holding({item}) / len(baskets) for item in items)
        if len(items) > 2:
            expected[", ".join(map(str, items))] = (len(items), n, n / len(baskets), n / len(baskets) / by_chance)
    found = {r.products: (r.size, r.visits, r.support, r.lift)
             for r in patterns.product_bundles(t.purchases, t.menu, one_in=one_in).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_bundles_on_the_threshold(spark):
    menu = spark.createDataFrame([(i, f"dish {i}", 5) for i in range(1, 6)], SCHEMAS["menu"])
    day = dt.date(2021, 5, 1)
    rows = [(f"c{i}", day, p) for i in range(600) for p in ((1, 2, 3, 4) if i < 3 else (5, 5))]
    rows += [("c0", None, 5), ("c0", day, None), ("c0", day, 99)]
    found = patterns.product_bundles(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu)
    assert sorted((r.products, r.visits) for r in found.collect()) == [
        ("1, 2, 3", 3), ("1, 2, 3, 4", 3), ("1, 2, 4", 3), ("1, 3, 4", 3), ("2, 3, 4", 3)]


def follows(days, journey) -> bool:
    """Whether the earliest fitting visit exists for each product in turn."""
    left = list(journey)
    for day in sorted(days):
        if left and left[0] in days[day]:
            left.pop(0)
    return not left


def test_journeys_match_growing_every_order(spark):
    pick = random.Random(4)
    menu = spark.createDataFrame([(i, f"dish {i}", 5) for i in range(1, 7)], SCHEMAS["menu"])
    rows = [(f"c{c}", dt.date(2021, 1, 1) + dt.timedelta(days=pick.randrange(12)), pick.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, None]))
            for c in range(60) for _ in range(pick.randrange(25))]
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    histories = list(visits_of(purchases, menu).values())
    expected, open_ends = {}, [()]
    while open_ends:
        start = open_ends.pop()
        for item in range(1, 7):
            n = sum(follows(days, (*start, item)) for days in histories)
            if 5 * n >= len(histories):
                open_ends.append((*start, item))
                expected[" > ".join(map(str, (*start, item)))] = (len(start) + 1, n, n / len(histories))
    expected = {k: v for k, v in expected.items() if v[0] > 1}
    found = {r.journey: (r.length, r.customers, r.share) for r in patterns.purchase_journeys(purchases, menu).collect()}
    assert found == expected and any(v[0] > 2 for v in found.values())


def test_active_customers_are_close_to_exact_counts(spark, sf001):
    lines = open_tables(spark, sf001).customer_orders
    by_day = defaultdict(set)
    for r in lines.select("customer_id", "order_time").distinct().collect():
        by_day[r.order_time.date()].add(r.customer_id)
    found = activity.run_active_customers_trailing(spark, sf001).collect()
    assert [r.day for r in sorted(found)] == [min(by_day) + dt.timedelta(days=i)
                                             for i in range((max(by_day) - min(by_day)).days + 1)]
    for r in found:
        for size, estimate in ((7, r.customers_7d), (28, r.customers_28d)):
            exact = len(set().union(*(by_day.get(r.day - dt.timedelta(days=k), set()) for k in range(size))))
            assert estimate == pytest.approx(exact, rel=0.05)


def test_late_orders_add_to_the_stored_days(spark):
    line = lambda customer, day: (1, customer, 1, None, None, dt.datetime(2021, 5, day, 12))
    load = lambda rows, batch: activity.store_daily_customers(spark.createDataFrame(rows, SCHEMAS["customer_orders"]), table, batch)
    table = os.path.join(scratch(), "daily")
    load([line(1, 1), line(1, 1), line(2, 10)], "a")
    load([line(3, 1)], "b")
    summaries = load([line(3, 1)], "b")  # a retried load
    seven = {r.day.day: round(r.customers_7d) for r in activity.active_customers_trailing(summaries).collect()}
    assert seven == {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 0, 9: 0, 10: 1}
    assert round(activity.customers_between(summaries, dt.date(2021, 5, 1), dt.date(2021, 5, 10))) == 3
    assert activity.customers_between(summaries, dt.date(2021, 5, 2), dt.date(2021, 5, 9)) == 0
    assert activity.active_customers_trailing(summaries.limit(0)).count() == 0

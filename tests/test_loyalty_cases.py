"""Loyalty analyses on a small restaurant's purchases, with known answers.

Three customers, three dishes and two members; repeats are separate
purchases, there are same-day ties, a purchase on a join date, one seven
days after it, a February purchase and a non-member.
"""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.plans import loyalty as L
from orderlens.sources.tables import SCHEMAS

RULES = L.PointsRules(bonus_products=("sushi",))


def d(month: int, day: int, year: int = 2021) -> dt.date:
    return dt.date(year, month, day)


@pytest.fixture(scope="module")
def diner(spark):
    sales = [("A", d(1, 1), 1), ("A", d(1, 1), 2), ("A", d(1, 7), 2), ("A", d(1, 10), 3),
             ("A", d(1, 11), 3), ("A", d(1, 11), 3),
             ("B", d(1, 1), 2), ("B", d(1, 2), 2), ("B", d(1, 4), 1), ("B", d(1, 11), 1),
             ("B", d(1, 16), 3), ("B", d(2, 1), 3),
             ("C", d(1, 1), 3), ("C", d(1, 1), 3), ("C", d(1, 7), 3)]
    menu = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
    members = [("A", d(1, 7)), ("B", d(1, 9))]
    return (spark.createDataFrame(sales, SCHEMAS["purchases"]),
            spark.createDataFrame(menu, SCHEMAS["menu"]),
            spark.createDataFrame(members, SCHEMAS["members"]))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_spend(diner):
    sales, menu, _ = diner
    result = L.customer_spend(sales, menu)
    assert [tuple(r) for r in result.collect()] == [("A", 76), ("B", 74), ("C", 36)]


def test_visit_days(diner):
    assert rows(L.customer_visit_days(diner[0])) == [("A", 4), ("B", 6), ("C", 2)]


def test_first_purchases_are_deduplicated(diner):
    sales, menu, _ = diner
    assert rows(L.first_purchases(sales, menu)) == [
        ("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]


def test_best_selling_product(diner):
    assert rows(L.best_selling_product(diner[0], diner[1])) == [("ramen", 8)]


def test_favourites_keep_ties(diner):
    assert rows(L.favourite_products(diner[0], diner[1])) == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]


def test_first_member_purchase(diner):
    assert rows(L.first_member_purchase(*diner)) == [("A", "curry"), ("B", "sushi")]


def test_last_premember_purchase_keeps_both_items_of_the_day(diner):
    assert rows(L.last_premember_purchase(*diner)) == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]


def test_premember_spend(diner):
    assert rows(L.premember_spend(*diner)) == [("A", 2, 25), ("B", 3, 40)]


def test_loyalty_points(diner):
    assert rows(L.loyalty_points(diner[0], diner[1], RULES)) == [("A", 860), ("B", 940), ("C", 360)]


def test_promotion_points_both_forms(diner):
    expected = [("A", 1370), ("B", 820), ("C", 360)]
    assert rows(L.promo_points_by_phase(*diner, rules=RULES)) == expected
    assert rows(L.promo_points(*diner, rules=RULES)) == expected


def test_promotion_window_edges(spark):
    # Member joins 2022-01-10: days -1, +0, +6, +7; a bonus item inside the week;
    # a customer who bought only in February; January purchases in two years.
    sales = [("M", d(1, 9, 2022), 2), ("M", d(1, 10, 2022), 2), ("M", d(1, 16, 2022), 1),
             ("M", d(1, 17, 2022), 2), ("F", d(2, 3, 2022), 2),
             ("Y", d(1, 5, 2021), 2), ("Y", d(1, 5, 2022), 2)]
    menu = [(1, "sushi", 10), (2, "curry", 15)]
    members = [("M", d(1, 10, 2022)), ("N", None)]
    frames = (spark.createDataFrame(sales, SCHEMAS["purchases"]),
              spark.createDataFrame(menu, SCHEMAS["menu"]),
              spark.createDataFrame(members, SCHEMAS["members"]))
    by_phase = dict(rows(L.promo_points_by_phase(*frames, rules=RULES)))
    # -1 day: 150; +0: 300; +6 (sushi, not 40x): 200; +7: 150.
    assert by_phase == {"M": 800, "F": 0, "Y": 300}
    assert dict(rows(L.promo_points(*frames, rules=RULES))) == {"M": 800, "Y": 300}


def test_member_without_date_is_not_a_member(spark):
    sales = [("N", d(1, 5), 1), ("N", d(1, 5), 1), ("n", d(1, 6), 1), ("N", None, 1)]
    frames = (spark.createDataFrame(sales, SCHEMAS["purchases"]),
              spark.createDataFrame([(1, "sushi", 10)], SCHEMAS["menu"]),
              spark.createDataFrame([("N", None), ("N", None)], SCHEMAS["members"]))
    assert rows(L.first_member_purchase(*frames)) == []
    assert rows(L.non_member_customers(frames[0], frames[2])) == [("N", 3), ("n", 1)]
    # Repeats on the winning date: one row in first purchases.
    assert rows(L.first_purchases(frames[0], frames[1])) == [("N", "sushi"), ("n", "sushi")]


def test_null_price_and_unknown_products(spark):
    sales = [("A", d(1, 1), 1), ("A", d(1, 2), 9), ("B", d(1, 1), 2), ("C", d(1, 1), None)]
    menu = [(1, "sushi", 10), (2, "tea", None)]
    frames = (spark.createDataFrame(sales, SCHEMAS["purchases"]),
              spark.createDataFrame(menu, SCHEMAS["menu"]))
    assert rows(L.customer_spend(*frames)) == [("A", 10), ("B", None)]
    assert rows(L.customer_rfm(*frames)) == [
        ("A", d(1, 2), 729, 2, 10), ("B", d(1, 1), 730, 1, 0), ("C", d(1, 1), 730, 1, 0)]


def test_repeats_on_the_winning_date_stay_separate_rows(spark):
    sales = [("M", d(1, 10), 1), ("M", d(1, 10), 1), ("M", d(1, 12), 2),
             ("M", d(1, 3), 2), ("M", d(1, 3), 2)]
    frames = (spark.createDataFrame(sales, SCHEMAS["purchases"]),
              spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15)], SCHEMAS["menu"]),
              spark.createDataFrame([("M", d(1, 10)), ("M", d(1, 10))], SCHEMAS["members"]))
    assert rows(L.first_member_purchase(*frames)) == [("M", "sushi"), ("M", "sushi")]
    assert rows(L.last_premember_purchase(*frames)) == [("M", "curry"), ("M", "curry")]
    assert rows(L.first_purchases(frames[0], frames[1])) == [("M", "curry")]


def test_ties_go_to_the_first_name(spark):
    sales = [("A", d(1, 1), 2), ("B", d(1, 1), 1)]
    frames = (spark.createDataFrame(sales, SCHEMAS["purchases"]),
              spark.createDataFrame([(1, "b dish", 10), (2, "a dish", 15)], SCHEMAS["menu"]))
    assert rows(L.best_selling_product(*frames)) == [("a dish", 1)]


def test_empty_inputs(spark):
    frames = (spark.createDataFrame([], SCHEMAS["purchases"]),
              spark.createDataFrame([], SCHEMAS["menu"]),
              spark.createDataFrame([], SCHEMAS["members"]))
    assert rows(L.customer_spend(frames[0], frames[1])) == []
    assert rows(L.promo_points_by_phase(*frames)) == []
    assert rows(L.best_selling_product(frames[0], frames[1])) == []

"""Operators checked against brute-force answers computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators.cooccurrence import pair_counts, transition_counts
from orderlens.operators.quantiles import exact_median
from orderlens.operators.random_walk import walk_scores
from orderlens.plans import baskets, couriers, orders
from orderlens.sources.tables import read_table


def test_exact_median_with_ties_and_a_dominant_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.choice([1, 2, 2, 3, 3, 3, 50]))) for _ in range(30001)]
    rows += [("even", float(v)) for v in (4, 1, 3, 2)]
    rows += [("one", 9.5), ("nulls", None), ("nulls", 2.0), (None, 7.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    expected = {}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, values in groups.items():
        expected[g] = float(np.median(values))
    assert got == expected
    overall = exact_median(df, "v").collect()[0]
    assert overall.median == float(np.median([v for _, v in rows if v is not None]))


def test_pair_counts_match_enumerated_pairs(spark):
    rng = random.Random(3)
    baskets_ = [sorted(rng.sample(range(1, 40), rng.randint(1, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(b,) for b in baskets_], "items array<int>").repartition(4)
    got = {(r.item_a, r.item_b): r.n for r in pair_counts(df).collect()}
    expected = Counter()
    for b in baskets_:
        for i, a in enumerate(b):
            for c in b[i:]:
                expected[(a, c)] += 1
    assert got == dict(expected)


def test_transition_counts_match_enumeration(spark):
    rng = random.Random(5)
    steps = [(sorted(rng.sample(range(10), rng.randint(1, 4))),
              sorted(rng.sample(range(10), rng.randint(1, 4)))) for _ in range(500)]
    df = spark.createDataFrame(steps, "items array<int>, next_items array<int>")
    got = {(r.item_a, r.item_b): r.n for r in transition_counts(df).collect()}
    expected = Counter((a, b) for p, q in steps for a in p for b in q)
    assert got == dict(expected)


def _stationary(nodes, weights, damping=0.85):
    n = len(nodes)
    pos = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[pos[a], pos[b]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    google = damping * p + (1 - damping) / n
    vals, vecs = np.linalg.eig(google.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    return dict(zip(nodes, v / v.sum()))


def test_walk_scores_match_linear_algebra(spark):
    nodes = [1, 2, 3, 4, 5]
    weights = {(1, 2): 3, (2, 1): 1, (2, 3): 2, (3, 1): 5, (4, 1): 1}  # 5 has no out-links
    got = {r.node: r.score for r in walk_scores(
        spark.createDataFrame([(v,) for v in nodes], "node int"),
        spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()],
                              "src int, dst int, weight long")).collect()}
    expected = _stationary(nodes, weights)
    assert all(math.isclose(got[v], expected[v], abs_tol=1e-9) for v in nodes)


def test_transition_rank_on_real_purchases(spark, tiny):
    purchases = read_table(spark, tiny, "purchases")
    menu = read_table(spark, tiny, "menu")
    got = {r.product_id: r.score for r in baskets.product_transition_rank(purchases, menu).collect()}
    on_menu = {r.product_id for r in menu.collect()}
    visits = defaultdict(set)
    for r in purchases.collect():
        if r.order_date is not None:
            visits[(r.customer_id, r.order_date)] |= {r.product_id} & on_menu
    by_customer = defaultdict(list)
    for (c, day), items in visits.items():
        by_customer[c].append((day, items))
    weights = Counter()
    for days in by_customer.values():
        days.sort()
        for (_, a_items), (_, b_items) in zip(days, days[1:]):
            for a in a_items:
                for b in b_items:
                    weights[(a, b)] += 1
    nodes = sorted({p for items in visits.values() for p in items})
    expected = _stationary(nodes, weights)
    assert set(got) == set(nodes)
    assert all(math.isclose(got[v], expected[v], abs_tol=1e-8) for v in nodes)


def test_no_transition_across_a_visit_without_menu_products(spark):
    day = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    purchases = spark.createDataFrame([("a", day[0], 1), ("a", day[1], 99), ("a", day[2], 2)],
                                      "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(1, "x", 1), (2, "y", 1)], "product_id int, product_name string, price int")
    scores = [r.score for r in baskets.product_transition_rank(purchases, menu).collect()]
    assert len(scores) == 2 and math.isclose(scores[0], scores[1])


def test_approx_unique_customers_within_five_percent(spark, odd):
    lines = read_table(spark, odd, "customer_orders")
    est = {r.month: r.customers_est for r in orders.approx_unique_customers_by_month(lines).collect()}
    exact = {r.month: r.n for r in lines.groupBy(F.trunc(F.to_date("order_time"), "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_duration_quantiles_rank_error(spark, odd):
    raw = read_table(spark, odd, "runner_orders")
    got = {r.runner_id: r for r in couriers.approx_duration_quantiles(raw).collect()}
    values = defaultdict(list)
    for r in couriers.deliveries(raw).where("delivered").where(F.col("duration").isNotNull()).collect():
        values[r.runner_id].append(float(r.duration))
    assert got.keys() == values.keys()
    for runner, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[runner].n_values == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == getattr(got[runner], field)]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_exact_median_when_the_bracket_misses(spark):
    rng = random.Random(11)
    rows = [("a", rng.expovariate(1.0)) for _ in range(5000)] + [("b", float(v)) for v in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    # A zero-width bracket from a coarse sketch misses the exact middle,
    # so the full ranking of those groups must take over.
    got = {r.g: r.median for r in exact_median(df, "v", ["g"], accuracy=1, spread=0.0).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    assert got == {g: float(np.median(vs)) for g, vs in groups.items()}


def test_exact_median_counts_values_before_a_group_meets(spark):
    """The values of one group are spread over tasks where they are counted, also without broadcasts."""
    from orderlens.operators import quantiles
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(4000).select(F.when(F.col("id") < 4000, "all").alias("g"), (F.col("id") % 1000).alias("v"))
        assert quantiles.exact_median(df, "v", ["g"]).first().median == 499.5
        plan = quantiles.bracket_counts(df.select(F.struct("g").alias("__group"), F.col("v").cast("double").alias("v")),
                                        10_000, 0.0003)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any("Exchange hashpartitioning" in line and "_groupingexpression" in line for line in plan.splitlines())


def test_top_with_ties_and_top_k(spark):
    from orderlens.operators.ranking import top_k, top_with_ties
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 2), ("b", None)], "g string, v int")
    top2 = sorted((tuple(r) for r in top_with_ties(df, "g", F.col("v").desc_nulls_last(), k=2).collect()),
                  key=repr)
    assert top2 == sorted([("a", 5), ("a", 5), ("b", None), ("b", 2)], key=repr)
    assert [tuple(r) for r in top_k(df, [F.col("v").desc_nulls_last(), F.col("g")], 2).collect()] == [("a", 5), ("a", 5)]


def test_as_of_selection_keeps_ties(spark):
    import datetime as dt
    from orderlens.operators.asof import first_on_or_after, last_before
    d = dt.date
    events = spark.createDataFrame([("x", d(2021, 1, 1), "p"), ("x", d(2021, 1, 5), "q"), ("x", d(2021, 1, 5), "r"),
                                    ("x", d(2021, 1, 9), "s"), ("y", d(2021, 1, 1), "t")],
                                   "k string, t date, item string")
    anchors = spark.createDataFrame([("x", d(2021, 1, 5)), ("y", d(2021, 1, 1)), ("z", d(2021, 1, 1))],
                                    "k string, a date")
    after = sorted((r.k, r.item) for r in first_on_or_after(events, anchors, "k", "t", "a").collect())
    before = sorted((r.k, r.item) for r in last_before(events, anchors, "k", "t", "a").collect())
    assert after == [("x", "q"), ("x", "r"), ("y", "t")]
    assert before == [("x", "p")]


def test_extreme_rows_both_forms_agree_on_a_hot_key(spark):
    from orderlens.operators.ranking import rows_at_group_extreme
    rng = random.Random(2)
    rows = [("hot", rng.randint(0, 50)) for _ in range(20000)] + \
           [(f"c{i}", rng.randint(0, 5)) for i in range(3000)] + [("n", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    window = sorted((tuple(r) for r in rows_at_group_extreme(df, "k", "v", largest=True).collect()), key=repr)
    spread = sorted((tuple(r) for r in rows_at_group_extreme(df, "k", "v", largest=True,
                                                             spread_keys=True).collect()), key=repr)
    best = {}
    for k, v in rows:
        if v is not None:
            best[k] = max(best.get(k, v), v)
    expected = sorted(((k, v) for k, v in rows if v is not None and v == best[k]), key=repr)
    assert window == spread == expected

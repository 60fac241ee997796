"""Streams that follow the order clock: unclaimed orders and published quarter hours."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.sources.tables import SCHEMAS, open_tables
from orderlens.streaming import quarter_hours, unclaimed_orders
from tests.test_jobs import bag, forget_last_commit, scratch, split_into_files, stage

NOON = dt.datetime(2021, 5, 1, 12)


def line(order_id: int, minute: float, pizza_id: int | None = 1):
    return order_id, 5, pizza_id, None, None, NOON + dt.timedelta(minutes=minute)


def courier(order_id: int):
    return order_id, 9, None, None, None, "taken back"


def feed(spark, folder: str, table: str, number: int, rows: list[tuple]) -> None:
    """A new file with ``rows`` in the stream's source folder."""
    path = os.path.join(folder, f"{table}{number}")
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(path)
    stage([path], os.path.join(folder, table))


def test_alerts_follow_the_order_clock(spark):
    folder = scratch()
    source = lambda table: os.path.join(folder, table)

    def run():
        found = unclaimed_orders.stream_unclaimed_orders(
            spark, source("customer_orders"), source("runner_orders"), source("events"), source("cp"))
        return sorted((r.order_id, (r.alert_time - NOON).total_seconds() / 60) for r in found.collect())

    feed(spark, folder, "customer_orders", 0, [line(1, 0), line(1, 0, None), line(2, 0.001), line(3, 5), line(4, 20)])
    feed(spark, folder, "runner_orders", 0, [courier(99)])
    assert run() == [(1, 20.0)]  # exactly 20 minutes; order 2 has a moment left
    # Later lines of an alerted order, a line two days late, and an order whose courier row came first.
    feed(spark, folder, "customer_orders", 1, [line(1, 0), line(5, -2880), line(99, 1), line(6, 24)])
    feed(spark, folder, "runner_orders", 1, [courier(3)])
    assert run() == [(1, 20.0), (2, pytest.approx(20.001)), (5, -2860.0)]
    feed(spark, folder, "runner_orders", 2, [courier(1), courier(1), courier(5)])
    forget_last_commit(source("cp"))
    assert run() == [(2, pytest.approx(20.001))]
    events = spark.read.parquet(source("events"))
    assert events.count() == 5  # three alerts, two withdrawn, none repeated after the restart


@pytest.mark.parametrize("late_first", [False, True])
def test_unclaimed_orders_whatever_arrives_first(spark, tiny, late_first):
    t, folder = open_tables(spark, tiny), scratch()
    lines = split_into_files(t.customer_orders, os.path.join(folder, "lines"), [0, 1, 2])
    rows = split_into_files(t.runner_orders, os.path.join(folder, "rows"), [0, 1])
    orders, couriers = os.path.join(folder, "orders"), os.path.join(folder, "couriers")
    stage(lines[:1] if late_first else lines, orders)
    stage(rows if late_first else rows[:1], couriers)
    run = lambda: unclaimed_orders.stream_unclaimed_orders(
        spark, orders, couriers, os.path.join(folder, "events"), os.path.join(folder, "cp"), files_per_batch=1)
    run()
    stage(lines[1:] if late_first else [], orders)
    stage([] if late_first else rows[1:], couriers)
    at_once = unclaimed_orders.run_stream_unclaimed_orders(spark, tiny)
    assert bag(run()) == bag(at_once) and bag(at_once)


def test_quarter_hours_close_once(spark):
    folder, day = scratch(), 24 * 60
    source, root, cp = (os.path.join(folder, n) for n in ("customer_orders", "load", "cp"))

    def run():
        quarter_hours.start_quarter_hour_load(spark, source, root, cp, files_per_batch=1).awaitTermination()
        minutes = lambda df: sorted(((r.quarter_start - NOON).total_seconds() / 60, r.pizzas) for r in df.collect())
        return minutes(quarter_hours.published_load(spark, root)), minutes(quarter_hours.final_load(spark, root))

    feed(spark, folder, "customer_orders", 0, [line(1, 0), line(1, 0), line(2, 14.9), line(3, 15), line(4, 15, None)])
    assert run() == ([], [])
    feed(spark, folder, "customer_orders", 1, [line(5, 3 * day + 15, None), line(6, 1)])  # a late line, still in time
    assert run() == ([(0.0, 4)], [(0.0, 4)])
    feed(spark, folder, "customer_orders", 2, [line(7, 2), line(8, -60), line(9, 29), line(10, -60, None)])
    assert run() == ([(0.0, 4)], [(-60.0, 1), (0.0, 5)])
    forget_last_commit(cp)
    feed(spark, folder, "customer_orders", 3, [line(11, 3 * day + 30)])
    assert run() == ([(0.0, 4), (15.0, 2)], [(-60.0, 1), (0.0, 5), (15.0, 2)])
    assert quarter_hours.late_lines(spark, root).count() == 3


def test_quarter_hour_load_in_small_batches(spark, tiny):
    t, folder = open_tables(spark, tiny), scratch()
    source, root, cp = (os.path.join(folder, n) for n in ("source", "load", "cp"))
    stage(split_into_files(t.customer_orders, os.path.join(folder, "parts"), [0, 1, 2, 3]), source)
    quarter_hours.start_quarter_hour_load(spark, source, root, cp, files_per_batch=1).awaitTermination()
    at_once = quarter_hours.run_stream_quarter_hour_load(spark, tiny)
    assert quarter_hours.late_lines(spark, root).count() > 0
    assert bag(quarter_hours.final_load(spark, root)) == bag(at_once)
    published = quarter_hours.published_load(spark, root)
    assert published.groupBy("quarter_start").count().where(F.col("count") > 1).count() == 0

"""Write jobs: all-or-nothing loads, quarantine laws, idempotent merges, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import loading
from orderlens.sources.tables import SCHEMAS, open_tables, read_table
from orderlens.sources.writers import ConstraintViolation, read_batches
from orderlens.streaming import jobs as streaming


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-orderlens-")


def split_into_files(df, folder: str, parts: list[int]) -> list[str]:
    """Write ``df`` as one Parquet folder per part, rows dealt in turn, so copies of a row part ways."""
    paths = []
    keyed = df.coalesce(1).withColumn("_part", F.monotonically_increasing_id() % len(parts))
    for i in parts:
        path = os.path.join(folder, f"part{i}")
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit record, as if the job stopped right after writing its batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def stage(paths: list[str], source: str) -> None:
    """Make the Parquet files of ``paths`` appear in the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def test_ratings_with_out_of_range_scores_append_nothing(spark, tiny):
    ratings = read_table(spark, tiny, "runner_ratings")
    table = os.path.join(scratch(), "ratings")
    with pytest.raises(ConstraintViolation):
        loading.load_ratings(ratings, table)
    assert not os.path.exists(table)


def test_valid_ratings_load_and_reload_once(spark, tiny):
    ratings = read_table(spark, tiny, "runner_ratings").where(loading.rating_in_range())
    table = os.path.join(scratch(), "ratings")
    first = bag(loading.load_ratings(ratings, table, batch_id="b1"))
    assert first == bag(ratings)
    loading.load_ratings(ratings, table, batch_id="b1")  # a retried batch replaces itself
    assert len(bag(read_batches(spark, table, SCHEMAS["runner_ratings"]))) == len(first)


def test_quarantine_law(spark, odd):
    ratings = read_table(spark, odd, "runner_ratings")
    folder = scratch()
    table, quarantine = os.path.join(folder, "ok"), os.path.join(folder, "bad")
    kept = loading.load_ratings_quarantine(ratings, table, quarantine, batch_id="b1")
    diverted = read_batches(spark, quarantine, SCHEMAS["runner_ratings"])
    assert sorted(bag(kept) + bag(diverted), key=repr) == bag(ratings)
    assert all(r.rating is not None and not 1 <= r.rating <= 5 for r in diverted.collect())


def test_strict_cleaning_fails_without_writing(spark, tiny):
    out = os.path.join(scratch(), "deliveries")
    with pytest.raises(loading.UnreadableDeliveries):
        loading.clean_deliveries_strict(read_table(spark, tiny, "runner_orders"), out)
    assert not os.path.exists(out)


def test_cleaning_keeps_row_count_and_is_idempotent(spark, odd):
    raw = read_table(spark, odd, "customer_orders")
    once = loading.clean_order_lines(raw, os.path.join(scratch(), "a"))
    twice = loading.clean_order_lines(once, os.path.join(scratch(), "b"))
    assert once.count() == raw.count()
    assert bag(once) == bag(twice)


def test_clean_deliveries_quarantines_unreadable_rows(spark, odd):
    raw = read_table(spark, odd, "runner_orders")
    folder = scratch()
    typed = loading.clean_deliveries(raw, os.path.join(folder, "d"), os.path.join(folder, "q"))
    quarantined = spark.read.parquet(os.path.join(folder, "q"))
    assert typed.count() == typed.select("order_id").distinct().count()
    assert quarantined.count() > 0
    assert set(quarantined.columns) == set(raw.columns)


def test_upsert_matches_cleaning_whatever_the_batches(spark, tiny):
    raw = read_table(spark, tiny, "runner_orders")
    folder = scratch()
    source = os.path.join(folder, "source")
    stage(split_into_files(raw, os.path.join(folder, "parts"), [0, 1, 2]), source)
    merged = loading.upsert_deliveries(spark, source, os.path.join(folder, "table"),
                                       os.path.join(folder, "cp"), files_per_batch=1)
    expected = loading.clean_deliveries(raw, os.path.join(folder, "c"), os.path.join(folder, "q"))
    assert bag(merged) == bag(expected)


def test_stream_restart_counts_every_row_once(spark, tiny):
    raw = read_table(spark, tiny, "customer_orders")
    folder = scratch()
    parts = split_into_files(raw, os.path.join(folder, "parts"), [0, 1, 2, 3])
    source, table, cp = (os.path.join(folder, n) for n in ("source", "table", "cp"))
    stage(parts[:2], source)
    streaming.stream_clean_order_lines(spark, source, table, cp)
    stage(parts[2:], source)
    forget_last_commit(cp)
    result = streaming.stream_clean_order_lines(spark, source, table, cp)
    expected = loading.clean_order_lines(raw, os.path.join(folder, "batch"))
    assert bag(result) == bag(expected)


def test_stream_totals_survive_restart(spark, tiny):
    raw = read_table(spark, tiny, "runner_orders")
    folder = scratch()
    parts = split_into_files(raw, os.path.join(folder, "parts"), [0, 1, 2])
    source, result, cp = (os.path.join(folder, n) for n in ("source", "totals", "cp"))
    stage(parts[:1], source)
    streaming.stream_runner_deliveries(spark, source, result, cp)
    stage(parts[1:], source)
    totals = streaming.stream_runner_deliveries(spark, source, result, cp)
    from orderlens.plans.orders import deliveries_per_runner
    assert bag(totals) == bag(deliveries_per_runner(raw))


def test_stream_ratings_quarantine_replay(spark, tiny):
    raw = read_table(spark, tiny, "runner_ratings")
    folder = scratch()
    parts = split_into_files(raw, os.path.join(folder, "parts"), [0, 1])
    source = os.path.join(folder, "source")
    table, quarantine, cp = (os.path.join(folder, n) for n in ("ok", "bad", "cp"))
    stage(parts, source)
    streaming.stream_ratings_quarantine(spark, source, table, quarantine, cp)
    forget_last_commit(cp)
    kept = streaming.stream_ratings_quarantine(spark, source, table, quarantine, cp)
    diverted = read_batches(spark, quarantine, SCHEMAS["runner_ratings"])
    assert sorted(bag(kept) + bag(diverted), key=repr) == bag(raw)


def leave_half_written(df, folder: str) -> None:
    """Data files in ``folder`` without a success marker, as a write leaves that stops while it commits."""
    path = os.path.join(folder, "interrupted")
    df.write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))


def test_batch_append_after_a_crashed_attempt(spark, tiny):
    from orderlens.sources.writers import append_batch
    ratings = read_table(spark, tiny, "runner_ratings")
    table = os.path.join(scratch(), "ratings")
    leave_half_written(ratings, os.path.join(table, "load_batch=7"))
    assert read_batches(spark, table, SCHEMAS["runner_ratings"]).count() == 0
    assert append_batch(ratings, table, 7)
    assert not append_batch(ratings, table, 7)
    assert bag(read_batches(spark, table, SCHEMAS["runner_ratings"])) == bag(ratings)


@pytest.mark.parametrize("job", ["spend", "hours", "couriers", "upsert"])
def test_restart_after_a_stop_before_the_commit_record(spark, tiny, job):
    from orderlens.plans.loyalty import customer_spend
    from orderlens.plans.orders import deliveries_per_runner, volume_by_hour
    table = {"spend": "purchases", "hours": "customer_orders"}.get(job, "runner_orders")
    raw, menu, folder = read_table(spark, tiny, table), read_table(spark, tiny, "menu"), scratch()
    source, result, cp = (os.path.join(folder, n) for n in ("source", "result", "cp"))
    stage(split_into_files(raw, os.path.join(folder, "parts"), [0, 1]), source)
    run, expected = {
        "spend": (lambda: streaming.stream_customer_spend(spark, source, menu, result, cp, 1),
                  lambda: customer_spend(raw, menu)),
        "hours": (lambda: streaming.stream_volume_by_hour(spark, source, result, cp, 1), lambda: volume_by_hour(raw)),
        "couriers": (lambda: streaming.stream_runner_deliveries(spark, source, result, cp, 1),
                     lambda: deliveries_per_runner(raw)),
        "upsert": (lambda: loading.upsert_deliveries(spark, source, result, cp, 1),
                   lambda: loading.clean_deliveries(raw, os.path.join(folder, "c"), os.path.join(folder, "q"))),
    }[job]
    first = bag(run())
    leave_half_written(raw.limit(5), os.path.join(result, "snapshot=2"))
    forget_last_commit(cp)
    assert bag(run()) == first == bag(expected())


def test_a_later_courier_row_replaces_the_stored_one(spark):
    folder = scratch()
    columns = SCHEMAS["runner_orders"]
    first = spark.createDataFrame([(1, 7, None, "null", None, None), (2, 7, None, "3km", "9", "")], columns)
    later = spark.createDataFrame([(1, 7, "2021-01-01 10:00:00", "5 km", "10mins", None), (3, 8, None, None, None, "x")], columns)
    source, table, cp = (os.path.join(folder, n) for n in ("source", "table", "cp"))
    for i, rows in enumerate((first, later)):
        rows.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        stage([os.path.join(folder, f"part{i}")], source)
        merged = loading.upsert_deliveries(spark, source, table, cp)
    assert {r.order_id: r.distance and float(r.distance) for r in merged.collect()} == {1: 5.0, 2: 3.0, 3: None}


def test_typed_tables_coerce_text_and_fill_missing_columns(spark):
    import datetime as dt
    import uuid
    from orderlens.sources.writers import append_rows, create_namespace, create_typed_table
    namespace = f"typed_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, namespace, os.path.join(scratch(), "warehouse"))
    table = create_typed_table(spark, namespace, "purchases", SCHEMAS["purchases"])
    rows = spark.createDataFrame([("A", "2021-01-01", "1"), ("B", None, "2")],
                                 "customer_id string, order_date string, product_id string")
    append_rows(rows, table)
    append_rows(spark.createDataFrame([("C",)], "customer_id string"), table)
    stored = sorted((tuple(r) for r in spark.table(table).collect()), key=repr)
    assert stored == sorted([("A", dt.date(2021, 1, 1), 1), ("B", None, 2), ("C", None, None)], key=repr)
    assert spark.table(table).schema.simpleString() == \
        "struct<customer_id:string,order_date:date,product_id:int>"


def test_stream_spend_resumes_and_matches_batch(spark, tiny):
    from orderlens.plans.loyalty import customer_spend
    raw = read_table(spark, tiny, "purchases")
    menu = read_table(spark, tiny, "menu")
    folder = scratch()
    parts = split_into_files(raw, os.path.join(folder, "parts"), [0, 1, 2, 3])
    source, result, cp = (os.path.join(folder, n) for n in ("source", "totals", "cp"))
    stage(parts[:3], source)
    streaming.stream_customer_spend(spark, source, menu, result, cp, files_per_batch=1)
    stage(parts[3:], source)  # more files arrive while the job is stopped
    totals = streaming.stream_customer_spend(spark, source, menu, result, cp, files_per_batch=1)
    assert bag(totals) == bag(customer_spend(raw, menu))


def test_building_order_facts_again_keeps_each_order_once(spark, tiny):
    from orderlens.plans import order_facts as OF
    t = open_tables(spark, tiny)
    facts = OF.order_facts(t.customer_orders, t.runner_orders, t.runner_ratings, t.pizza_names)
    table = os.path.join(scratch(), "facts")
    first = bag(OF.build_order_facts(facts, table))
    assert bag(OF.build_order_facts(facts, table)) == first
    day = first[0][2].date()
    one_day = OF.read_order_facts(spark, table, day)
    assert bag(one_day) == [row for row in first if row[2].date() == day]
    assert 0 < len(one_day.inputFiles()) and "PartitionFilters: [isnotnull(order_date" in one_day._jdf.queryExecution().toString()


def test_late_alerts_are_raised_once_whatever_arrives_first(spark, tiny):
    t, folder = open_tables(spark, tiny), scratch()
    orders, couriers, alerts, cp = (os.path.join(folder, n) for n in ("orders", "couriers", "alerts", "cp"))
    lines = split_into_files(t.customer_orders, os.path.join(folder, "lines"), [0, 1])
    rows = split_into_files(t.runner_orders, os.path.join(folder, "rows"), [0, 1])
    stage(lines[:1], orders)
    stage(rows[:1], couriers)
    streaming.stream_late_delivery_alerts(spark, orders, couriers, alerts, cp)
    stage(lines[1:], orders)
    stage(rows[1:], couriers)
    forget_last_commit(cp)
    resumed = streaming.stream_late_delivery_alerts(spark, orders, couriers, alerts, cp)
    at_once = streaming.stream_late_delivery_alerts(spark, orders, couriers, alerts + "2", cp + "2")
    assert bag(resumed) == bag(at_once) and bag(at_once)


def test_late_alerts_keep_one_state_on_disk_and_cover_every_order_time(spark):
    folder, day = scratch(), "2021-05-01 "
    orders, couriers, alerts, cp = (os.path.join(folder, n) for n in ("orders", "couriers", "alerts", "cp"))

    def arrive(order_times=(), delivery_of=()):
        lines = spark.createDataFrame([(o, 1, 1, None, None, dt.datetime.fromisoformat(day + t)) for o, t in order_times],
                                      SCHEMAS["customer_orders"])
        rows = spark.createDataFrame([(o, 7, f"{day}12:30:00", "3 km", "30 minutes", None) for o in delivery_of],
                                     SCHEMAS["runner_orders"])
        for df, source in ((lines, orders), (rows, couriers)):
            df.coalesce(1).write.mode("append").parquet(source)
        found = streaming.stream_late_delivery_alerts(spark, orders, couriers, alerts, cp)
        return sorted((r.order_id, r.order_time.strftime("%H:%M"), r.minutes_taken) for r in found.collect())

    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    first = [(1, "12:00", 60.0), (1, "12:05", 55.0)]
    assert arrive([(1, "12:00:00"), (1, "12:00:00"), (1, "12:05:00"), (1, "12:15:00"), (2, "12:00:00")], [1, 1, 3]) == first
    second = first + [(1, "12:10", 50.0), (2, "12:00", 60.0), (3, "12:14", 46.0)]
    assert arrive([(1, "12:00:00"), (1, "12:10:00"), (3, "12:14:00")], [1, 2]) == second
    forget_last_commit(cp)
    assert arrive([(2, "12:00:00")], [3]) == second
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
    kept = {os.path.splitext(name)[1] for _, _, names in os.walk(os.path.join(cp, "state")) for name in names}
    assert ".changelog" in kept and ".delta" not in kept  # memory need not hold every order
    assert [n for n in os.listdir(os.path.join(cp, "state")) if n.isdigit()] == ["0"]

"""Alerts for orders that no courier takes.

The clock is the stream's watermark: the latest order time that has arrived.
Each order sets a timer for the end of its waiting time, so its alert needs no
further row of the order. A courier row withdraws the alert whenever it comes.
The state keeps every order's id, because lines and courier rows may arrive
days apart and in either order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from orderlens.functions import columns as C
from orderlens.sources.storage import run_folder
from orderlens.sources.streams import FILES_PER_BATCH, read_stream
from orderlens.sources.tables import table_path

# Ship the processor with the tasks, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WAIT_MINUTES = 20
# Orders with neighbouring ids that share a state.
TOGETHER = 256
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENT_SCHEMA = "order_id bigint, order_time timestamp_ntz, alert_time timestamp_ntz, withdrawn boolean"


class Waiting(StatefulProcessor):
    """Neighbouring orders: which ones a courier took, and the (order, time) pairs that wait or were alerted.

    Reading and writing the state costs more than the work on it, so orders
    share a state of bounded size, and a timer for the first of them that is due.
    """

    def __init__(self, wait_minutes: int):
        self.wait = wait_minutes * 60_000

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("orders", "taken array<long>, waiting array<array<long>>, alerted array<array<long>>")

    def due(self, placed: int) -> int:
        """Timers count whole milliseconds, order times microseconds."""
        return -(-placed // 1000) + self.wait

    def stored(self) -> tuple[set, set, set]:
        taken, waiting, alerted = self.state.get() or ([], [], [])
        return set(taken), set(map(tuple, waiting)), set(map(tuple, alerted))

    def store(self, taken: set, waiting: set, alerted: set) -> None:
        self.state.update((sorted(taken), sorted(map(list, waiting)), sorted(map(list, alerted))))
        if waiting:
            self.handle.registerTimer(min(self.due(placed) for _, placed in waiting))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        taken, waiting, alerted = self.stored()
        for row in rows:
            if row.placed is None:
                taken.add(row.order_id)
            else:
                waiting.add((row.order_id, row.placed))
        withdrawn = {order for order in alerted if order[0] in taken}
        self.store(taken, {order for order in waiting - alerted if order[0] not in taken}, alerted - withdrawn)
        for order_id, placed in withdrawn:
            yield Row(order_id=order_id, placed=placed, withdrawn=True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        taken, waiting, alerted = self.stored()
        late = {order for order in waiting if self.due(order[1]) <= timerValues.getCurrentWatermarkInMs()}
        if late:
            self.store(taken, waiting - late, alerted | late)
        for order_id, placed in late:
            yield Row(order_id=order_id, placed=placed, withdrawn=False)

    def close(self) -> None:
        pass


def start_unclaimed_orders(spark: SparkSession, orders: str, deliveries: str, events: str, checkpoint: str,
                           wait_minutes: int = WAIT_MINUTES, files_per_batch: int = FILES_PER_BATCH,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append an event for each order not taken in ``wait_minutes``, and one when a courier takes it after all."""
    lines = read_stream(spark, orders, "customer_orders", files_per_batch)
    placed = C.micros_since_epoch("order_time")
    # The watermark follows a copy of the order time that is then dropped, so late lines are not.
    clocked = lines.select("order_id", placed.alias("placed"), F.timestamp_micros(placed).alias("clock"))
    taken = read_stream(spark, deliveries, "runner_orders", files_per_batch).select(
        "order_id", F.lit(None).cast("long").alias("placed"))
    rows = clocked.withWatermark("clock", "0 seconds").select("order_id", "placed").unionByName(taken)
    found = (rows.withColumn("neighbours", F.floor(F.col("order_id") / TOGETHER)).groupBy("neighbours")
             .transformWithState(Waiting(wait_minutes), "order_id long, placed long, withdrawn boolean", "append", "eventTime"))
    order_time = C.timestamp_of_micros("placed")
    alerts = found.select("order_id", order_time.alias("order_time"),
                          C.plus_minutes(order_time, F.lit(wait_minutes)).alias("alert_time"), "withdrawn")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # timers need it; a query keeps the setting it was started with
    try:
        return (alerts.writeStream.format("parquet").option("path", events).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    finally:
        spark.conf.set(STATE_STORE, before)


def open_alerts(events: DataFrame) -> DataFrame:
    """Alerts that no courier has withdrawn."""
    return (events.groupBy("order_id", "order_time", "alert_time").agg(F.bool_or("withdrawn").alias("withdrawn"))
            .where("NOT withdrawn").drop("withdrawn"))


def stream_unclaimed_orders(spark: SparkSession, orders: str, deliveries: str, events: str, checkpoint: str,
                            wait_minutes: int = WAIT_MINUTES, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the alerts to the end of their input; return those that are open."""
    start_unclaimed_orders(spark, orders, deliveries, events, checkpoint, wait_minutes, files_per_batch).awaitTermination()
    return open_alerts(spark.read.schema(EVENT_SCHEMA).parquet(events))


def run_stream_unclaimed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_unclaimed_orders")
    return stream_unclaimed_orders(spark, table_path(tables_dir, "customer_orders"), table_path(tables_dir, "runner_orders"),
                                   f"{out}/events", f"{out}/checkpoint")

"""How busy couriers are while on shift.

Shifts and deliveries are cut at full hours, so that the work is spread by
courier and hour. Within an hour, each start or end changes how many shifts and
deliveries are under way; the time between two changes counts once, however many
rows overlap there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.plans.deliveries import timed_deliveries
from orderlens.sources.tables import open_tables

HOUR = 60 * C.MICROS_PER_MINUTE


def _changes(intervals: DataFrame, begin: str, end: str, shifts: int, trips: int) -> DataFrame:
    """A row where each interval begins or ends within an hour, with the change in shifts and trips."""
    spans = intervals.select("runner_id", C.micros_since_epoch(begin).alias("begin"),
                             C.micros_since_epoch(end).alias("end")).where("end > begin")
    first = F.col("begin") - F.pmod("begin", F.lit(HOUR))
    hours = spans.withColumn("slot", F.explode(F.sequence(first, F.col("end") - 1, F.lit(HOUR))))
    edges = F.array(F.struct(F.greatest("begin", "slot").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.least("end", F.col("slot") + HOUR).alias("at"), F.lit(-1).alias("sign")))
    return (hours.select("runner_id", "slot", F.inline(edges))
            .select("runner_id", "slot", "at", (F.col("sign") * shifts).alias("shifts"),
                    (F.col("sign") * trips).alias("trips")))


def courier_utilisation(shifts: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Minutes on shift and busy per courier and hour of the day, over all dates.

    Shifts without an end, or ending before they start, are left out. A
    courier is busy from pickup to drop-off; time outside shifts never counts.
    """
    changes = (_changes(shifts, "shift_start", "shift_end", 1, 0)
               .unionByName(_changes(timed_deliveries(raw_deliveries), "pickup_time", "delivered_at", 0, 1)))
    in_order = Window.partitionBy("runner_id", "slot").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select("runner_id", "slot", (F.lead("at").over(in_order) - F.col("at")).alias("micros"),
                           F.sum("shifts").over(so_far).alias("shifts"), F.sum("trips").over(so_far).alias("trips"))
    hour = F.floor(F.pmod("slot", F.lit(24 * HOUR)) / HOUR).cast("int")
    return (spans.where("shifts > 0 AND micros > 0").groupBy("runner_id", hour.alias("hour"))
            .agg((F.sum("micros") / C.MICROS_PER_MINUTE).alias("shift_minutes"),
                 (F.sum(F.when(F.col("trips") > 0, F.col("micros")).otherwise(0)) / C.MICROS_PER_MINUTE)
                 .alias("busy_minutes"))
            .withColumn("utilisation", F.col("busy_minutes") / F.col("shift_minutes")))


def run_courier_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return courier_utilisation(t.courier_shifts, t.runner_orders)

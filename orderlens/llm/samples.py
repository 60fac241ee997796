"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


GROUPS = 256


def sample_per_label(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of each label, those with the smallest hashes of ``doc_id``.

    The choice depends on the ids alone, so a rerun after a lost executor
    picks the same rows. Each task first keeps its own smallest hashes, then
    each of ``GROUPS`` groups of tasks, so that what meets in one task at last
    does not grow with their number.
    """
    part = F.spark_partition_id()
    ranked = rows.withColumns({"_pick": F.xxhash64("doc_id"), "_part": part, "_group": F.pmod(part, F.lit(GROUPS))})
    for keys in ([label, "_part"], [label, "_group"], [label]):
        order = Window.partitionBy(*keys).orderBy("_pick", "doc_id")
        ranked = ranked.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= limit)
    return ranked.drop("_pick", "_part", "_group", "_place")


def thinned(rows: DataFrame, label: str, sizes: dict, limit: int) -> DataFrame:
    """Somewhat more than ``limit`` rows of each label, by a hash of ``doc_id``.

    ``sizes`` counts the rows of each label. Ranking these few rows afterwards
    moves few texts, however many there are.
    """
    if not sizes:
        return rows
    steps = 1 << 30
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, int(min(1.0, 1.5 * limit / max(n, 1)) * steps))])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < F.try_element_at(share, F.col(label)))

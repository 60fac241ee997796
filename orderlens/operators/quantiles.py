"""Exact medians without gathering a group into one task.

``F.median`` keeps every value of a group in one aggregation buffer, so a
group holding a third of all rows would sit in one task's memory. Here the
exact median is found in two distributed passes over the values:

1. a mergeable quantile sketch (``percentile_approx``) brackets the middle
   ranks of each group between two values ``lo`` and ``hi``;
2. one aggregation collapses the values inside the bracket to
   (value, count) and only counts those below it; a window over that small
   histogram ranks the bracketed values and picks the middle one (or two).

The bracket holds a small, fixed share of each group (a few times
1/``accuracy``), and ties collapse into one row, so no task ever sees a
whole group. A group whose bracket misses the middle ranks (which the
sketch's error bound makes exceptional) is ranked in full instead; that
branch is added only when such a group exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import shared_root

_GROUP = "__group"
# Parts into which the values of each group are dealt where they meet the group's bracket.
_PARTS = 64


def _pick(ranked, keys_struct: str):
    """From rows with cumulative rank ranges [first, last], the values at ranks k1 and k2."""
    def holds(k: str):
        return (F.col("first") <= F.col(k)) & (F.col(k) <= F.col("last"))

    return (ranked.groupBy(keys_struct)
            .agg(F.first("n").alias("n"),
                 F.max(F.when(holds("k1"), F.col("v"))).alias("v1"),
                 F.max(F.when(holds("k2"), F.col("v"))).alias("v2")))


def bracket_counts(data: DataFrame, accuracy: int, spread: float) -> DataFrame:
    """How often each value near the middle of its group occurs, and how many values are below."""
    stats = (data.groupBy(_GROUP)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("v", [max(0.0, 0.5 - spread), min(1.0, 0.5 + spread)],
                                      accuracy).alias("bracket"))
             .select(_GROUP, "n",
                     F.col("bracket")[0].alias("lo"), F.col("bracket")[1].alias("hi"),
                     ((F.col("n") + 1) / 2).cast("bigint").alias("k1"),
                     (F.col("n") / 2 + 1).cast("bigint").alias("k2")))

    inside = F.col("v").between(F.col("lo"), F.col("hi"))
    # Joining on the group alone would send each group to one task. Equal
    # values are counted first, so no single value fills a part either.
    counted = (data.groupBy(_GROUP, "v").agg(F.count(F.lit(1)).alias("c"))
               .withColumn("part", F.pmod(F.xxhash64("v"), F.lit(_PARTS))))
    every_part = F.sequence(F.lit(0).cast("bigint"), F.lit(_PARTS - 1).cast("bigint"))
    return (counted.join(stats.withColumn("part", F.explode(every_part)), [_GROUP, "part"])
            .groupBy(_GROUP, F.when(inside, F.col("v")).alias("v"))
            .agg(F.sum("c").alias("c"), F.sum(F.when(F.col("v") < F.col("lo"), F.col("c")).otherwise(0)).alias("below"),
                 F.first("n").alias("n"), F.first("k1").alias("k1"), F.first("k2").alias("k2")))


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = (),
                 accuracy: int = 10_000, alias: str = "median",
                 spread: float | None = None) -> DataFrame:
    """Median of ``value`` per ``keys`` group (global when ``keys`` is empty).

    NULL values are ignored; NULL keys form their own group. For an even
    count the median is the mean of the two middle values. Returns ``keys``
    plus ``alias`` (double) and ``n``. ``spread`` is the half-width of the
    bracket in quantile terms (default three times the sketch's error).
    """
    keys = list(keys)
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    data = (df.select(group.alias(_GROUP), F.col(value).cast("double").alias("v"))
            .where(F.col("v").isNotNull()))

    spread = 3.0 / accuracy if spread is None else spread
    histogram = bracket_counts(data, accuracy, spread)
    whole = Window.partitionBy(_GROUP)
    running = Window.partitionBy(_GROUP).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (histogram
              .withColumn("offset", F.sum("below").over(whole))
              .withColumn("within", F.sum(F.when(F.col("v").isNotNull(), F.col("c"))).over(whole))
              .withColumn("valid", (F.col("offset") < F.col("k1"))
                          & (F.col("k2") <= F.col("offset") + F.coalesce("within", F.lit(0))))
              .where(F.col("v").isNotNull() | ~F.col("valid"))
              .withColumn("last", F.col("offset") + F.sum(F.when(F.col("v").isNotNull(), F.col("c")))
                          .over(running))
              .withColumn("first", F.col("last") - F.col("c") + 1))
    # The histogram is small (bracketed values only); keep it so the check
    # below and the final pick do not recompute the passes over the data.
    shared_root(df.sparkSession)
    ranked = ranked.checkpoint()
    picked = _pick(ranked.where(F.col("valid") & F.col("v").isNotNull()), _GROUP)

    missed = ranked.where(~F.col("valid")).select(_GROUP, "n", "k1", "k2").distinct()
    if missed.limit(1).count() > 0:
        full = (data.join(missed, _GROUP)
                .groupBy(_GROUP, "v").agg(F.count(F.lit(1)).alias("c"), F.first("n").alias("n"),
                                           F.first("k1").alias("k1"), F.first("k2").alias("k2"))
                .withColumn("last", F.sum("c").over(running))
                .withColumn("first", F.col("last") - F.col("c") + 1))
        picked = picked.unionByName(_pick(full, _GROUP))
    return picked.select(*[F.col(f"{_GROUP}.{k}").alias(k) for k in keys],
                         ((F.col("v1") + F.col("v2")) / 2).alias(alias), "n")

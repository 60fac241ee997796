"""Ranking operators: top rows per group with ties kept, and global top-k.

Ties are kept on purpose (every item bought on a customer's first day, every
favourite with the same count), so these use ``rank``, never
``row_number``. Catalyst turns ``rank() <= k`` into a ``WindowGroupLimit``
that trims each group before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Column | Sequence[str | Column]) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def top_with_ties(df: DataFrame, keys, order, k: int = 1, rank: str | None = None) -> DataFrame:
    """Rows whose rank within their ``keys`` group is at most ``k``; ``rank`` names a column to keep it in.

    ``order`` is one or more sort Columns (use ``.desc()`` for largest first).
    Rows tied on the order share a rank, so all of them are kept.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    ranked = df.withColumn(rank or "__rank", F.rank().over(w)).where(F.col(rank or "__rank") <= k)
    return ranked if rank else ranked.drop("__rank")


def rows_at_group_extreme(df: DataFrame, keys, value: str, largest: bool,
                          spread_keys: bool = False) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) in their group.

    The same rows as ``top_with_ties`` with k = 1, without a sort. By
    default the extreme is a window aggregate over the group: no shuffle
    when the input is already partitioned by ``keys`` (as after a join or
    aggregation on them), and fine when each group's rows are bounded, as
    they are after the pre-aggregations used in this library.

    With ``spread_keys`` the extreme is a partial/final aggregate instead,
    matched back by a semi join on (keys, value): that join hashes on the
    value too, spreading a very large group over many tasks, at the cost of
    reading the input twice. Rows with a NULL ``value`` never qualify.
    """
    keys = _cols(keys)
    agg = F.max if largest else F.min
    if spread_keys:
        best = df.groupBy(*keys).agg(agg(value).alias(value))
        return df.join(best, [*keys, value], "left_semi")
    extreme = "__extreme"
    return (df.withColumn(extreme, agg(value).over(Window.partitionBy(*keys)))
            .where(F.col(value) == F.col(extreme)).drop(extreme))


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as ``TakeOrderedAndProject``.

    Put a unique tie-break last in ``order`` so the result is deterministic.
    """
    return df.orderBy(*_cols(order)).limit(k)

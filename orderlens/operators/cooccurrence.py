"""Counting how often items occur together, without listing pairs per basket.

A basket with k items holds k(k-1)/2 pairs; writing those out as rows makes
a large basket explode in one task. Instead each task turns its batch of
baskets into a 0/1 matrix X (baskets x items seen in the batch) and adds
up X^T X, or X_prev^T X_next for consecutive baskets: one matrix product
per batch, whose size depends on the distinct items in the batch, not on
basket sizes. Only the non-zero cells leave the task, and a grouped sum
(with map-side combine) adds the partial counts of all tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's batch functions with the tasks (pickled by value), so
# executors run them without needing this library on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT_SCHEMA = "item_a int, item_b int, n long"


CHUNK_CELLS = 8_000_000


def _incidence(baskets: list, index: dict[int, int]) -> np.ndarray:
    """0/1 matrix (float32) with one row per basket and one column per indexed item."""
    rows = np.repeat(np.arange(len(baskets)), [len(b) for b in baskets])
    cols = np.fromiter((index[int(i)] for b in baskets for i in b), dtype=np.int64, count=len(rows))
    x = np.zeros((len(baskets), len(index)), dtype=np.float32)
    x[rows, cols] = 1.0
    return x


def _product(left: list, right: list, index: dict[int, int]) -> np.ndarray:
    """Sum over rows of outer(left_row, right_row), in row chunks of bounded size.

    Each chunk's product is exact in float32 (counts stay far below 2**24)
    and is added into a 64-bit integer total.
    """
    size = len(index)
    total = np.zeros((size, size), dtype=np.int64)
    step = max(1, CHUNK_CELLS // max(size, 1))
    for start in range(0, len(left), step):
        a = _incidence(left[start:start + step], index)
        b = _incidence(right[start:start + step], index)
        total += np.rint(a.T @ b).astype(np.int64)
    return total


def _cells(counts: np.ndarray, items_a: np.ndarray, items_b: np.ndarray,
           upper_only: bool) -> pd.DataFrame:
    a, b = np.nonzero(counts)
    out = pd.DataFrame({"item_a": items_a[a].astype("int32"), "item_b": items_b[b].astype("int32"),
                        "n": counts[a, b].astype("int64")})
    if upper_only:
        out = out[out.item_a <= out.item_b]
    return out


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        baskets = list(batch["items"])
        if not baskets:
            continue
        items = np.unique(np.concatenate([np.asarray(b, dtype=np.int64) for b in baskets]))
        if len(items) == 0:
            continue
        counts = _product(baskets, baskets, {int(v): i for i, v in enumerate(items)})
        yield _cells(counts, items, items, upper_only=True)


def _transition_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch) == 0:
            continue
        prev, nxt = list(batch["items"]), list(batch["next_items"])
        items = np.unique(np.concatenate([np.asarray(b, dtype=np.int64) for b in prev + nxt]))
        if len(items) == 0:
            continue
        counts = _product(prev, nxt, {int(v): i for i, v in enumerate(items)})
        yield _cells(counts, items, items, upper_only=False)


def pair_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """For item sets in column ``items``: (item_a, item_b, n) for item_a <= item_b.

    n is the number of baskets holding both; the diagonal (item_a = item_b)
    is the number of baskets holding the item. Items must be distinct
    within a basket.
    """
    partial = baskets.select(F.col(items).alias("items")).mapInPandas(_pair_counts, COUNT_SCHEMA)
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))


def transition_counts(steps: DataFrame, items: str = "items", next_items: str = "next_items") -> DataFrame:
    """For (basket, next basket) rows: (item_a, item_b, n) links from a to b.

    n counts, over all rows, each item of the first basket linked to each
    item of the following one.
    """
    partial = (steps.select(F.col(items).alias("items"), F.col(next_items).alias("next_items"))
               .mapInPandas(_transition_counts, COUNT_SCHEMA))
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))

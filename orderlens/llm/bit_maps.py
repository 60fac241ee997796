"""Bit maps of fixed size that tell tasks which keys are certainly not wanted.

A row that fails the test is dropped where it is read, before a shuffle join
decides exactly. However many keys there are, the map keeps its size: with
too many, it only lets more rows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25


def bit_map(keys: DataFrame, key: Column) -> bytes:
    """Map of the low bits of every long ``key`` of ``keys``, gathered 32 bits a row."""
    low = key.bitwiseAND((1 << BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(key & 31 as int))")
    parts = (keys.select(low.alias("key")).select(F.shiftright("key", 5).alias("part"), bit.alias("bit"))
             .groupBy("part").agg(F.bit_or("bit").alias("bits"))).toPandas()
    words = np.zeros(1 << (BITS - 5), dtype="<u4")
    words[parts["part"].to_numpy(dtype=np.int64)] = parts["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return words.tobytes()


def may_hold(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit key, False if it is certainly not in the map."""
    low = (keys.astype(np.uint64) & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (np.frombuffer(bits, dtype=np.uint8)[low >> 3] >> (low & 7).astype(np.uint8)) & 1 == 1


def only_mapped(docs: DataFrame, bits: bytes) -> DataFrame:
    """(doc_id, text) of the documents that the bit map may hold."""
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id").to_numpy())))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(choose, "doc_id long, text string")

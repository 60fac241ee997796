"""Lines that many documents repeat: headers, licences, menus, share buttons.

Every line becomes one short row of its key's hash and its place. The rows are
dealt out by ranges of (hash, document) and sorted by document and position,
so one pass over a task's rows meets the first occurrence of every line, then
its repeats, and a line that a third of all documents hold is spread over many
tasks. What comes back is not text but, for each document that loses lines, a
compressed map with one bit a line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import run_folder, write_table

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["key", "check"]
PLACE = ["doc_id", "version", "line"]


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: no blanks at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def line_rows(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters: two hashes of the key, and the place."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.hash(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
    keyed = lines.withColumn("words", line_key(F.col("words"))).where(F.char_length("words") >= min_chars)
    return keyed.select(F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("check"), *PLACE)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any column."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def repeated_lines(min_docs: int, keep_first: bool):
    """A pass over rows sorted by key and place that lets through lines to drop.

    ``docs`` is null for a line to drop for certain. A task's first and last
    key may go on in the neighbouring tasks: their lines come with the number
    of documents each stands for, and the caller adds these up. Of a key that
    has reached ``min_docs``, only the first line is held back, so memory is
    bounded by the lines of ``min_docs`` documents.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, over, first_key = None, False, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([held, rows]) if held else rows).combine_chunks()
            key, check = (rows[c].to_numpy() for c in KEY)
            doc = rows["doc_id"].chunk(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
            head = _starts(key, check)
            run, new_doc = np.cumsum(head) - 1, _starts(key, check, doc)
            last = run[-1]
            reached = np.bincount(run[new_doc], minlength=last + 1) >= min_docs
            reached[0] |= over
            drop = reached[run] & ~(head & keep_first)
            docs = np.full(len(run), -1)
            if first_key and last > 0:
                edge = (run == 0) & (head | ~reached[0])
                docs[edge] = min_docs if reached[0] else new_doc[edge]
                drop |= edge
                first_key = False
            over = bool(reached[last])
            wait = (run == last) & (head | (not over))
            yield _with_docs(rows, drop & ~wait, docs)
            held = rows.filter(pa.array(wait))
        if held:
            doc = held["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
            doc = (doc.chunk(0) if isinstance(doc, pa.ChunkedArray) else doc).indices.to_numpy()
            docs = np.array([min_docs]) if over else _starts(doc).astype(np.int64)
            yield _with_docs(held, np.ones(held.num_rows, dtype=bool), docs)

    return scan


def _with_docs(rows: pa.Table, chosen: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    count = pa.array(docs[chosen], mask=docs[chosen] < 0, type=pa.int64())
    table = rows.filter(pa.array(chosen)).combine_chunks()
    columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns]
    return pa.RecordBatch.from_arrays([*columns, count], names=[*table.column_names, "docs"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            dropped = np.asarray(lines.values)
            keep = np.ones(-(-(int(dropped.max()) + 1) // 8) * 8, dtype=bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())],
                                         names=["doc_id", "version", "keep_map"])


def keep_maps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(doc_id, version, keep_map) for every document that loses lines.

    A line is lost if ``min_docs`` documents or more hold its key; with
    ``keep_first`` the first line in order of ``doc_id`` stays. ``keep_map``
    is zlib-compressed, one bit a line, highest bit first, 1 for a line to
    keep; lines after its end are kept. ``version`` is a hash of the text, so
    rows that share an id but not the text get a map each; a line counts once
    for all rows of one id, and null ids count as one document. Empty tables
    give no maps.
    """
    rows = line_rows(docs, min_chars)
    ordered = rows.repartitionByRange(*KEY, "doc_id").sortWithinPartitions(*KEY, *PLACE)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", docs long"
    found = write_table(ordered.mapInArrow(repeated_lines(min_docs, keep_first), schema),
                        run_folder(docs.sparkSession, "repeated_lines"))
    same_key = Window.partitionBy(*KEY)
    at_edges = (found.where("docs IS NOT NULL")
                .withColumn("place", F.row_number().over(same_key.orderBy(*PLACE)))
                .withColumn("total", F.sum("docs").over(same_key))
                .where((F.col("total") >= min_docs) & ((F.col("place") > 1) | F.lit(not keep_first))))
    dropped = found.where("docs IS NULL").select(*PLACE).unionByName(at_edges.select(*PLACE))
    lines = dropped.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return lines.mapInArrow(_pack, f"doc_id {id_type}, version int, keep_map binary")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = batch.column("text").to_pylist(), [], []
        for i, keep_map in enumerate(batch.column("keep_map")):
            n = texts[i].count("\n") + 1
            counts.append(n)
            if not keep_map.is_valid:
                dropped.append(0)
                continue
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep_map.as_py()), dtype=np.uint8))
            lost = np.flatnonzero(bits == 0)
            lines = np.array(texts[i].split("\n"), dtype=object)
            texts[i] = "\n".join(np.delete(lines, lost))
            dropped.append(len(lost))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            names=["doc_id", "text", "n_lines", "n_dropped"])


def apply_keep_maps(docs: DataFrame, maps: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): every document without the lines its map leaves out.

    A null text is one empty line. ``n_lines`` counts the lines before.
    """
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", text.alias("text"), F.hash(text).alias("version")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.version") == F.col("m.version"))
    joined = whole.join(maps.alias("m"), same, "left").select("d.doc_id", "text", "keep_map")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_kept, f"doc_id {id_type}, text string, n_lines long, n_dropped long")

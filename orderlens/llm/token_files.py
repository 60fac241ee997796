"""Token ids of a corpus as files of equal-length sequences that readers map into memory.

Each file is an Arrow stream of record batches. A batch holds fixed-size
lists: ``ids``, one sequence of token ids per row, and ``mask``, which of them
are filled. All rows have the same length, so a reader takes any sequence of
a mapped file without copying or parsing. Documents follow each other in
ascending id order; ``docs`` and ``starts`` name those that begin in a row.

Spark writes and reads the files as one value each, so they can lie in any
store that Spark reaches, and a lost task leaves no half-written file. The
writer ends a value with a line feed, which Arrow readers never reach.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import text_arrays as ta

SEQUENCE = 2048
BATCH_SEQUENCES = 256
CHARS_PER_FILE = 24_000_000
END_ID = 0
# Codes that may belong to a run of white space; a word may begin at a blank after any other code.
SPACES = np.array([*range(33), 0x7F, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x2029, 0x202F,
                   0x205F, 0x3000, 0xFEFF], dtype=np.uint32)


class KnownWords:
    """Token ids of words met before, by the hash of the word; forgotten when there are too many."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins = self.sizes = np.zeros(0, dtype=np.int64)
        self.values = np.zeros(0, dtype=np.uint32)

    def add(self, hashes: np.ndarray, encoded: list[list[int]]) -> None:
        """Take in new words, given by ascending hashes."""
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        begins = len(self.values) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.sizes = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.begins, begins), (self.sizes, sizes)))
        self.values = np.append(self.values, np.fromiter((i for e in encoded for i in e), np.uint32, sizes.sum()))

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        if len(self.hashes) + len(hashes) > self.limit:
            self.__init__(self.limit)
        if not len(self.hashes):
            return np.ones(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes


def encode_texts(texts: list[str], tokenizer: Tokenizer,
                 known: KnownWords | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts`` in one array, and the number of ids of each.

    Byte-level tokenizers never join a blank to what stands before it, so
    texts are cut there and only words that are not ``known`` yet are encoded.
    """
    known = known or KnownWords()
    codes, bounds = ta.code_points(texts)
    cut = np.zeros(len(codes) + 1, dtype=bool)
    blanks = np.flatnonzero(codes[1:] == 32)
    cut[blanks[~np.isin(codes[blanks], SPACES)] + 1] = True
    cut[bounds] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    stops = np.append(starts[1:], len(codes))
    hashes, first, which = np.unique(ta.span_hashes(codes, starts, stops), return_index=True, return_inverse=True)
    new = known.missing(hashes)
    joined = "".join(texts)
    unseen = [joined[a:b] for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())]
    known.add(hashes[new], [e.ids for e in tokenizer.encode_batch_fast(unseen, add_special_tokens=False)])
    at = np.searchsorted(known.hashes, hashes)[which]
    counts = known.sizes[at]
    ends = np.cumsum(counts)
    ids = known.values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(known.begins[at] - (ends - counts), counts)]
    return ids, np.diff(np.append(0, ends)[np.searchsorted(starts, bounds)])


def stream_bytes(ids: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int, id_type: str) -> bytes:
    """One file: ``ids`` in rows of ``length``, the last one padded and masked."""
    rows = max(1, -(-len(ids) // length))
    padded = np.zeros(rows * length, dtype=id_type)
    padded[:len(ids)] = ids
    mask = pa.array(np.arange(rows * length) < len(ids))
    offsets = np.searchsorted(starts, np.arange(rows + 1) * length).astype(np.int32)
    table = pa.table({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(mask, length),
        "docs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(docs)),
        "starts": pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts % length))})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, length: int = SEQUENCE,
                      end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files to a new ``folder``.

    Every document gets ``end_id`` after its ids; a null text has only that.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # Each worker adds its tokenizer and the words it has met, and keeps them from task to task.
        kept = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})
    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0

    def to_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memory = kept.value
        if "tokenizer" not in memory:
            memory |= {"tokenizer": Tokenizer.from_str(memory["definition"]), "known": KnownWords()}
        tokenizer, known = memory["tokenizer"], memory["known"]
        id_type = "uint16" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "uint32"
        ids, names, sizes = [], [], []
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, stop in ta.text_chunks(texts):
                found, counts = encode_texts(texts[start:stop], tokenizer, known)
                ids.append(np.insert(found.astype(id_type), np.cumsum(counts), end_id))
                sizes.append(counts + 1)
            names.append(batch.column("doc_id").to_numpy())
        if names:
            sizes = np.concatenate(sizes)
            payload = stream_bytes(np.concatenate(ids), np.concatenate(names), np.cumsum(sizes) - sizes, length, id_type)
            yield pa.RecordBatch.from_arrays([pa.array([payload], pa.binary())], names=["value"])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(max(1, -(-chars // CHARS_PER_FILE)), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(to_file, "value binary").select(F.col("value").cast("string"))
     .write.text(folder))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, file, start, n_tokens, ids_crc32) of every document in the token files.

    ``start`` counts the ids before the document within its file.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                table = pa.ipc.open_stream(content.as_buffer()).read_all().combine_chunks()
                length = table.schema.field("ids").type.list_size
                ids = table["ids"].chunk(0).flatten().to_numpy()
                filled = table["mask"].chunk(0).flatten().true_count
                row = np.repeat(np.arange(len(table)), table["docs"].chunk(0).value_lengths().to_numpy())
                starts = row * length + table["starts"].chunk(0).flatten().to_numpy()
                stops = np.append(starts[1:], filled)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [table["docs"].chunk(0).flatten(), pa.array([path] * len(starts), pa.string()), pa.array(starts),
                     pa.array(stops - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "file", "start", "n_tokens", "ids_crc32"])

    return (spark.read.format("binaryFile").load(folder).select("path", "content")
            .mapInArrow(documents, "doc_id long, file string, start long, n_tokens long, ids_crc32 long"))


def corpus_positions(documents: DataFrame) -> DataFrame:
    """``documents`` with ``start`` counted over all files, in ascending order of document ids.

    Only one row per file is ordered in one place.
    """
    files = documents.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    return (documents.join(files.select("file", F.coalesce(before, F.lit(0)).alias("before")), "file")
            .withColumn("start", F.col("start") + F.col("before")).drop("before"))

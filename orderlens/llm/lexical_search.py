"""The documents that match each query item best, by an exact whole-number word score.

Both sides are held in trees whose nodes keep, for each term, the greatest
weight below them. The product of two nodes bounds every score between their
members, so a whole batch of documents is passed over at once when the bound
stays under the weakest score still listed for any of the node's items. Only
batches that could matter are scored, and no result is lost.

Items are searched in blocks of bounded size, because their terms go to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import code_points, span_hashes, text_chunks, word_spans
from orderlens.sources.storage import run_folder, write_table

BLOCK_CHARS = 4_000_000
SAMPLED = 50
FANOUT = 16
CHUNK_CELLS = 8_000_000
NO_ID = -(1 << 63)
# Letters and digits of ASCII, A-Z as a-z; everything beyond ASCII belongs to a term as it is.
ASCII = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 0 for c in range(128)], dtype=np.uint32)


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every term, repeats included."""
    codes, bounds = code_points(texts)
    kept = np.where(codes < 128, ASCII[codes & 127], codes)
    starts, stops, text = word_spans(kept, bounds)
    return span_hashes(kept, starts, stops), text


def counted(text: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (text, term) once, in order, with how often it occurs."""
    cells, counts = np.unique(text * n_terms + term, return_counts=True)
    return cells // n_terms, cells % n_terms, counts


def document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): length of each document and its terms out of a sorted vocabulary of hashes."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in text_chunks(texts):
                hashes, text = term_hashes(texts[start:stop])
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                owner, term, count = counted(text[hit], at[hit], len(known))
                offsets = pa.array(np.searchsorted(owner, np.arange(stop - start + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start),
                     pa.array(np.bincount(text, minlength=stop - start), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(count, pa.int32()))],
                    names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(read, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Node:
    """Some items with the greatest weight of each of their terms; a single item has no parts."""

    terms: np.ndarray
    weights: np.ndarray
    items: np.ndarray
    parts: list["Node"] = field(default_factory=list)


def joined(parts: list[Node]) -> Node:
    terms, weights = (np.concatenate([getattr(p, name) for p in parts]) for name in ("terms", "weights"))
    order = np.lexsort((weights, terms))
    last = np.append(np.diff(terms[order]) != 0, True)
    return Node(terms[order][last], weights[order][last], np.concatenate([p.items for p in parts]), parts)


def item_tree(items: list[Node]) -> list[Node]:
    """Items in two levels of groups; neighbours share their weightiest term."""
    items = sorted(items, key=lambda item: (int(item.terms[np.argmax(item.weights)]), int(item.items[0])))
    leaves = [joined(items[i:i + FANOUT]) for i in range(0, len(items), FANOUT)]
    return [joined(leaves[i:i + FANOUT]) for i in range(0, len(leaves), FANOUT)]


class Best:
    """The ``k`` best documents of every item so far, and the score that the next one must reach."""

    def __init__(self, weakest: np.ndarray, k: int):
        self.k = k
        self.weakest = weakest.copy()
        self.scores = [np.zeros(0, dtype=np.int64)] * len(weakest)
        self.docs = [np.zeros(0, dtype=np.int64)] * len(weakest)

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.scores[item], scores), np.append(self.docs[item], docs)
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores[item], self.docs[item] = scores[order], docs[order]
        if len(order) == self.k:
            self.weakest[item] = max(self.weakest[item], scores[order[-1]])


def search_chunk(tree: list[Node], best: Best, n_terms: int, weights: np.ndarray, ids: np.ndarray,
                 doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> int:
    """Search documents given as (doc, term, value) cells; returns how many pairs were scored."""
    # Documents with the same weightiest term become neighbours.
    top = np.zeros(len(ids), dtype=np.int64)
    order = np.argsort(value * weights[term], kind="stable")
    top[doc[order]] = term[order] + 1
    place = np.empty(len(ids), dtype=np.int64)
    by_place = np.argsort(top, kind="stable")
    place[by_place] = np.arange(len(ids))
    present, row = np.unique(term, return_inverse=True)
    row_of = np.full(n_terms, -1)
    row_of[present] = np.arange(len(present))
    width = -(-len(ids) // FANOUT ** 2) * FANOUT ** 2
    single = np.zeros((len(present), width), dtype=np.int64)
    single[row, place[doc]] = value
    few = single.reshape(len(present), -1, FANOUT).max(axis=2)
    many = few.reshape(len(present), -1, FANOUT).max(axis=2)

    def alive(node: Node, values: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns whose bound reaches the weakest score listed for any item of the node, and the bounds."""
        rows = row_of[node.terms]
        found = rows >= 0
        bound = node.weights[found] @ values[np.ix_(rows[found], columns)]
        stay = (bound > 0) & (bound >= best.weakest[node.items].min())
        return columns[stay], bound[stay]

    def below(columns: np.ndarray) -> np.ndarray:
        return (columns[:, None] * FANOUT + np.arange(FANOUT)).ravel()

    scored = 0
    for group in tree:
        batches = below(alive(group, many, np.arange(many.shape[1]))[0])
        for leaf in group.parts if len(batches) else []:
            docs = below(alive(leaf, few, batches)[0])
            for item in leaf.parts if len(docs) else []:
                found, scores = alive(item, single, docs)
                scored += len(docs)
                if len(found):
                    best.add(item.items[0], scores, ids[by_place[found]])
    return scored


def best_documents(vectors: DataFrame, tree: list[Node], weights: np.ndarray, n_docs: int, n_all: int,
                   weakest: np.ndarray, k: int) -> DataFrame:
    """(item, doc_id, score): each task's ``k`` best documents that reach the item's ``weakest`` score."""
    sent = vectors.sparkSession.sparkContext.broadcast((tree, weights, weakest))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, weakest = sent.value
        best = Best(weakest, k)
        for batch in batches:
            size = max(FANOUT ** 2, min(4096, CHUNK_CELLS // len(weights)))
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids, n = (part.column(c).to_numpy() for c in ("doc_id", "n"))
                sizes = np.diff(part.column("terms").offsets.to_numpy())
                term, count = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(ids)), sizes)
                length = 25 + (75 * n * n_docs) // n_all
                value = (1_000_000_000 * count) // (1000 * count + 8 * length[doc])
                search_chunk(tree, best, len(weights), weights, ids, doc, term, value)
        found = np.repeat(np.arange(len(weakest)), [len(s) for s in best.scores])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(np.concatenate(best.docs), pa.int64()),
             pa.array(np.concatenate(best.scores), pa.int64())], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``search`` for few enough items to send their terms to every task."""
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    nothing = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    hashes, text = term_hashes([row.text for row in rows])
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return nothing
    vectors = write_table(document_terms(docs, vocabulary), run_folder(spark, "document_terms"))
    n_docs, n_all = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return nothing
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term_id, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term_id] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()],
                       dtype=np.int64)
    owner, term, count = counted(text, term, len(vocabulary))
    cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
    tree = item_tree([Node(term[a:b], count[a:b] * weights[term[a:b]], np.array([i]))
                      for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a])

    # The k-th best score among some documents is a safe lower bound for all of them.
    some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    weakest = np.zeros(len(rows), dtype=np.int64)
    found = best_documents(some, tree, weights, n_docs, n_all, weakest, k)
    for item, score in ranked(found, k).where(F.col("rank") == k).select("item", "score").collect():
        weakest[item] = score
    best = ranked(best_documents(vectors, tree, weights, n_docs, n_all, weakest, k), k)
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item int, item_id {id_type}")
    return best.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best, scores above 0 only.

    A term is a run of ASCII letters and digits and of any characters beyond
    ASCII, with A-Z in lower case. Rare terms weigh more, repeats in a document
    count less each time, and long documents count less. Equal scores rank by
    ascending ``doc_id``, a null id first. Every row is a document or an item
    of its own, also one that repeats another; without terms (null or empty
    text) it matches nothing. An item that matches nothing has no row.
    """
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [search_block(docs, items.where(number == i), k) for i in range(blocks)])

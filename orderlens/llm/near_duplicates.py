"""Near-duplicate documents by probability-weighted MinHash, banding and verification.

Every distinct run of five words enters the signature as a Poisson process
whose rate is its weight (one plus the logarithm of its count): each arrival
falls on one register, and a register keeps the earliest. Two texts agree on
a register with their probability Jaccard similarity. A shingle stops once
its next arrival is later than every register's, so most need one draw.

Documents that agree on a whole band of registers share a bucket. Pairs
within a bucket are not listed: its members are compared with the member that
meets the most others, and those unlike it with a second such member. Where a
bucket still holds several groups, its members are joined on their rarest
shingles: texts that are alike enough must have one of these in common. A
comparison is exact, on the sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.llm.bit_maps import bit_map, only_mapped
from orderlens.llm.components import connected_components
from orderlens.sources.storage import run_folder, write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
COMPARE_ROUNDS = 2
COUNTERS = 1 << 20
KEY_SHARE = 1000


def signatures(shingles: np.ndarray, owner: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """One row of ``registers`` shingle hashes per text; zeros for a text without shingles."""
    _, first, counts = np.unique(ta.mixed(shingles + owner.astype(np.uint64) * ta.MIX_B),
                                 return_index=True, return_counts=True)
    element, text = shingles[first], owner[first]
    weight = 1 + np.log(counts)
    earliest = np.full(n_texts * registers, np.inf)
    holder = np.zeros(n_texts * registers, dtype=np.uint64)
    time = np.zeros(len(element))
    draw = 0
    while len(element):
        draw += 1
        random = ta.mixed(element + ta.mixed(np.array([draw])))
        time = time - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / 2 ** 52) / weight
        at = text * registers + (ta.mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        holder[at[won]] = element[won]
        latest = earliest.reshape(n_texts, registers).max(axis=1)
        alive = time < latest[text]
        element, text, weight, time = element[alive], text[alive], weight[alive], time[alive]
    return holder.reshape(n_texts, registers)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key per text and band."""
    parts = rows.reshape(len(rows), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64) + np.uint64(1), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = ta.mixed(keys * ta.MIX_A + parts[:, :, k])
    return keys.view(np.int64)


def _shingles(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, text = ta.words(*ta.code_points(texts), table)
    return ta.shingles(hashes, text, len(texts), SHINGLE_WORDS)


def with_buckets(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, buckets): a digest equal for equal texts, and the band keys.

    A text without words has no buckets; a null text is left out.
    """
    table = ta.word_table()

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in ta.text_chunks(texts):
                shingles, owner = _shingles(texts[start:stop], table)
                keys = band_keys(signatures(shingles, owner, stop - start, BANDS * ROWS), BANDS)
                has = np.bincount(owner, minlength=stop - start) > 0
                offsets = np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), batch.column("copy").slice(start, stop - start),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[has].ravel()))],
                    names=["doc_id", "copy", "buckets"])

    return (docs.where(F.col("text").isNotNull())
            .select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("copy"), "text")
            .mapInArrow(buckets, "doc_id long, copy binary, buckets array<long>"))


def hub_links(members: DataFrame) -> DataFrame:
    """(doc_id, hub, bucket) linking each member of a bucket to the one that meets most others.

    ``members`` has a row (bucket, doc_id) for each document in a bucket.
    Counts are aggregated before they are joined back, so a bucket of any
    size is spread over tasks.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket")
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    hubs = (shared.select("bucket", "doc_id").join(met, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("top"))
            .select("bucket", (-F.col("top.id")).alias("hub")))
    return shared.select("bucket", "doc_id").join(hubs, "bucket")


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (doc_id, hub) whose sets of shingles have at least this Jaccard similarity."""
    table = ta.word_table()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            hubs = batch.column("hub").to_pylist()
            left, right = batch.column("text").to_pylist(), batch.column("hub_text")
            keep = np.zeros(len(hubs), dtype=bool)
            for start, stop in ta.text_chunks(left):
                shingles, owner = _shingles(left[start:stop], table)
                bounds = np.searchsorted(owner, np.arange(stop - start + 1))
                for i in range(start, stop):
                    if hubs[i] != hub:
                        hub, hub_set = hubs[i], np.unique(_shingles([right[i].as_py()], table)[0])
                    own = np.unique(shingles[bounds[i - start]:bounds[i - start + 1]])
                    both = len(np.intersect1d(own, hub_set, assume_unique=True))
                    keep[i] = both >= similarity * (len(own) + len(hub_set) - both)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("hub")],
                                             names=["doc_id", "hub"]).filter(pa.array(keep))

    hub_texts = texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
    return (pairs.join(texts, "doc_id").join(hub_texts, "hub").select("doc_id", "hub", "text", "hub_text")
            .mapInArrow(compare, "doc_id long, hub long"))


def undecided(hubs: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, group) of the documents in buckets that hold several groups besides their hub.

    ``hubs`` are the first links tried, so each bucket's hub has met all its
    members; ``groups`` (node, component) are the groups found so far.
    """
    rest = (hubs.where("doc_id != hub").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    several = rest.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    return rest.join(several.select("bucket"), "bucket", "left_semi").select("doc_id", "group").distinct()


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often shingles occur in ``texts``, counted by their low bits so that the size is fixed."""
    table = ta.word_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            rows = batch.column("text").to_pylist()
            for start, stop in ta.text_chunks(rows):
                low = _shingles(rows[start:stop], table)[0] & np.uint64(COUNTERS - 1)
                counts += np.bincount(low.astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 10_000):
            part = used[at:at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["slot", "n"])

    found = (texts.select("text").mapInArrow(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[found["slot"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return counts


def rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, group, size, place, shingle, first) for the rarest shingles of ``texts`` (doc_id, group, text).

    Two sets of this similarity have one of these in common, and it is among
    the fewer ``first`` ones of the smaller set. ``place`` is the rank from
    the rarest on, in one order for all texts.
    """
    table = ta.word_table()
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))
    overlap = 2 * similarity / (1 + similarity)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text").to_pylist()
            for start, stop in ta.text_chunks(rows):
                shingles, owner = _shingles(rows[start:stop], table)
                often = counts.value[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.lexsort((shingles, often, owner))
                shingles, owner = shingles[order], owner[order]
                new = np.ones(len(owner), dtype=bool)
                new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
                shingles, owner = shingles[new], owner[new]
                size = np.bincount(owner, minlength=stop - start)[owner]
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                keep = place <= size - np.ceil(similarity * size - 1e-6)
                first = place <= size - np.ceil(overlap * size - 1e-6)
                of = pa.array(owner[keep] + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("group").take(of), pa.array(size[keep]),
                     pa.array(place[keep]), pa.array(shingles[keep].view(np.int64)), pa.array(first[keep])],
                    names=["doc_id", "group", "size", "place", "shingle", "first"])

    return texts.select("doc_id", "group", "text").mapInArrow(
        rank, "doc_id long, group long, size long, place long, shingle long, first boolean")


def links_between_groups(members: DataFrame, texts: DataFrame, similarity: float, folder: str) -> DataFrame:
    """(a, b) for groups of ``members`` (doc_id, group) that hold texts of at least this similarity.

    Only shingles that several groups have are joined on, and a frequent one
    is dealt over tasks.
    """
    members = write_table(members, f"{folder}/undecided")
    ranked = write_table(rarest_shingles(texts.join(members, "doc_id"), similarity), f"{folder}/rarest")
    keys = (ranked.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b"), F.count("*").alias("n"))
            .where("a != b").select("shingle", F.ceil(F.col("n") / KEY_SHARE).alias("shares")))
    shared = write_table(ranked.join(keys, "shingle"), f"{folder}/shared")
    small = (shared.where("first").withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares"))
             .select("shingle", "share", *[F.col(c).alias(f"small_{c}") for c in ("doc_id", "group", "size", "place")]))
    large = shared.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    # What two sets can have in common from their first common shingle on must suffice.
    possible = F.least(F.col("small_size") - F.col("small_place"), F.col("size") - F.col("place"))
    needed = (F.col("small_size") + F.col("size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = (small.join(large, ["shingle", "share"])
             .where((F.struct("small_size", "small_doc_id") < F.struct("size", "doc_id"))
                    & (F.col("small_group") != F.col("group")) & (possible >= needed))
             .select("doc_id", F.col("small_doc_id").alias("hub")).distinct())
    found = similar(pairs, texts, similarity)
    return (found.join(members.withColumnRenamed("group", "a"), "doc_id")
            .join(members.select(F.col("doc_id").alias("hub"), F.col("group").alias("b")), "hub").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every row of ``docs`` (doc_id, text).

    ``group_id`` is the smallest doc_id among the documents linked, directly
    or through others, by texts at least ``similarity`` alike on runs of five
    words, letter case and punctuation aside. Equal texts always share a
    group. A null text is a group of its own; so is a text without words
    unless another equals it.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    marked = write_table(with_buckets(docs), f"{folder}/buckets")
    firsts = marked.groupBy("copy").agg(F.min("doc_id").alias("first"))
    distinct = (marked.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                .select("doc_id", F.explode("buckets").alias("bucket")))
    members = write_table(distinct, f"{folder}/members")
    links, texts, first_hubs = None, None, None
    for number in range(COMPARE_ROUNDS):
        hubs = write_table(hub_links(members), f"{folder}/hubs_{number}")
        pairs = hubs.where("doc_id != hub").select("doc_id", "hub").distinct()
        if links is not None:
            pairs = pairs.join(links, ["doc_id", "hub"], "left_anti")
        if texts is None:
            first_hubs = hubs
            texts = write_table(only_mapped(docs, bit_map(hubs, F.col("doc_id"))), f"{folder}/texts")
        found = write_table(similar(pairs, texts, similarity), f"{folder}/links_{number}")
        links = found if links is None else links.unionByName(found)
        members = (hubs.where("doc_id != hub").join(links, ["doc_id", "hub"], "left_anti")
                   .select("bucket", "doc_id"))
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    groups = write_table(groups, f"{folder}/groups")
    merged = connected_components(links_between_groups(undecided(first_hubs, groups), texts, similarity, folder))
    first_groups = (firsts.join(groups.withColumnRenamed("node", "first"), "first", "left")
                    .select("copy", F.coalesce("component", "first").alias("node")).join(merged, "node", "left")
                    .select("copy", F.coalesce("component", "node").alias("group_id")))
    alone = docs.where(F.col("text").isNull()).select(F.col("doc_id").cast("long"))
    return (marked.select("doc_id", "copy").join(first_groups, "copy").select("doc_id", "group_id")
            .unionByName(alone.select("doc_id", F.col("doc_id").alias("group_id"))))

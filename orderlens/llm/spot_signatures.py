"""Document fingerprints from the words that follow common words.

Common words ("the", "und", "de") occur all through real prose but hardly in
menus and lists, so they make good anchors. Each anchor, with the chain of
the next two words that are not common themselves, is a spot signature. The
set of a text's signatures is its fingerprint; two texts are compared by the
Jaccard similarity of their sets. The sizes of two sets bound how alike they
can be, so ``near_pairs`` deals sets out by size and compares only near sizes.

The listed common words are of four languages. For a corpus with others,
``common_words`` finds the words that play this part in its remaining texts.

Everything is written with built-in functions, so no text leaves Spark.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import run_folder, write_table

# Frequent function words of English, German, French and Spanish.
ANCHORS = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "as", "on", "be", "by", "this",
           "are", "from", "or", "an", "a", "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf",
           "für", "ist", "im", "dem", "nicht", "ein", "eine", "le", "la", "les", "de", "du", "et", "est", "que", "qui",
           "dans", "pour", "pas", "au", "sur", "un", "une", "el", "los", "las", "y", "en", "se", "del", "por", "con",
           "no", "su", "al", "lo"]
CHAIN_WORDS = 2
# Where fewer of a text's words than this share are anchors, its own language may have others.
FEW_ANCHORS = 0.01
MOST_COMMON = 40
# Rows of one signature that are joined in one task.
KEY_SHARE = 1000
# Rows whose ids agree above these bits are ordered together; ids are unique, so such a group is bounded.
GROUP_BITS = (10, 24)


def _words(text: str) -> Column:
    """Lower-case words of column ``text``, one space between them; null counts as empty."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")


def common_words(docs: DataFrame, most: int = MOST_COMMON) -> list[str]:
    """The most frequent words of the texts of ``docs`` in which ``ANCHORS`` hardly occur.

    At most ``most`` words that occur twice or more; equal counts go by the
    word. The list is empty if every text has anchors enough.
    """
    words = docs.select(F.split(F.trim(_words("text")), " ").alias("words"))
    known = F.size(F.filter("words", lambda word: word.isin(ANCHORS)))
    counts = (words.where(known < F.size("words") * FEW_ANCHORS).select(F.explode("words").alias("word"))
              .where(~F.col("word").isin("", *ANCHORS)).groupBy("word").count().where("count > 1"))
    return [row.word for row in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def _any_of(words: list[str]) -> str:
    """Pattern of any of ``words``, with one branch for each first letter, which is much faster than one a word."""
    return "|".join(f"{first}(?:{'|'.join(word[1:] for word in same)})"
                    for first, same in groupby(sorted(set(words)), key=lambda word: word[0]))


def with_signatures(rows: DataFrame, text: str, name: str, anchors: list[str] = ANCHORS,
                    chain_words: int = CHAIN_WORDS) -> DataFrame:
    """``rows`` with the sorted distinct signature hashes of column ``text`` as ``name``.

    ``anchors`` are lower-case words of letters and digits. Of several in a
    row only the last counts. A text without a full chain has one signature,
    the text as a whole; null counts as empty.
    """
    spaced = F.concat(F.lit(" "), _words(text), F.lit(" "))
    marked = F.regexp_replace(spaced, f" ({_any_of(anchors)})(?= )", " ~$1")
    single = F.regexp_replace(marked, " ~[^ ]+(?= ~)", "")
    chain = rf"~(?=([^ ]+ [^ ]+(?:(?: ~[^ ]+)? [^ ~]+){{{chain_words - 1}}}))"
    spots = F.array_distinct(F.transform("_chains", lambda s: F.xxhash64(F.regexp_replace(s, " ~[^ ]+", ""))))
    whole = F.xxhash64(F.coalesce(text, F.lit("")))
    # Steps of their own, so that no pattern is matched again for each use of its result.
    return (rows.withColumn("_chains", F.regexp_extract_all(single, F.lit(chain), F.lit(1)))
            .withColumn(name, F.when(F.size("_chains") > 0, F.array_sort(spots)).otherwise(F.array(whole)))
            .drop("_chains"))


def size_group(spots: Column, similarity: float = 0.8) -> Column:
    """Number of the size range of a signature set.

    Sets at least ``similarity`` alike lie in the same range or in neighbouring ones.
    """
    return F.floor(F.log(F.size(spots).cast("double")) / -math.log(similarity) + 1e-9).cast("int")


def fingerprint(spots: Column) -> Column:
    """Text form of a signature set: its size range, its size and a digest of the signatures."""
    return F.concat_ws("-", size_group(spots).cast("string"), F.size(spots).cast("string"),
                       F.md5(F.array_join(spots.cast("array<string>"), ",").cast("binary")))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; below ``least`` it may be given as 0.

    The smaller size over the larger bounds the similarity, so sets of too
    different sizes are not compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).when(small < large * least, 0.0).otherwise(both / (small + large - both))


def with_next(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """``rows`` with ``value`` of the row with the next larger ``key`` (after the last: the first).

    ``key`` holds unique integers. Neighbours are found within ranges of the
    key. Only the first value of each range crosses to the range before it,
    and those ranges are ordered within wider ones. The result is partitioned
    by the range, which stays as column ``_range``.
    """
    order = Window.partitionBy("_range").orderBy(key)
    rows = (rows.withColumns({"_range": F.shiftright(key, GROUP_BITS[0]), "_value": value})
            .withColumns({"_next": F.lead(F.struct("_value")).over(order), "_place": F.row_number().over(order)}))
    wide = F.shiftright("_range", GROUP_BITS[1] - GROUP_BITS[0])
    ranges = rows.select("_range").distinct().withColumn("_wide", wide)
    ranges = ranges.withColumn("_before", F.lag("_range").over(Window.partitionBy("_wide").orderBy("_range")))
    everywhere = Window.orderBy("_wide").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ranges.groupBy("_wide").agg(F.max("_range").alias("_end"))
    ends = ends.select("_wide", F.coalesce(F.lag("_end").over(Window.orderBy("_wide")),
                                           F.last("_end").over(everywhere)).alias("_end"))
    before = ranges.join(ends, "_wide").select("_range", F.coalesce("_before", "_end").alias("_before"))
    across = (rows.where("_place = 1").select("_range", F.struct("_value").alias("_far")).join(before, "_range")
              .select(F.col("_before").alias("_range"), "_far"))
    return (rows.join(across, "_range").withColumn(name, F.coalesce("_next", "_far")["_value"])
            .drop("_value", "_next", "_far", "_place"))


def fingerprints(docs: DataFrame, anchors: list[str] = ANCHORS) -> DataFrame:
    """``docs`` (doc_id, text) with ``spots`` (signature set) and ``fingerprint``."""
    return with_signatures(docs, "text", "spots", anchors).withColumn("fingerprint", fingerprint(F.col("spots")))


def with_next_signatures(marked: DataFrame, key: str, text: str, name: str, anchors: list[str]) -> DataFrame:
    """``marked`` with the signatures of the next row as ``name``.

    ``marked`` comes from ``with_next``, which put the next text into column
    ``text``, and has its own signatures in ``spots``. Only the last text of
    each range is matched again.
    """
    known = F.lead("spots").over(Window.partitionBy("_range").orderBy(key))
    rows = marked.withColumn("_known", known).withColumn("_rest", F.when(F.col("_known").isNull(), F.col(text)))
    return (with_signatures(rows, "_rest", "_far", anchors).withColumn(name, F.coalesce("_known", "_far"))
            .drop("_known", "_rest", "_far"))


def representatives(marked: DataFrame) -> DataFrame:
    """(fingerprint, doc_id, spots): the smallest id for each fingerprint of ``marked``, with its signatures."""
    return marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.any_value("spots").alias("spots"))


def near_pairs(marked: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(a, b, likeness) for all different fingerprints of ``marked`` that are at least this alike.

    ``marked`` comes from ``fingerprints``; a and b are ``representatives``,
    a the one with the smaller set (or id). Two sets are compared only if
    their size ranges are equal or neighbours, and if one of the rarest
    signatures of each is common to both: those after them are too few to
    make up the similarity. A signature of many documents is dealt over
    tasks. Repeated rows count once; an empty table has no pairs.
    """
    sets = write_table(representatives(marked), f"{run_folder(marked.sparkSession, 'near_fingerprints')}/sets")
    single = sets.select("doc_id", F.size("spots").alias("size"), size_group(F.col("spots"), similarity).alias("range"),
                         F.explode("spots").alias("spot"))
    known = single.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1")
    # Signatures of one document only are the rarest, so they come before all others.
    rarest = Window.partitionBy("doc_id").orderBy("n", "spot")
    held = F.count("*").over(Window.partitionBy("doc_id"))
    place = F.col("size") - held + F.row_number().over(rarest) - 1
    first = (single.join(known, "spot").withColumn("place", place)
             .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-6))
             .withColumn("shares", F.ceil(F.col("n") / KEY_SHARE)))
    small = (first.withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares"))
             .select("spot", "range", "share", F.col("doc_id").alias("a"), F.col("size").alias("a_size"),
                     F.col("place").alias("a_place")))
    large = (first.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .withColumn("range", F.explode(F.array(F.col("range"), F.col("range") - 1)))
             .select("spot", "range", "share", F.col("doc_id").alias("b"), F.col("size").alias("b_size"),
                     F.col("place").alias("b_place")))
    # What two sets can have in common from this signature on must suffice.
    possible = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    needed = (F.col("a_size") + F.col("b_size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = (small.join(large, ["spot", "range", "share"])
             .where((F.struct("a_size", "a") < F.struct("b_size", "b")) & (possible >= needed))
             .select("a", "b").distinct())
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("spots").alias("a_spots")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("spots").alias("b_spots")), "b")
            .select("a", "b", likeness(F.col("a_spots"), F.col("b_spots"), similarity).alias("likeness"))
            .where(F.col("likeness") >= similarity))

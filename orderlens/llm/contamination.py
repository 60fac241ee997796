"""Finding benchmark questions in documents, also when their numbers and names were changed.

Texts are reduced to templates: a number (in digits or words), a unit after a number and a name (a
capitalised word, wherever it stands) each become a placeholder of their type,
and neighbouring numbers or names become one, so that "Paris" can turn into
"New York". A second form of each text keeps names as words in any letter case,
for copies that were lower-cased. Windows of five template words are
hash-joined between documents and the benchmark. Matching windows at the same
distance belong to one copy of a question; it counts if its slots are filled
consistently, so that a value which the question repeats is repeated in the
copy as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.llm.bit_maps import bit_map, may_hold
from orderlens.sources.storage import run_folder, write_table

WINDOW_WORDS = 5
COVERAGE = 0.8
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "mile", "miles", "meter", "meters", "metres",
         "mg", "g", "kg", "gram", "grams", "pound", "pounds", "ml", "l", "litre", "litres", "liter", "liters",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month",
         "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees"]
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
 seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()
# Shorter questions than a window are looked for with windows of their own length, down to this one.
LEAST_WORDS = 3
NUMBER, UNIT, NAME = (np.uint64(n) for n in (1, 2, 3))
FOLDED = np.uint64(0xD6E8FEB86659FD93)  # keeps windows of the two forms apart
WINDOW_SCHEMA = "folded boolean, words int, place long, token long, window long, slots array<long>"


def word_types(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray,
               units: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and placeholder (0 if none) of every word, whether it opens a sentence or text,
    and whether a single character parts it from the word before."""
    kept = ta.folded(codes, table)
    starts, stops, text = ta.word_spans(kept, bounds)
    hashes = ta.span_hashes(kept, starts, stops)
    opens, close = np.ones(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    if not len(starts):
        return hashes, text, hashes, opens, close
    number = ((codes[starts] >= 48) & (codes[starts] <= 57)) | np.isin(hashes, numbers)
    after_number = np.zeros(len(starts), dtype=bool)
    after_number[1:] = number[:-1] & (text[1:] == text[:-1])
    unit = after_number & np.isin(hashes, units)
    ends = np.concatenate([[0], np.cumsum(np.isin(codes, [33, 46, 58, 63]))])
    opens[1:] = (text[1:] != text[:-1]) | (ends[starts[1:]] > ends[stops[:-1]])
    close[1:] = (text[1:] == text[:-1]) & (starts[1:] - stops[:-1] == 1)
    second = np.minimum(starts + 1, stops - 1)
    name = (kept[starts] != codes[starts]) & (stops - starts > 1) & (kept[second] == codes[second])
    types = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, np.uint64(0))))
    return hashes, text, types, opens, close


def merged_slots(hashes: np.ndarray, types: np.ndarray, opens: np.ndarray,
                 close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every template word, and the value of all its words together.

    The parts of a number ("1,250") are one template word, and so are names
    that follow each other within a sentence.
    """
    joined = np.zeros(len(hashes), dtype=bool)
    joined[1:] = (types[1:] == types[:-1]) & (((types[1:] == NUMBER) & close[1:]) | ((types[1:] == NAME) & ~opens[1:]))
    firsts = np.flatnonzero(~joined)
    parts, later = hashes.copy(), np.flatnonzero(joined)
    parts[later] = ta.mixed(hashes[later] + (later - firsts[np.searchsorted(firsts, later) - 1]).astype(np.uint64))
    return firsts, np.add.reduceat(parts, firsts) if len(firsts) else parts


def template_windows(texts: DataFrame, key: str, only: bytes | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """(key, folded, words, place, token, window, slots) for the template windows of ``texts`` (key, text).

    ``folded`` windows keep names as words. ``place`` numbers the windows of a
    form, ``token`` says where they begin in the form with placeholders for
    names. ``slots`` holds what each slot must be filled with alike (the last
    word of a name), then its whole value.

    ``only`` is a bit map of wanted windows; others are left out where they
    arise. Without it the texts are questions: a capitalised word that only
    opens sentences may be no name, and need not be filled alike. A question
    shorter than a window has one of its own length; documents give windows of
    these lengths (``short``) as well, in the form that keeps names.
    """
    table = ta.word_table()
    units, numbers = (ta.words(*ta.code_points(words), table)[0] for words in (UNITS, NUMBER_WORDS))
    wanted = None if only is None else texts.sparkSession.sparkContext.broadcast(only)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text").to_pylist()
            for start, stop in ta.text_chunks(rows):
                hashes, text, types, opens, close = word_types(*ta.code_points(rows[start:stop]), table, units, numbers)
                alike = hashes
                if wanted is None:
                    of_text = ta.mixed(hashes + ta.mixed(text))
                    alike = np.where((types == NAME) & opens & ~np.isin(of_text, of_text[(types == NAME) & ~opens]),
                                     np.uint64(0), hashes)
                tokens = None
                for folded, size in [(False, WINDOW_WORDS), (True, WINDOW_WORDS), *((True, words) for words in short)]:
                    slot = np.where(types == NAME, np.uint64(0), types) if folded else types
                    firsts, whole = merged_slots(hashes, slot, opens, close)
                    lasts = np.append(firsts[1:], len(hashes))[:len(firsts)] - 1
                    owners, slot = text[firsts], slot[firsts]
                    if tokens is None:
                        tokens = np.searchsorted(firsts, np.arange(len(hashes)), side="right") - 1
                        tokens -= np.searchsorted(owners, text)
                    found, owner = ta.shingles(np.where(slot > 0, slot, whole), owners, stop - start, size)
                    found = ta.mixed(found) if size < WINDOW_WORDS else found
                    found = found ^ FOLDED if folded else found
                    counts = np.bincount(owners, minlength=stop - start)
                    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                    at = (np.cumsum(counts) - counts)[owner] + place
                    if wanted is not None:
                        keep = may_hold(wanted.value, found)
                        found, owner, place, at = found[keep], owner[keep], place[keep], at[keep]
                    values = np.stack([np.where(slot == NAME, alike[lasts], whole), whole]) * (slot > 0)
                    span = np.minimum(counts[owner], size)[:, None] > np.arange(WINDOW_WORDS)
                    cells = np.minimum(at[:, None] + np.arange(WINDOW_WORDS), len(slot) - 1)
                    slots = np.concatenate([values[0][cells] * span, values[1][cells] * span], axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).slice(start, stop - start).take(pa.array(owner)),
                         pa.array(np.full(len(owner), folded)),
                         pa.array(np.minimum(counts[owner], size), pa.int32()), pa.array(place), pa.array(tokens[firsts[at]]),
                         pa.array(found.view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(owner) + 1, dtype=np.int32) * 2 * WINDOW_WORDS),
                                                  pa.array(slots.view(np.int64).ravel()))],
                        names=[key, "folded", "words", "place", "token", "window", "slots"])

    return (texts.where(F.col("text").isNotNull()).select(F.col(key).cast("long"), "text")
            .mapInArrow(windows, f"{key} long, {WINDOW_SCHEMA}"))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, covered, verbatim) for each document that holds a benchmark item.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). ``covered`` is
    the share of the item's windows found in consistently filled copies, at
    least ``coverage``, in the form of the texts that shows more; ``verbatim``
    tells that no slot was changed. An item that is there word for word, in any
    letter case, is always found, unless it has fewer than ``LEAST_WORDS``
    words: such texts are no evidence. Of items shorter than a window, copies
    may differ in numbers only. Null and wordless texts hold nothing and are
    found nowhere.
    """
    items = write_table(template_windows(benchmark, "item_id"),
                        f"{run_folder(docs.sparkSession, 'contamination')}/items")
    folded, place = F.col("folded"), F.col("place")
    sizes = items.groupBy("item_id").agg(F.count_if(~folded).alias("windows"), F.count_if(folded).alias("folded_windows"))
    lengths = items.where(folded & (F.col("words") < WINDOW_WORDS) & (F.col("words") >= LEAST_WORDS)).select("words").distinct()
    short = tuple(row.words for row in lengths.collect())  # at most a few lengths
    found = template_windows(docs, "doc_id", only=bit_map(items, F.col("window")), short=short)
    matches = (found.select("doc_id", "window", F.col("token").alias("at"), F.col("slots").alias("filled"))
               .join(items, "window").withColumn("same", F.col("slots") == F.col("filled")))
    pairs = F.filter(F.arrays_zip(F.slice("slots", 1, WINDOW_WORDS).alias("slots"),
                                  F.slice("filled", 1, WINDOW_WORDS).alias("filled")), lambda p: p["slots"] != 0)
    copies = (matches.groupBy("doc_id", "item_id", (F.col("at") - F.col("token")).alias("shift"))
              .agg(F.collect_set(F.struct("folded", "place", "same")).alias("places"),
                   F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    asked = F.array_distinct(F.transform("pairs", lambda p: p["slots"]))
    hits = copies.select("doc_id", "item_id", (F.size("pairs") == F.size(asked)).alias("consistent"),
                         F.inline("places"))
    consistent = F.col("consistent")
    shares = (hits.groupBy("doc_id", "item_id")
              .agg(F.count_distinct(F.when(consistent & ~folded, place)).alias("hit"),
                   F.count_distinct(F.when(consistent & folded, place)).alias("folded_hit"),
                   F.count_distinct(F.when(folded & F.col("same"), place)).alias("exact"),
                   F.every(F.col("same") | ~consistent).alias("unchanged"))
              .join(sizes, "item_id"))
    whole = F.col("exact") == F.col("folded_windows")
    covered = F.greatest(F.col("hit") / F.col("windows"), F.col("folded_hit") / F.col("folded_windows"))
    return (shares.withColumn("covered", F.when(whole, 1.0).otherwise(covered)).where(F.col("covered") >= coverage)
            .select("doc_id", "item_id", "covered", (whole | F.col("unchanged")).alias("verbatim")))

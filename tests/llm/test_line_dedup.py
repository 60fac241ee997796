"""Repeated lines against a plain count over small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from orderlens.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(rows, min_docs, keep_first):
    """Expected (doc_id, text, n_lines, n_dropped), by a dictionary of all lines."""
    holders, first = defaultdict(set), {}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for doc, text in order:
        for i, line in enumerate((text or "").split("\n")):
            if key(line):
                holders[key(line)].add(doc)
                first.setdefault(key(line), (doc, i))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [s for i, s in enumerate(lines) if not key(s) or len(holders[key(s)]) < min_docs
                or (keep_first and first[key(s)] == (doc, i))]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def made_up(n_docs: int) -> list[tuple]:
    """Documents of common, rare, repeated and blank lines, made up for the test."""
    pick = random.Random(7)
    lines = ["Share this page", " share THIS page\t", "ÄRGER", "ärger", "", "  ", "　wide blank　", "a\x0b", "x" * 3000]
    rows = [(i, "\n".join(pick.choice(lines) if pick.random() < 0.5 else f"line {pick.randrange(n_docs)}"
                          for _ in range(pick.randrange(12)))) for i in range(n_docs)]
    return rows + [(None, "Share this page\nonly here"), (n_docs, None), (n_docs + 1, ""), (n_docs + 2, "same\n" * 500)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("parts", [1, 40])
def test_matches_a_plain_count(spark, keep_first, parts):
    rows = made_up(400)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, version string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        # Many small ranges cut common lines over several tasks.
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        maps = line_dedup.keep_maps(docs, min_docs=10, keep_first=keep_first)
        found = [tuple(r) for r in line_dedup.apply_keep_maps(docs, maps).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(found, key=repr) == plain(rows, 10, keep_first)


def test_long_runs_of_one_line_cross_batches(spark):
    rows = [(i, f"only {i}\ncommon") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        kept = line_dedup.apply_keep_maps(docs, line_dedup.keep_maps(docs)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in kept) == [(i, f"only {i}", 1) for i in range(3000)]


def test_repeated_ids_and_empty_tables(spark):
    rows = [(i, "again") for i in range(9)] + [(1, "again"), (1, "other\nagain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert line_dedup.keep_maps(docs).count() == 0  # nine documents, however often a row repeats
    tenth = docs.union(spark.createDataFrame([(9, "AGAIN")], docs.schema))
    kept = line_dedup.apply_keep_maps(tenth, line_dedup.keep_maps(tenth)).collect()
    assert sorted(r.text for r in kept) == [""] * 11 + ["other"]
    empty = docs.limit(0)
    assert line_dedup.apply_keep_maps(empty, line_dedup.keep_maps(empty)).count() == 0

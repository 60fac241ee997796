"""Ranked search against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from orderlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_all = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    length = 25 + (75 * sum(c.values()) * n_docs) // n_all
                    score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * length))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        out += [(item_id, i + 1, d if known else None, -s) for i, (s, known, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


def made_up(seed: int, n_docs: int):
    """Documents and items of invented words, some of them copies, made up for the test."""
    pick = random.Random(seed)
    words = [f"w{int(pick.paretovariate(0.6)) % 900}" for _ in range(3000)] + ["Ähre", "ähre", "ABC", "abc", "日本語", "🙂x"]
    text = lambda n: " ".join(pick.choice(words) + pick.choice(["", ".", ", ", "-"]) for _ in range(n))
    docs = [(i, text(pick.randrange(60))) for i in range(n_docs)]
    docs += [(n_docs + i, docs[3][1]) for i in range(40)] + [(-5, None), (-4, ""), (-3, "-- !"), (None, docs[3][1])]
    items = [(i, text(pick.randrange(1, 30))) for i in range(45)] + [(90, None), (91, "?"), (92, docs[3][1]), (92, "abc")]
    return docs, items


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_scoring_every_pair(spark, monkeypatch, seed):
    docs, items = made_up(seed, 1500)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 2500)  # several blocks of items
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in lexical_search.search(docs, items).collect()] == [1]


def test_batches_without_a_chance_are_not_scored():
    import numpy as np
    rng = np.random.default_rng(3)
    items = [lexical_search.Node(np.array([i]), np.array([5]), np.array([i])) for i in range(64)]
    best = lexical_search.Best(np.zeros(64, dtype=np.int64), 2)
    scored = 0
    for start in range(0, 40960, 4096):
        doc, term = np.arange(4096), rng.integers(0, 64, 4096)
        scored += lexical_search.search_chunk(lexical_search.item_tree(items), best, 64, np.ones(64, dtype=np.int64),
                                              start + doc, doc, term, rng.integers(1, 1000, 4096))
    assert scored < 64 * 40960 / 5

"""Fingerprints against plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from orderlens.llm import spot_signatures as spots
from orderlens.llm.queries import run_document_fingerprints
from tests.llm.test_corpus_operators import ODD_TEXTS, docs_of, sentence

RUSSIAN = ("Утром и вечером старый мастер работал в саду, и дети смотрели, как он сажает яблони и груши. "
           "В доме было тихо, и на столе лежали письма, которые никто не читал. Зимой он сидел в кресле и думал "
           "о море, о кораблях и о дальних странах, где на берегу растут высокие пальмы и поют птицы. "
           "А летом в деревню приезжали гости, и на площади играла музыка до самого утра.")


def plain_signatures(text: str | None, anchors: set[str]) -> set:
    """The same signatures word by word."""
    words = regex.sub(r"[^\p{L}\p{N}]+", " ", (text or "").lower()).split()
    found = set()
    for i, word in enumerate(words[:-1]):
        if word in anchors and words[i + 1] not in anchors:
            chain, single = [words[i + 1]], 0
            for follower in words[i + 2:]:
                single = single + 1 if follower in anchors else 0
                if not single:
                    chain.append(follower)
                if len(chain) == spots.CHAIN_WORDS:
                    found.add((word, *chain))
                    break
    return found or {text or ""}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def prose(random, words: int) -> str:
    """Random words with a listed anchor before about every third."""
    return " ".join(w if random.random() > 0.3 else f"{random.choice(['the', 'of', 'und'])} {w}"
                    for w in sentence(random, words).split())


def test_the_query_equals_plain_python(spark, tmp_path):
    random = np.random.default_rng(5)
    texts = [prose(random, 80) for _ in range(12)] + ODD_TEXTS + [RUSSIAN, "the of and", prose(random, 3000), RUSSIAN]
    docs = docs_of(spark, texts).withColumn("doc_id", F.col("doc_id") * 700)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    anchors = set(spots.ANCHORS) | set(spots.common_words(docs))
    rows = {r.doc_id: r for r in run_document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following, row = text or "", texts[(i + 1) % len(texts)] or "", rows[i * 700]
        changed = len(text) // 4
        edited = text[:len(text) - changed] + following[:changed]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own = plain_signatures(text, anchors)
        assert row.near_edited == pytest.approx(jaccard(own, plain_signatures(edited, anchors)))
        assert row.near_next == pytest.approx(jaccard(own, plain_signatures(following, anchors)))
    russian = [rows[i * 700] for i, text in enumerate(texts) if text == RUSSIAN]
    assert russian[0].fingerprint == russian[1].fingerprint and min(r.near_edited for r in russian) > 0.3


def test_common_words_come_from_texts_without_anchors(spark):
    docs = docs_of(spark, [RUSSIAN, "the cat and the dog and the cat", None, ""])
    found = spots.common_words(docs, most=3)
    assert found == ["и", "в", "на"]
    assert spots.common_words(docs.limit(0)) == [] and spots.common_words(docs.where("doc_id = 1")) == []


@pytest.mark.parametrize("share", [1000, 3])
def test_near_pairs_equal_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(spots, "KEY_SHARE", share)
    random = np.random.default_rng(9)
    common = prose(random, 60)  # a passage of every second text
    texts = ODD_TEXTS + ODD_TEXTS[:3]
    for _ in range(12):
        base = prose(random, int(random.integers(20, 200))).split()
        for cut in (0, 0, 2, 8, 20):
            texts.append(" ".join(base[cut:]) + (f" {common}" if random.random() < 0.5 else ""))
    marked = spots.fingerprints(docs_of(spark, texts))
    first = {r.doc_id: set(r.spots) for r in spots.representatives(marked).collect()}
    expected = {frozenset(p): jaccard(first[p[0]], first[p[1]]) for p in combinations(first, 2)}
    for similarity in (0.8, 0.5):
        found = spots.near_pairs(marked, similarity).collect()
        assert {frozenset((r.a, r.b)): r.likeness for r in found} == \
            pytest.approx({p: s for p, s in expected.items() if s >= similarity})
        assert len(found) == len({frozenset((r.a, r.b)) for r in found}) > 5
    assert spots.near_pairs(marked.limit(0)).count() == 0

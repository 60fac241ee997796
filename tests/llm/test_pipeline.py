"""Every stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm.queries import read
from tests.llm.test_corpus_operators import docs_of, sentence

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return read(spark, sf001, "documents").select("doc_id", "text", "lang").where("doc_id >= 0").cache()


def test_unknown_languages_go_and_known_ones_stay(spark, sf001, corpus):
    # Made-up sentences in languages that the corpus does not hold, and texts without a letter.
    strange = [(-1, "это длинный русский текст о погоде, природе и людях, которые живут у моря", None),
               (-2, "tämä on suomenkielinen lause joka kertoo säästä ja metsästä", None),
               (-3, "!!! 123", "en"), (-4, None, "en"), (-5, "It is.", "en")]
    docs = corpus.unionByName(spark.createDataFrame(strange, corpus.schema))
    kept = {r.doc_id for r in STAGES["language"](spark, docs, sf001).select("doc_id").collect()}
    letters = {r.doc_id for r in corpus.collect() if any(c.isalpha() for c in r.text or "")}
    assert {i for i in kept if i < 0} == {-5}
    assert len(letters - kept) <= 0.002 * len(letters) and kept - {-5} <= letters


def test_one_document_of_each_group_stays(spark, tiny):
    random = np.random.default_rng(5)
    text = sentence(random, 80)
    docs = docs_of(spark, [text, sentence(random), text + " more", text, None])
    kept = STAGES["near_duplicates"](spark, docs, tiny)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4] and kept.columns == docs.columns


def test_documents_with_a_benchmark_item_go(spark, tiny):
    item = read(spark, tiny, "benchmark").where("length(text) > 60").first().text
    docs = docs_of(spark, [f"Before. {item} After.", "nothing of the kind", None])
    assert sorted(r.doc_id for r in STAGES["benchmark_leaks"](spark, docs, tiny).collect()) == [1, 2]


def test_secrets_are_masked_and_texts_encoded(spark, tiny):
    docs = docs_of(spark, ["before token = abcdef0123456789abcdef after", "clean text", None])
    masked = STAGES["secrets"](spark, docs, tiny)
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["before [secret] after", "clean text", None]
    assert [r.n_tokens > 0 for r in STAGES["piece_ids"](spark, masked, tiny).orderBy("doc_id").collect()] == [True, True, False]


def test_empty_corpora_pass_every_stage(spark, tiny):
    docs = docs_of(spark, ["x"]).limit(0)
    for stage in STAGES.values():
        docs = stage(spark, docs, tiny)
        assert docs.count() == 0

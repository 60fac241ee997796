"""Made-up texts that are easy to get wrong: short questions, digits of other scripts, ids that look like keys."""

from __future__ import annotations

import uuid

import numpy as np

from orderlens.llm import contamination, language, secret_scan
from tests.llm.test_corpus_operators import docs_of, sentence


def test_short_questions_and_numbers_in_words(spark):
    items = [(1, "What is photosynthesis?"), (2, "Yes."), (3, "Tom has 5 apples and eats two of them every day.")]
    texts = ["First: what is Photosynthesis? It is", "yes, photosynthesis is what", "Tom has five apples and eats 3 of them every day.",
             "What is", "what is a photosynthesis", "Tom has five apples"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contaminated(docs_of(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(0, 1, True), (2, 3, False)]


def test_digits_of_other_planes_are_no_letters(spark):
    docs = docs_of(spark, ["the cat and the dog are here"] * 3)
    texts = docs_of(spark, ["𝟏𝟐𝟑", "𝐚𝐛 the dog", None])
    assert [r.lang_pred for r in language.predict_language(texts, language.train(docs)).orderBy("doc_id").collect()] == \
        ["und", "en", "und"]


def test_without_labelled_texts_no_language_is_known(spark):
    model = language.train(docs_of(spark, ["a b"]).limit(0))
    assert [tuple(r) for r in language.predict_language(docs_of(spark, ["some words"]), model).collect()] == [(0, "und", 0.0)]


def test_precision_and_recall_of_the_learned_secrets(spark):
    random = np.random.default_rng(8)
    docs = docs_of(spark, [f"{sentence(random, 20)} token = \"{random.bytes(20).hex()}\" {i}" for i in range(200)])
    model = secret_scan.train(docs)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["".join(letters[i] for i in random.integers(0, 62, size)) for size in (20, 32, 40, 55, 100) for _ in range(60)]
    plain = [str(uuid.UUID(bytes=random.bytes(16), version=4)) for _ in range(100)]
    plain += [f"IMG_2021{i % 12 + 1:02}14_1822{i % 60:02}_edited_final" for i in range(100)]
    plain += [f"articles/2020/{i}/how-the-market-changed-again" for i in range(100)]
    found = lambda tokens: np.mean([bool(s) for s in secret_scan.find_spans([f"see {t} here" for t in tokens], model)])
    assert found(keys) >= 0.95
    assert found(plain) <= 0.02


def test_windows_cover_a_token_to_its_end():
    text = "x" * 24 + "".join(chr(65 + i % 26) for i in range(55)) + "!"
    seen = [w[secret_scan.BEFORE:secret_scan.BEFORE + secret_scan.VALUE] for w in secret_scan.windows(text, 24, 79)]
    assert seen == [text[24:64], text[39:79]]

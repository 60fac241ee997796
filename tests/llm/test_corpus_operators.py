"""Corpus operators on small rows built here: brute force, round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import json
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import (contamination, language, near_duplicates, pieces, quality, queries, secret_scan,
                           spot_signatures, token_files, tool_calls, web_pages)
from orderlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hub string"
# Made-up texts: nulls, empties, symbols only, other planes, long runs without a blank.
ODD_TEXTS = [None, "", "   ", "!!! ???", "one", "漢字 😀 ﬁ １２", "a" * 5000, "tab\tand\nline  two  blanks ", "x ▁ y"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None, "h") for i, t in enumerate(texts)], DOCS)


def sentence(random, words=60):
    return " ".join("".join(random.choice(list("abcdefghij"), 5)) for _ in range(words))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 130)} == {100}
    assert found[200] == found[150] == 150


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(0)
    texts = [sentence(random) for _ in range(12)]
    for base in texts[:6]:
        words = base.split()
        for changes in (1, 2, 12):
            edited = list(words)
            for at in random.choice(len(words), changes, replace=False):
                edited[at] = "changed"
            texts.append(" ".join(edited))
    texts += [texts[0], texts[0].upper() + "!", *ODD_TEXTS, "!!! ???"]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"[^\W_]+", (t or "").lower()))
            else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        same = texts[a] is not None and texts[a] == texts[b]
        if same or (sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
            group = [group[a] if g == group[b] else g for g in group]
    expected = {i: min(j for j, g in enumerate(group) if g == group[i]) for i in range(len(texts))}
    found = near_duplicates.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == expected and len(found) == len(texts)


def test_near_duplicates_that_share_a_form_text(spark):
    # Made-up pairs of near copies; most of every text is the same form.
    random = np.random.default_rng(1)
    form, texts = sentence(random, 500), []
    for _ in range(300):
        own = sentence(random, 20)
        texts += [f"{form} {own} {sentence(random, 52)}" for _ in range(2)]
    found = near_duplicates.near_duplicate_groups(docs_of(spark, texts)).collect()
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert alike == [(i, i + 1) for i in range(0, len(texts), 2)]
    assert {r.doc_id: r.group_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_language_is_right_on_held_out_documents(spark, sf001):
    rows = (queries.run_language_id(spark, sf001).join(queries.read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
            .where("held_out").collect())
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = language.train(queries.read(spark, sf001, "documents"))
    odd = {r.doc_id: r for r in language.predict_language(docs_of(spark, ODD_TEXTS), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and odd[5].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_quality_ranks_held_out_documents(spark, sf001):
    labels = queries.read(spark, sf001, "labels").where("quality is not null")
    rows = queries.run_quality_score(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) > 0.95


def test_quality_needs_both_labels(spark):
    rows = spark.createDataFrame([(1, "a b", 1), (2, None, 1)], "doc_id long, text string, good int")
    with pytest.raises(ValueError):
        quality.train(rows)


def test_benchmark_copies_with_other_numbers_and_names(spark):
    item = "Today Anna has 5 apples and gives 3 kg of pears to Peter before Anna leaves the old market today."
    texts = [f"More. {item}", item.replace("Anna", "Maria").replace("5", "7"),
             item.replace("Anna has", "Maria has"), "Anna has 5 apples.", *ODD_TEXTS]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r.verbatim for r in contamination.find_contaminated(docs_of(spark, texts), benchmark).collect()}
    assert found == {0: True, 1: False}
    assert contamination.find_contaminated(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_copies_with_names_that_open_sentences(spark):
    # Made-up questions and copies.
    item = ("Natalia sold clips to 48 of her friends in Paris. Natalia then sold 950 in May and 30 in June. "
            "How many clips did Natalia sell altogether?")
    texts = [item.replace("Natalia", "Maria"), item.lower(), item.lower().replace("48", "52"),
             item.replace(" Natalia", "\nNatalia"), item.replace("950", "1,250").replace("Paris", "New York"),
             item.replace("48", "70").replace("30", "70"), "Problem\n" + item.replace("950", "20"),
             item.replace("did Natalia", "did Maria"), "Natalia sold clips to 48 of her friends."]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.verbatim for r in contamination.find_contaminated(docs_of(spark, texts), benchmark).collect()}
    assert found == {0: False, 1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


def test_main_text_of_badly_closed_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><div class='site-nav'>Menu</div>"
            "<div id=c><h2>One &amp; two</h2><p>First <b>bo</b>ld {}<p>Second<br>line</div><div class=comments>Nice</div>"
            "<p>Same everywhere</p>")
    rows = [(i, f"http://a.example/{i}", page.format(f"text number {i} " * 5)) for i in range(3)]
    rows += [(7, None, None), (8, "http://b.example", ""), (9, "http://b.example/x", "plain < text")]
    found = {r.page_id: r.text for r in web_pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "One & two First bold " + "text number 1 " * 5 + "Second line"
    assert found[7] == found[8] == "" and found[9] == "plain < text"


def test_large_hosts_are_split_and_small_ones_kept_together(spark):
    rows = [(i, "large" if i % 2 else f"small{i % 40}") for i in range(2000)] + [(5000 + i, "") for i in range(200)]
    shares = web_pages.with_share(spark.createDataFrame(rows, "page_id long, host string"), least_share=50)
    sizes = {(r.host, r.share): r["count"] for r in shares.groupBy("host", "share").count().collect()}
    assert sum(sizes.values()) == len(rows)
    assert max(sizes.values()) < 100 and sum(host == "large" for host, _ in sizes) == 20
    assert all(share == 0 for host, share in sizes if host.startswith("small"))


def test_words_are_split_where_no_piece_reaches_across():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder.load(path)
    for text in ("river, river. (river)\nriver", "река/river…réka!!  ..,\t7%x42 ^]-[\\ 数据据 ☃☃ ☃a", "a" * 50 + "," * 50):
        assert list(coder.encode(text)) == library.encode(text)
    assert {word for word in coder.words if "river" in word} == {"▁river", "river"}  # each is searched once


def test_piece_ids_equal_the_library(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder.load(path)
    texts = ODD_TEXTS + [r.text for r in queries.read(spark, sf001, "documents").select("text").limit(100).collect()]
    rows = pieces.decode(pieces.encode(docs_of(spark, texts), coder), coder).collect()
    assert all(r.ids == library.encode(r.text or "") for r in rows)
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in rows)


def test_token_files_hold_every_document(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD_TEXTS, "it's  a   <|endoftext|> test", "word " * 3000]
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs_of(spark, texts).orderBy(F.desc("doc_id")), path, folder, length=128)
    rows = token_files.corpus_positions(token_files.read_documents(spark, folder)).orderBy("doc_id").collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_next_row_crosses_ranges(spark):
    ids = [3, 5, 1023, 1024, 9000, 1 << 30, (1 << 30) + 1, 1 << 40]
    rows = spot_signatures.with_next(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id",
                                     F.col("doc_id"), "next").collect()
    assert {r.doc_id: r.next for r in rows} == dict(zip(ids, ids[1:] + ids[:1]))


def test_spot_signatures_skip_common_words(spark):
    texts = ["The quick and the brown fox of a lazy dog", "the quick brown", *ODD_TEXTS, "der " * 20000]
    rows = {r.doc_id: r for r in spot_signatures.fingerprints(docs_of(spark, texts)).collect()}
    hashed = [r[0] for r in spark.createDataFrame([("the quick brown",), ("the brown fox",), ("a lazy dog",)], "s string")
              .select(F.xxhash64("s")).collect()]
    assert rows[0].spots == sorted(hashed) and rows[1].spots == [hashed[0]]
    assert rows[2].fingerprint == rows[3].fingerprint or rows[2].text is None


def test_tool_calls_are_ordered_checked_and_serialised(spark):
    # Made-up calls: a chain, a circle, a wrong type, broken JSON, a repeated call and a result without one.
    calls = [(1, "a", 1, "find", '{"n": 2, "q": "x"}', []), (1, "b", 3, "find", '{"q": 5}', ["a", "zz"]),
             (1, "c", 5, "find", "{oops", ["b"]), (2, "d", 1, "other", "{}", ["e"]), (2, "e", 2, "find", '{"k": 1}', ["d"]),
             (1, "a", 1, "find", '{"n": 2, "q": "x"}', []), (3, None, 1, None, None, None)]
    made = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 2, "found"), (1, "nobody", 2, "?")], "conv_id long, call_id string, turn int, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "number", False)],
                                  "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in tool_calls.link_calls(made, results, tools).collect()}
    assert {k: r.step for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert rows["a"].message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","needs":[],"result":"found"}'
    assert rows["b"].problems == ["wrong type of q"] and rows["d"].problems == ["unknown tool"]
    assert rows["e"].problems == ["missing parameter q", "unknown parameter k"] and "arguments" not in json.loads(rows["c"].message)


def test_secret_patterns_and_masking(spark):
    # Made-up credentials.
    texts = ['x token = "0123456789abcdef0123" y', "AKIA" + "A1" * 7, "AKIA123 Password:abcdefghijkl",
             "token = secret: abcdefghijklmno", *ODD_TEXTS]
    spans = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans]
             for r in secret_scan.scan(docs_of(spark, texts), None).collect()}
    assert spans[0] == [("assign", 2, 31), ("hex", 11, 31)] and spans[1] == [("access", 0, 18)]
    assert spans[2] == [("assign", 8, 29)] and spans[3] == [] and spans[4] == []
    masked = {r.doc_id: r.text for r in secret_scan.mask(docs_of(spark, texts), None).collect()}
    assert masked[0] == 'x [secret]" y' and masked[4] is None


def test_learned_secrets_beyond_the_patterns(spark):
    # Made-up keys in made-up sentences.
    random = np.random.default_rng(4)
    texts = [f"{sentence(random, 8)} token = \"{random.bytes(20).hex()}\" {sentence(random, 8)} {i}" for i in range(120)]
    model = secret_scan.train(docs_of(spark, texts))
    found = secret_scan.find_spans(["my key kQ3vZ8pLw2Xr7Tn5Bd9Hs4Jf6 here", "see chapter-12-of-the-long-book-3 here"], model)
    assert found[0] == [(7, 3, 32)] and found[1] == []


def test_learned_secrets_beside_a_pattern_without_digits_and_in_a_clean_corpus(spark):
    # Made-up keys in made-up sentences.
    random = np.random.default_rng(4)
    clean = [f"{sentence(random, 20)} {i}" for i in range(120)]
    texts = ["id 1234567890123456789-kQ3vZ8pLw2Xr7Tn5Bd9Hs4Jf6Gm1Yc0RaWeUiOpS here", "my key kQxvZbpLwzXrqTnhBdjHsfJfk here",
             "the internationalization of counterrevolutionaries", "-" * 40]
    for docs in (clean, [*clean, *(f"{t} token = \"{random.bytes(20).hex()}\"" for t in clean)]):
        found = secret_scan.find_spans(texts, secret_scan.train(docs_of(spark, docs)))
        assert found == [[(3, 2, 22), (23, 3, 63)], [(7, 3, 32)], [], []]

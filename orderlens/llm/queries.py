"""Corpus jobs over a folder of tables: each reads whole tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (contamination, language, lexical_search, line_dedup, near_duplicates, pieces, quality,
                           secret_scan, spot_signatures, token_files, web_pages)
from orderlens.llm.bit_maps import bit_map, only_mapped
from orderlens.sources.storage import run_folder, write_table
from orderlens.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = read(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    predicted = language.predict_language(docs, model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def run_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    docs = read(spark, tables_dir, "documents")
    labels = (read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").cast("int").alias("good")))
    # Only texts with a label are shuffled; the merge join takes the same path at any size.
    texts = only_mapped(docs, bit_map(labels, F.col("doc_id")))
    labelled = write_table(texts.join(labels.hint("merge"), "doc_id"), run_folder(spark, "quality_labels"))
    scored = quality.score_quality(docs, quality.train(labelled))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and places of the certain ones, and all places."""
    docs = read(spark, tables_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    certain = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(places(certain).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the first document of each group is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers and names."""
    return contamination.find_contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def run_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    coder = pieces.PieceCoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = pieces.decode(pieces.encode(read(spark, tables_dir, "documents"), coder), coder)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list where each document lies."""
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(read(spark, tables_dir, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{folder}/files")
    documents = write_table(token_files.read_documents(spark, f"{folder}/files"), f"{folder}/documents")
    return token_files.corpus_positions(documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it changes when a quarter of the text does.

    The edited text ends with the beginning of the next document in place of
    its own last quarter.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    anchors = spot_signatures.ANCHORS + spot_signatures.common_words(docs)
    rows = spot_signatures.with_next(docs, "doc_id", F.col("text"), "next")
    size = F.char_length("text")
    changed = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - changed), F.substring("next", F.lit(1), changed))
    compared = spot_signatures.fingerprints(rows, anchors)
    compared = spot_signatures.with_next_signatures(compared, "doc_id", "next", "next_spots", anchors)
    compared = spot_signatures.with_signatures(compared.withColumn("edited", edited), "edited", "edited_spots", anchors)
    return compared.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", spot_signatures.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        spot_signatures.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and other surroundings."""
    texts = web_pages.extract_text(read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more share: counts, and a digest of the rest."""
    docs = read(spark, tables_dir, "documents")
    kept = line_dedup.apply_keep_maps(docs, line_dedup.keep_maps(docs, min_docs=10, min_chars=1))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)

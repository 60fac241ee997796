"""Turn raw documents into token ids, one stage after another.

Each stage takes (spark, docs, tables_dir) and works on every document its
predecessor kept; ``run`` writes each stage's result to the shared folder
and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import contamination, language, near_duplicates, pieces, secret_scan
from orderlens.llm.queries import held_out, read
from orderlens.sources.storage import run_folder, write_table


# Texts from this length on tell their language; of shorter ones, only those without a letter are dropped.
SURE_CHARS = 40
# A text is in no known language if it scores far below nearly all documents that the model has not learned from.
NEARLY_ALL, FAR_BELOW = 0.0005, 0.8


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and texts that are in none of the languages of the corpus."""
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    long = F.char_length(F.coalesce("text", F.lit(""))) >= SURE_CHARS
    scored = write_table(language.predict_language(docs.where(long), model), run_folder(spark, "language_scores"))
    usual = scored.where(held_out(F.col("doc_id"))).agg(F.percentile_approx("score", NEARLY_ALL, 10_000)).first()[0]
    unknown = scored.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < FAR_BELOW * (usual or 0)))
    blank = language.predict_language(docs.where(~long), model).where(F.col("lang_pred") == language.UNDETERMINED)
    return docs.join(unknown.unionByName(blank).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("doc_id != group_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contamination.find_contaminated(docs, read(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.mask(docs, secret_scan.train(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    coder = pieces.PieceCoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, coder).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [("language", keep_known_languages), ("near_duplicates", keep_first_copies),
          ("benchmark_leaks", drop_benchmark_leaks), ("secrets", mask_secrets), ("piece_ids", encode_pieces)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    docs = read(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{number}_{name}")
    return docs

"""Document quality scores from n-gram indicators and a linear support vector machine.

A naive Bayes support vector machine: every n-gram present in a text counts
once, scaled by the log-ratio of its frequency in good and in poor documents;
a hinge-loss model on these scaled indicators gives the score. The n-grams
are runs of one to four characters (symbols and letter case included) and
runs of words, where a word that occurred shortly before is written as its
distance, so repeated phrases look alike whatever the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.llm.linear_svm import fit_hinge, fit_sigmoid, sigmoid
from orderlens.llm.samples import sample_per_label

FEATURES = 1 << 16
SAMPLE_PER_LABEL = 3000
LOOK_BACK = 4
CHUNK_TEXTS = 128


def _columns(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def indicators(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each text, which of the ``FEATURES`` hashed n-grams it holds (boolean matrix)."""
    n_texts = len(bounds) - 1
    present = np.zeros(n_texts * FEATURES, dtype=bool)
    text = np.repeat(np.arange(n_texts), np.diff(bounds)) * FEATURES
    run = np.zeros(len(codes), dtype=np.uint32)
    for size in range(min(4, len(codes))):
        run = (run[:len(codes) - size] + np.uint32(size + 1)) * np.uint32(0x01000193) ^ codes[size:]
        same = text[:len(run)] == text[size:]
        present[(text[:len(run)] + _columns(run))[same]] = True
    hashes, owner = ta.words(codes, bounds, table)
    distance = np.zeros(len(hashes), dtype=np.uint32)
    for back in range(min(LOOK_BACK, len(hashes) - 1), 0, -1):
        again = (hashes[back:] == hashes[:-back]) & (owner[back:] == owner[:-back])
        distance[back:][again] = back
    run = np.zeros(len(hashes), dtype=np.uint32)
    for size in range(min(3, len(hashes))):
        run = (run[:len(hashes) - size] + np.uint32(size + 77)) * np.uint32(0x01000193) ^ distance[size:]
        same = owner[:len(run)] == owner[size:]
        present[(owner[:len(run)] * FEATURES + _columns(run))[same]] = True
    return present.reshape(n_texts, FEATURES)


@dataclass
class QualityModel:
    """Weight of each n-gram (log-count ratio times hinge-loss weight) and the calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probability of good quality; more n-grams do not make a longer text surer."""
        margins = np.array([self.weights[at].sum() / np.sqrt(max(len(at), 1))
                            for at in map(np.flatnonzero, present)]) + self.bias
        return sigmoid(margins * self.slope + self.offset)


def _indicator_batches(batch: pa.RecordBatch, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    texts = [t or "" for t in batch.column("text").to_pylist()]
    for start, stop in ta.text_chunks(texts, max_texts=CHUNK_TEXTS):
        yield start, stop, indicators(*ta.code_points(texts[start:stop]), table)


def count_ratios(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-ratio of each n-gram's share of good and of poor documents, over all of ``labelled``.

    Also returns how many poor and good documents there are.
    """
    table = ta.word_table()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES + 1), dtype=np.int64)
        for batch in batches:
            good = np.asarray(batch.column("good").to_pylist(), dtype=np.int64)
            for start, stop, present in _indicator_batches(batch, table):
                for label in (0, 1):
                    of = good[start:stop] == label
                    total[label, :-1] += present[of].sum(axis=0)
                    total[label, -1] += of.sum()
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])],
                                         names=["feature", "poor", "good"])

    sums = (labelled.select("text", "good").mapInArrow(counts, "feature long, poor long, good long")
            .groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good"))).toPandas()
    total = np.zeros((2, FEATURES + 1))
    total[0, sums["feature"]], total[1, sums["feature"]] = sums["poor"], sums["good"]
    share = (total[:, :-1] + 1) / (total[:, -1:] + 2)
    return np.log(share[1]) - np.log(share[0]), total[:, -1]


def thinned(labelled: DataFrame, sizes: np.ndarray, per_label: int) -> DataFrame:
    """Rows of ``labelled`` by a hash of their id, somewhat more than ``per_label`` of each label.

    ``sizes`` counts the poor and the good rows. Ranking these few rows
    afterwards moves few texts, however many are labelled.
    """
    steps = 1 << 30
    poor, good = (int(min(1.0, 1.5 * per_label / max(n, 1)) * steps) for n in sizes)
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < F.when(F.col("good") == 1, good).otherwise(poor))


def train(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from rows (doc_id, text, good), good being 1 or 0; both must occur.

    The log-count ratios cover every row. The hinge-loss fit reads at most
    ``per_label`` rows of each label; a fifth of those only calibrate the score.
    """
    table = ta.word_table()
    ratios, sizes = count_ratios(labelled)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, present in _indicator_batches(batch, table):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("good").slice(start, stop - start),
                     pa.array([row.tobytes() for row in np.packbits(present, axis=1)], pa.binary())],
                    names=["good", "present"])

    sample = (sample_per_label(thinned(labelled.select("doc_id", "text", "good"), sizes, per_label), "good", per_label)
              .mapInArrow(packed, "good int, present binary")).toPandas()
    if sample["good"].nunique() < 2:
        raise ValueError("quality labels of both kinds are needed")
    rows = []
    for bits in sample["present"]:
        at = np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8)))
        rows.append((at, ratios[at] / np.sqrt(max(len(at), 1))))
    labels = np.where(sample["good"] == 1, 1, -1)
    calibrates = np.arange(len(rows)) % 5 == 4
    weights = fit_hinge([r for r, c in zip(rows, calibrates) if not c], labels[~calibrates], FEATURES)
    margins = np.array([weights[at] @ v + weights[-1] for at, v in rows])
    slope, offset = fit_sigmoid(margins[calibrates], labels[calibrates])
    return QualityModel((weights[:-1] * ratios).astype(np.float32), float(weights[-1]), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for every row of ``docs`` (doc_id, text).

    A null text is scored as an empty one: the model without any n-gram.
    """
    table = ta.word_table()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, present in _indicator_batches(batch, table):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(model.score(present))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")

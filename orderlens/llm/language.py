"""Language identification in two steps: the language family first, then the language.

Texts of one family share letters and endings, so one separator for all
languages wastes its effort on easy pairs. Here a linear model picks the
family, and a linear support vector machine for each pair of languages
inside that family votes for the language. All models read the same
features: how often short runs of letters occur in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_arrays as ta
from orderlens.llm.linear_svm import fit_hinge, fit_sigmoid, sigmoid
from orderlens.llm.samples import sample_per_label, thinned

# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "mr", "ne", "bn", "gu", "pa"],
}
UNDETERMINED = "und"
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def letter_runs(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One row per text: root frequencies of its runs of one to three letters, unit length.

    Runs are hashed to ``FEATURES`` columns; word ends count as one blank.
    """
    n_texts = len(bounds) - 1
    letters = ta.folded(codes, table)
    text = np.repeat(np.arange(n_texts), np.diff(bounds))
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0) | (text[1:] != text[:-1])
    letters, text = letters[keep].astype(np.uint32), text[keep]
    counts = np.zeros(n_texts * FEATURES)
    run = np.zeros(len(letters), dtype=np.uint32)
    for size in range(3):
        if len(letters) <= size:
            break
        run = (run[:len(letters) - size] * np.uint32(0x01000193)) ^ letters[size:]
        column = (run * np.uint32(0x9E3779B1)) >> np.uint32(20)
        same = text[:len(run)] == text[size:]
        counts += np.bincount((text[:len(run)] * FEATURES + column)[same], minlength=len(counts))
        run = run + np.uint32(size + 1)
    rows = np.sqrt(counts.reshape(n_texts, FEATURES)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Separator:
    """A linear rule between two labels, with its calibration to a probability."""

    first: str
    second: str
    weights: np.ndarray
    slope: float
    offset: float

    def first_probability(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid((rows @ self.weights[:-1] + self.weights[-1]) * self.slope + self.offset)


def fit_separator(first: str, second: str, rows: np.ndarray, is_first: np.ndarray) -> Separator:
    labels = np.where(is_first, 1, -1)
    sparse = [(at := np.flatnonzero(r), r[at].astype(np.float64)) for r in rows]
    weights = fit_hinge(sparse, labels, rows.shape[1], cost=10.0)
    slope, offset = fit_sigmoid(rows @ weights[:-1] + weights[-1], labels)
    return Separator(first, second, weights.astype(np.float32), slope, offset)


@dataclass
class LanguageModel:
    """Pairwise separators between families, and between the languages of each family."""

    families: dict[str, list[str]]
    between: list[Separator]
    within: dict[str, list[Separator]]

    @staticmethod
    def vote(labels: list[str], separators: list[Separator],
             rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning label number and its mean probability against the others, for each row."""
        if len(labels) == 1:
            return np.zeros(len(rows), dtype=np.int64), np.ones(len(rows))
        total = np.zeros((len(rows), len(labels)))
        for s in separators:
            p = s.first_probability(rows)
            total[:, labels.index(s.first)] += p
            total[:, labels.index(s.second)] += 1 - p
        best = total.argmax(axis=1)
        return best, total[np.arange(len(rows)), best] / (len(labels) - 1)

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = sorted(self.families)
        if not names:
            return [UNDETERMINED] * len(rows), np.zeros(len(rows))
        family, score = self.vote(names, self.between, rows)
        languages = [""] * len(rows)
        for number, name in enumerate(names):
            chosen = np.flatnonzero(family == number)
            if len(chosen):
                members = self.families[name]
                best, p = self.vote(members, self.within[name], rows[chosen])
                score[chosen] *= p
                for at, b in zip(chosen, best):
                    languages[at] = members[b]
        return languages, score


def fit_languages(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit all separators on feature rows with known languages (at least one row)."""
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(family_of(language), []).append(language)
    family = np.array([family_of(x) for x in languages])

    def separators(labels: list[str], known: np.ndarray) -> list[Separator]:
        found = []
        for a, b in combinations(labels, 2):
            of = (known == a) | (known == b)
            found.append(fit_separator(a, b, rows[of], known[of] == a))
        return found

    return LanguageModel(families, separators(sorted(families), family),
                         {f: separators(members, languages) for f, members in families.items()})


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows (doc_id, text, lang) with text and lang present.

    The fit reads at most ``per_language`` texts of each language. Without any
    such row the model knows no language, and every text is ``und`` to it.
    """
    table = ta.letter_table()
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()
                            & F.col("text").rlike(r"\p{L}"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in ta.text_chunks(texts):
                rows = letter_runs(*ta.code_points(texts[start:stop]), table)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(start, stop - start),
                     pa.array([r.astype(np.float16).tobytes() for r in rows], pa.binary())],
                    names=["lang", "features"])

    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}  # one row a language
    few = thinned(usable.select("doc_id", "text", "lang"), "lang", sizes, per_language)
    sample = (sample_per_label(few, "lang", per_language)
              .mapInArrow(features, "lang string, features binary")).toPandas()
    if sample.empty:
        return LanguageModel({}, [], {})
    rows = np.stack([np.frombuffer(f, dtype=np.float16) for f in sample["features"]]).astype(np.float32)
    return fit_languages(rows, sample["lang"].to_numpy(dtype=object))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id, text).

    The whole text counts. A null text, or one without a letter, is
    ``und`` with score 0. Repeated rows are each predicted.
    """
    table = ta.letter_table()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, stop in ta.text_chunks(texts):
                codes, bounds = ta.code_points(texts[start:stop])
                rows = letter_runs(codes, bounds, table)
                languages, score = model.predict(rows)
                seen = np.concatenate([[0], np.cumsum(ta.folded(codes, table) != 0)])
                blank = seen[bounds[1:]] == seen[bounds[:-1]]
                languages = [UNDETERMINED if b else x for b, x in zip(blank, languages)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(languages, pa.string()),
                     pa.array(np.where(blank, 0.0, score))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, PREDICTION_SCHEMA)

"""Finding credentials in texts: fixed patterns first, then a small neural network.

The patterns report what is certain. A character convolutional network then
looks at all that the patterns left of every long token, together with the
characters around it, and reports what reads like a random key. It learns from
the patterns' own findings in the corpus, partly with the key name blanked out
or the value drawn from another alphabet, and from random keys put in place of
ordinary tokens, so that it knows keys by more than the forms the patterns
cover, also in a corpus where these find little.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.linear_svm import fit_sigmoid, sigmoid
from orderlens.llm.samples import sample_per_label

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "learned")
# What the network judges: long tokens, except lines drawn with signs only.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{16,}")
SIGNS = "+/_=-"
WORDS = re.compile(r"[A-Za-z0-9+/_=@.-]{4,}")

# Ordinary words for made-up tokens, so that the network knows some whatever the corpus holds.
COMMON_WORDS = """about account action address after again against application article available because before
 between business category change children column comment community company complete condition configuration content
 control country culture current customer data default description development difference directory document download
 education environment error example experience family feature figure follow from function general government group
 health history however image important index industry information interest journal knowledge language large letter
 library little management market material measure member message method million model module national nature network
 never number object office operation order organisation other page people performance picture place political
 population position possible power present private problem process product production program project property
 public quality question reason record relationship report request research response result school science section
 security service session several should social society source special standard start station story street structure
 student study subject support system table technology template through together traffic transport university update
 value version video water website while with without woman work world writing year young""".split()

BEFORE, VALUE, AFTER = 24, 40, 8
WIDTH, FILTERS, KERNEL, ALPHABET = BEFORE + VALUE + AFTER, 24, 5, 98
SAMPLE_PER_LABEL = 1500
ORDINARY_TEXTS, TOKENS_PER_TEXT = 3000, 6
RECALL = 0.95

Span = tuple[int, int, int]  # start, kind number, end


def pattern_spans(text: str) -> list[Span]:
    """Certain findings: leftmost non-overlapping matches of each kind, too short ones dropped."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(spans)


def left_over(text: str, start: int, stop: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a token that no span covers, without the signs that joined them to one."""
    for begin, _, end in [*spans, (stop, 0, stop)]:
        if end > start and begin <= stop:
            last = min(begin, stop)
            while begin < stop and last > start and text[last - 1] in SIGNS:
                last -= 1
            if last > start:
                yield start, last
            start = max(start, end)
            while begin < stop and start < stop and text[start] in SIGNS:
                start += 1


def windows(text: str, start: int, stop: int) -> list[str]:
    """The characters that the network sees of a token: all of it, in windows of ``WIDTH``; the last ends with it."""
    return [text[max(0, at - BEFORE):at].rjust(BEFORE, "\0")
            + text[at:min(at + VALUE, stop)].ljust(VALUE, "\0")
            + text[min(at + VALUE, stop):min(at + VALUE, stop) + AFTER].ljust(AFTER, "\0")
            for at in [*range(start, stop - VALUE, VALUE), max(start, stop - VALUE)]]


def encoded(samples: list[str]) -> np.ndarray:
    """Characters as numbers: printable ASCII apart, blanks, padding and others as one each."""
    codes = np.frombuffer("".join(samples).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes = np.where(codes == 0, 0, np.where(codes < 33, 1, np.where(codes > 126, 2, codes - 30)))
    return codes.reshape(len(samples), WIDTH)


class CharacterNetwork:
    """Convolution over characters, largest and mean response of each filter, logistic output."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.kernel = random.normal(0, 0.25, (KERNEL, ALPHABET, FILTERS))
        self.shift = np.zeros(FILTERS)
        self.output = random.normal(0, 0.1, 2 * FILTERS + 1)
        self.output[-1] = 0

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = WIDTH - KERNEL + 1
        sums = sum(self.kernel[k][codes[:, k:k + steps]] for k in range(KERNEL)) + self.shift
        active = np.maximum(sums, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(codes), 1))], axis=1)
        return active, pooled

    def margins(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.responses(codes[i:i + 256])[1] @ self.output
                               for i in range(0, len(codes), 256)] or [np.zeros(0)])

    def fit(self, codes: np.ndarray, labels: np.ndarray, passes: int = 12, seed: int = 5) -> None:
        """Adam steps on the logistic loss; ``labels`` are 1 or 0."""
        random, steps = np.random.default_rng(seed), WIDTH - KERNEL + 1
        parameters = [self.kernel, self.shift, self.output]
        first, second = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
        count = 0
        for _ in range(passes):
            order = random.permutation(len(codes))
            for begin in range(0, len(order), 64):
                rows = order[begin:begin + 64]
                x = codes[rows]
                active, pooled = self.responses(x)
                error = (sigmoid(pooled @ self.output) - labels[rows]) / len(rows)
                back = error[:, None] * self.output[None, :-1]
                slope = np.repeat(back[:, None, FILTERS:] / steps, steps, axis=1)
                peak = active.argmax(axis=1)
                slope[np.arange(len(rows))[:, None], peak, np.arange(FILTERS)] += back[:, :FILTERS]
                slope *= active > 0
                kernel = np.zeros_like(self.kernel)
                filters = np.arange(FILTERS)
                for k in range(KERNEL):
                    cells = (x[:, k:k + steps, None] * FILTERS + filters).ravel()
                    kernel[k] = np.bincount(cells, slope.ravel(), ALPHABET * FILTERS).reshape(ALPHABET, FILTERS)
                gradients = [kernel, slope.sum(axis=(0, 1)), error @ pooled]
                count += 1
                for p, g, m, v in zip(parameters, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9 ** count)) / (np.sqrt(v / (1 - 0.999 ** count)) + 1e-8)


@dataclass
class SecretModel:
    """The network with its calibration and the probability from which a token is reported."""

    network: CharacterNetwork
    slope: float
    offset: float
    threshold: float

    def probability(self, samples: list[str]) -> np.ndarray:
        return sigmoid(self.network.margins(encoded(samples)) * self.slope + self.offset)


def random_key(random: np.random.Generator, number: int) -> str:
    """A made-up key in one of the usual alphabets, padded to the size of a value."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = [letters + letters.upper() + "0123456789", letters.upper() + "0123456789",
                 letters + letters.upper() + "0123456789+/", letters + "0123456789_-", "0123456789ABCDEF",
                 letters + letters.upper()]
    alphabet = alphabets[number % len(alphabets)]
    size = int(random.integers(18, VALUE + 1))
    return "".join(alphabet[i] for i in random.integers(0, len(alphabet), size)).ljust(VALUE, "\0")


def varied(samples: list[str], seed: int = 11) -> list[str]:
    """Copies of findings with the text before them blanked, or the value in another alphabet."""
    random = np.random.default_rng(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    out = []
    for number, sample in enumerate(samples):
        before, value, after = sample[:BEFORE], sample[BEFORE:BEFORE + VALUE], sample[BEFORE + VALUE:]
        if number % 2:
            before = "".join(" " if random.random() < 0.1 else letters[random.integers(26)]
                             for _ in range(BEFORE - 1)) + " "
        if number % 3:
            value = random_key(random, number // 3)
        out.append(before + value + after)
    return out


def with_keys(samples: list[str], seed: int = 17) -> list[str]:
    """Copies of ordinary tokens' surroundings with a random key in their place."""
    random = np.random.default_rng(seed)
    return [s[:BEFORE] + random_key(random, number) + s[BEFORE + VALUE:] for number, s in enumerate(samples)]


def compounds(samples: list[str], seed: int = 13) -> list[str]:
    """Ordinary long tokens, as in links, file names, dates and compound words, built from words."""
    random = np.random.default_rng(seed)
    words = [w for s in samples if (w := re.sub("[^A-Za-z]", "", s[BEFORE:BEFORE + VALUE])[:12])] or COMMON_WORDS
    out = []
    for number, sample in enumerate(samples):
        parts, plain, known = [], number % 4 == 3, COMMON_WORDS if random.random() < 0.5 else words
        while sum(map(len, parts)) < 12 + number % 24:
            digits = not plain and random.random() < (0.35 if number % 3 else 0.9)
            parts.append(str(random.integers(1, 10 ** random.integers(1, 5))) if digits
                         else known[random.integers(len(known))])
        if plain:
            value = ("", "_", "-", "/")[number // 4 % 4].join(p.title() if number % 3 else p for p in parts)[:VALUE]
        else:
            value = "_-/"[number % 3].join([*parts, str(random.integers(100))])[:VALUE]
        out.append(sample[:BEFORE] + value.ljust(VALUE, "\0") + sample[BEFORE + VALUE:])
    return out


def identifiers(samples: list[str], seed: int = 19) -> list[str]:
    """Copies of surroundings around made-up ids that are no keys: UUIDs and the names that devices give files."""
    random = np.random.default_rng(seed)
    out = []
    for number, sample in enumerate(samples):
        if number % 2:
            value = str(uuid.UUID(bytes=random.bytes(16), version=4))
        else:
            day = f"{random.integers(1990, 2040)}{random.integers(1, 13):02}{random.integers(1, 29):02}"
            clock = f"{random.integers(24):02}{random.integers(60):02}{random.integers(60):02}"
            kind = ["IMG", "DSC", "VID", "Screenshot", "scan", "backup", "report", "PXL"][random.integers(8)]
            rest = [COMMON_WORDS[random.integers(len(COMMON_WORDS))] for _ in range(random.integers(3))]
            value = "_-"[number // 2 % 2].join([kind, day, clock, *rest])[:VALUE]
        out.append(sample[:BEFORE] + value.ljust(VALUE, "\0") + sample[BEFORE + VALUE:])
    return out


def findings_and_words(docs: DataFrame, ordinary_texts: int, tokens_per_text: int) -> DataFrame:
    """(doc_id, sample, secret): every pattern finding, and ordinary tokens of about ``ordinary_texts`` texts.

    Each of those texts, chosen by a hash of its id, gives its
    ``tokens_per_text`` longest ordinary tokens, those with digits first.
    """
    texts, steps = docs.where(F.col("text").isNotNull()), 1 << 30
    share = int(min(1.0, ordinary_texts / max(texts.count(), 1)) * steps)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, samples, secret = [], [], []
            for doc, text, chosen_text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "chosen"))):
                spans = pattern_spans(text)
                chosen = {}
                for start, kind, stop in spans:
                    at = ASSIGNMENT.match(text, start).start(2) if kind == 0 else start
                    chosen[at] = (windows(text, at, stop)[0], 1)
                if chosen_text:
                    tokens = sorted((m for m in WORDS.finditer(text)
                                     if not any(s < m.end() and m.start() < e for s, _, e in spans)),
                                    key=lambda m: (not re.search("[0-9]", m[0]), m.start() - m.end()))
                    for m in tokens[:tokens_per_text]:
                        chosen[m.start()] = (windows(text, m.start(), m.end())[0], 0)
                for sample, is_secret in chosen.values():
                    ids.append(doc), samples.append(sample), secret.append(is_secret)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(samples, pa.string()),
                                              pa.array(secret, pa.int32())], names=["doc_id", "sample", "secret"])

    chosen = F.pmod(F.xxhash64("doc_id", F.lit("ordinary")), F.lit(steps)) < share
    return (texts.select(F.col("doc_id").cast("long"), "text", chosen.alias("chosen"))
            .mapInArrow(label, "doc_id long, sample string, secret int"))


def train(docs: DataFrame, per_label: int = SAMPLE_PER_LABEL, recall: float = RECALL,
          ordinary_texts: int = ORDINARY_TEXTS, tokens_per_text: int = TOKENS_PER_TEXT) -> SecretModel:
    """Learn from at most ``per_label`` findings and as many ordinary tokens of ``docs``.

    Findings come from all texts, ordinary tokens from about ``ordinary_texts``
    of them, ``tokens_per_text`` from each. A fifth is kept out of the fit. On
    that part the output becomes a probability, and the threshold is set
    halfway between the highest one that still reports the share ``recall`` of
    its findings and the most suspicious ordinary token, so that it never costs
    more findings than that.
    """
    sample = sample_per_label(findings_and_words(docs, ordinary_texts, tokens_per_text), "secret", per_label).toPandas()
    sample = sample.sort_values(["secret", "doc_id", "sample"])
    found, ordinary = (sample.loc[sample["secret"] == kind, "sample"].tolist() for kind in (1, 0))
    ordinary = ordinary or ["\0" * WIDTH]
    repeated = ordinary * (1 + 600 // len(ordinary))
    positive = found + varied(found * (1 + 600 // max(len(found), 1))) + with_keys(repeated[:600])
    ordinary = ordinary + compounds(repeated) + identifiers(repeated[:600])
    codes = encoded(positive + ordinary)
    labels = np.concatenate([np.ones(len(positive)), np.zeros(len(ordinary))])
    kept = np.random.default_rng(1).random(len(labels)) < 0.2
    network = CharacterNetwork()
    network.fit(codes[~kept], labels[~kept])
    margins = network.margins(codes[kept])
    slope, offset = fit_sigmoid(margins, np.where(labels[kept] > 0, 1, -1))
    scores = sigmoid(margins * slope + offset)
    secret = np.sort(scores[labels[kept] > 0])
    highest = secret[int((1 - recall) * len(secret))]
    ordinary_top = min(highest, scores[labels[kept] == 0].max(initial=0.0))
    return SecretModel(network, slope, offset, max(0.5, float(highest + ordinary_top) / 2))


def find_spans(texts: list[str], model: SecretModel | None) -> list[list[Span]]:
    """Spans of each text by start, then kind: pattern findings, and what the network adds."""
    found = [pattern_spans(t) for t in texts]
    if model is None:
        return found
    samples, places = [], []
    for number, text in enumerate(texts):
        for m in CANDIDATE.finditer(text):
            for start, stop in left_over(text, m.start(), m.end(), found[number]):
                for sample in windows(text, start, stop):
                    samples.append(sample), places.append((number, start, stop))
    if samples:
        for (number, start, stop), p in zip(places, model.probability(samples)):
            if p >= model.threshold and (start, 3, stop) not in found[number][-1:]:
                found[number].append((start, 3, stop))
    return [sorted(spans) for spans in found]


def scan(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """doc_id and spans (array of start, kind, stop) for every row of ``docs`` (doc_id, text).

    Positions count code points, the stop is exclusive. A null text has no spans.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("stop", pa.int64())]))
        for batch in batches:
            found = find_spans([t or "" for t in batch.column("text").to_pylist()], model)
            rows = [[{"start": s, "kind": KINDS[k], "stop": e} for s, k, e in one] for one in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)],
                                             names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        spans, "doc_id long, spans array<struct<start: long, kind: string, stop: long>>")


def mask(docs: DataFrame, model: SecretModel | None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by ``mark`` and ``n_chars`` counted anew.

    Overlapping spans are replaced together; other columns stay as they are.
    """
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for number, spans in enumerate(find_spans([t or "" for t in texts], model)):
                if spans:
                    text, parts, done = texts[number], [], 0
                    for start, _, stop in spans:
                        if start >= done:
                            parts += [text[done:start], mark]
                        done = max(done, stop)
                    texts[number] = "".join(parts) + text[done:]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    out = docs.mapInArrow(masked, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out

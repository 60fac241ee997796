"""SentencePiece encoding and decoding in one pass over each text.

An Aho-Corasick automaton over all pieces reports, for every position, the
pieces that end there, longest first along its output links. As in a
Viterbi search each position keeps one best last piece. The vocabulary is a
merge-ranked one, so the best piece is the one that merging would leave
next to the best piece before it; adding up piece scores would give other
ids than the models trained with this vocabulary know. The work is linear in
the text, however long it goes without a blank.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
CACHED_WORDS, CACHED_WORD_CHARS, CACHED_PAIRS = 300_000, 40, 600_000
# Documents that a task holds as Python objects at once.
ROWS_AT_ONCE = 500


@dataclass
class PieceCoder:
    """Encodes and decodes with the pieces of a merge-ranked vocabulary that has byte pieces.

    ``memory`` keeps what was worked out before; it is a plain dictionary so
    that a broadcast can hold it and a worker reuses it from task to task.
    """

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]
    first_byte: int
    memory: dict = field(default_factory=dict)

    @classmethod
    def load(cls, model_path: str) -> PieceCoder:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                 for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], plain,
                   model.piece_to_id("<0x00>"))

    def remembered(self, name: str, make: Callable[[], Any]) -> Any:
        if name not in self.memory:
            self.memory[name] = make()
        return self.memory[name]

    @cached_property
    def ids(self) -> dict[str, int]:
        return self.remembered("ids", lambda: {
            p: i for i, (p, plain) in enumerate(zip(self.pieces, self.ordinary)) if plain})

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        def build() -> ahocorasick.Automaton:
            found = ahocorasick.Automaton()
            for piece, number in self.ids.items():
                if len(piece) > 1:  # single characters need no search
                    found.add_word(piece, (number, len(piece)))
            found.make_automaton()
            return found
        return self.remembered("automaton", build)

    @cached_property
    def word(self) -> re.Pattern:
        """Matches the parts of a text that no piece reaches across.

        Characters that share a piece, directly or through others, form a
        group, such as the letters of a script. No piece joins two groups or
        continues over a blank that follows another character.
        """
        def build() -> re.Pattern:
            groups: dict[str, set[str]] = {}
            for piece in self.ids:
                chars = set(piece) - {BLANK}
                joined = chars.union(*(groups.get(c, ()) for c in chars))
                groups.update(dict.fromkeys(joined, joined))
            found = {id(g): "".join(sorted(g)) for g in groups.values() if len(g) > 1}
            classes = [re.escape(g) for g in sorted(found.values(), key=len, reverse=True)]
            return re.compile("|".join([*(f"{BLANK}*[{c}]+" for c in classes),
                                        f"{BLANK}*[^{BLANK}{''.join(classes)}]+", f"{BLANK}+"]))
        return self.remembered("word", build)

    @cached_property
    def words(self) -> dict[str, bytes]:
        return self.remembered("words", dict)

    @cached_property
    def edges(self) -> dict[int, tuple[list, list]]:
        return self.remembered("edges", dict)

    @cached_property
    def neighbours(self) -> dict[int, bool]:
        return self.remembered("neighbours", dict)

    def halves(self, piece: str) -> list[str]:
        """The two parts whose merge gives ``piece``: what all earlier merges leave of it."""
        parts = list(piece)
        while len(parts) > 2:
            at = min((-self.scores[self.ids[pair]], at) for at in range(len(parts) - 1)
                     if (pair := parts[at] + parts[at + 1]) in self.ids and pair != piece)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge_parts(self, number: int) -> tuple[list, list]:
        """What stood at the left and at the right edge of a piece while it was merged.

        Each part comes with the rank of the merge that took it up.
        """
        if (known := self.edges.get(number)) is None:
            piece = self.pieces[number]
            left, right = [], []
            if len(piece) > 1:
                a, b = self.halves(piece)
                rank = -self.scores[number]
                left = [*self.edge_parts(self.ids[a])[0][:-1], (a, rank)]
                right = [*self.edge_parts(self.ids[b])[1][:-1], (b, rank)]
            known = self.edges[number] = ([*left, (piece, math.inf)], [*right, (piece, math.inf)])
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces as they are when they stand side by side.

        They do not if parts at their common edge form a piece of a better
        rank than the merges that take these parts up; of equal merges the
        left one comes first.
        """
        if len(self.neighbours) >= CACHED_PAIRS:
            self.neighbours.clear()
        ranks = ((-self.scores[joined], a_taken, b_taken)
                 for a, a_taken in self.edge_parts(left)[1] for b, b_taken in self.edge_parts(right)[0]
                 if (joined := self.ids.get(a + b)) is not None)
        known = not any(rank < a_taken and rank <= b_taken for rank, a_taken, b_taken in ranks)
        self.neighbours[left << 32 | right] = known
        return known

    def encode_word(self, word: str) -> bytes:
        """Piece ids of one word, 32 bits each; a character that is no piece becomes its bytes."""
        # Best last piece of every beginning: its last character, until a longer one fits; -1: an unknown character.
        last = [-1, *[self.ids.get(c, -1) for c in word]]
        size = [1] * len(last)
        done, known = 0, self.neighbours
        for end, (piece, length) in self.automaton.iter(word):
            if end >= done:
                before = last[end + 1 - length]
                if before >= 0 and (apart := known.get(before << 32 | piece)) is None:
                    apart = self.stay_apart(before, piece)
                if before < 0 or apart:
                    done = end + 1
                    last[done], size[done] = piece, length
        ids: list[int] = []
        end = len(word)
        while end > 0:
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids.extend(self.first_byte + b for b in reversed(word[end - 1].encode("utf-8", "surrogatepass")))
            end -= size[end]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> array:
        """Ids of ``text``, with the blank that the format puts before the first word."""
        out = array("i")
        if not text:
            return out
        words = self.words
        for word in self.word.findall(BLANK + text.replace(" ", BLANK)):
            if (ids := words.get(word)) is None:
                ids = self.encode_word(word)
                if len(word) <= CACHED_WORD_CHARS:
                    if len(words) >= CACHED_WORDS:
                        words.clear()
                    words[word] = ids
            out.frombytes(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control pieces vanish, bytes that form no character are replaced."""
        text = b"".join(map(self.plain_bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    @cached_property
    def plain_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        return self.remembered("plain_bytes", lambda: [
            piece.replace(BLANK, " ").encode("utf-8") if plain
            else bytes([i - self.first_byte]) if self.first_byte <= i < self.first_byte + 256 else b""
            for i, (piece, plain) in enumerate(zip(self.pieces, self.ordinary))])


def shared(spark: SparkSession, coder: PieceCoder) -> Callable[[], PieceCoder]:
    """Makes the coder within tasks, around data that each worker receives and extends once."""
    parts = spark.sparkContext.broadcast((coder.pieces, coder.scores, coder.ordinary, coder.first_byte, {}))
    return lambda: PieceCoder(*parts.value)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE))


def encode(docs: DataFrame, coder: PieceCoder) -> DataFrame:
    """``docs`` (doc_id, text) with a column ``ids``; null and empty texts have no ids."""
    in_task = shared(docs.sparkSession, coder)

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = in_task()
        for batch in in_slices(batches):
            encoded = [coder.encode(t or "") for t in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int32)
            values = np.concatenate([np.frombuffer(e, dtype=np.int32) for e in encoded] or [np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                                             names=["doc_id", "text", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(to_ids, "doc_id long, text string, ids array<int>"))


def decode(encoded: DataFrame, coder: PieceCoder) -> DataFrame:
    """``encoded`` (doc_id, text, ids) with the text that the ids stand for as ``decoded``."""
    in_task = shared(encoded.sparkSession, coder)

    def to_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = in_task()
        for batch in in_slices(batches):
            ids = batch.column("ids")
            bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            texts = [coder.decode(values[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return (encoded.select("doc_id", "text", "ids")
            .mapInArrow(to_text, "doc_id long, text string, ids array<int>, decoded string"))

"""The exact token count of every prefix of a text, found by dynamic programming.

A byte-pair tokenizer gives a text the one sequence of pieces in which every two
neighbours would also stay apart on their own.  So the last piece of a
prefix follows from the last pieces of shorter ones, and its count is theirs plus
one.  The counts of all prefixes are stored with the document.  How many tokens a
cut text has, or where to cut it for a budget, is then read off without the
tokenizer.

No piece runs from a word into the white space after it, so each distinct word is
solved once per worker.  Counts are stored as steps from prefix to prefix, one
byte a character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.scratch import new_folder
from shoplake.sources import read_table

SCHEMA = "doc_id long, n_bytes long, n_tokens long, steps binary"
#: How such a vocabulary writes a space.
SPACE = "▁"
# Letters, one digit, or other signs, each with the spaces before them; or a line break.
_LETTER = r"[^\W\d_²³¹¼½¾]"
_UNIT = re.compile(rf"{SPACE}*(?:{_LETTER}+|\d|(?:(?!{_LETTER})[^\d\n{SPACE}])+)|{SPACE}+|\n")
#: Words of more characters are solved anew each time; so many words are remembered.
LONG, REMEMBERED = 64, 700_000
_NEVER = float("-inf")


class PrefixCounter(dict):
    """word -> the steps of its prefixes' token counts, one signed byte for each character."""

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
        self.scores = {own.id_to_piece(i): own.get_score(i) for i in ids}
        if any(len(_UNIT.findall(piece)) > 1 for piece in self.scores):
            raise ValueError("the vocabulary has pieces that run across words")
        # Pieces that merging never reaches are none.
        self.halves = {piece: self._halves(piece) for piece in self.scores}
        self.scores = {piece: s for piece, s in self.scores.items() if len(piece) == 1 or self.halves[piece]}
        self.letters = set("".join(self.scores))
        self.names = ["", *self.scores]
        # Finds the pieces that end at each character, the longest first.
        self.ending = ahocorasick.Automaton()
        for number, piece in enumerate(self.names[1:], 1):
            self.ending.add_word(piece, (number, len(piece)))
        self.ending.make_automaton()
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.fits: dict[int, bool] = {}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge gives the piece, found by merging the best pair again and again."""
        parts = list(piece)
        while len(parts) > 2:
            best, at = max((self.scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == _NEVER:
                return None
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one side of the piece while it is merged, and the score of the merge that ends it."""
        found = self.edges.get((piece, side))
        if found is None:
            if len(piece) == 1:
                found = [(piece, _NEVER)]
            else:
                inner = self._edge(self.halves[piece][side], side)
                found = [*inner[:-1], (inner[-1][0], self.scores[piece]), (piece, _NEVER)]
            self.edges[piece, side] = found
        return found

    def _fit(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart: no merge across their border comes before those inside them."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            # Of equal scores the left pair merges first.
            across = self.scores.get(x + y, _NEVER)
            if across > x_ends and across >= y_ends:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def _solved(self, word: str) -> list[int]:
        """The counts of a word's prefixes, the empty one first, if all its letters are in the vocabulary."""
        counts, last, done = [0] * (len(word) + 1), [0] * (len(word) + 1), -1
        fits, names = self.fits, self.names
        for end, (piece, length) in self.ending.iter(word):
            if end == done:
                continue
            begin = end + 1 - length
            before = last[begin]
            if before:
                pair = before << 32 | piece
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(names[before], names[piece])
                if not fit:
                    continue
            counts[end + 1] = counts[begin] + 1
            last[end + 1] = piece
            done = end
        return counts

    def counts(self, word: str) -> list[int]:
        """The token counts of the word's prefixes, the empty one first."""
        if self.letters.issuperset(word):
            return self._solved(word)
        counts = [0]
        for known, run in groupby(word, self.letters.__contains__):
            # Other letters are spelled in bytes, which merge with nothing.
            own = self._solved("".join(run)) if known else accumulate((len(c.encode()) for c in run), initial=0)
            counts += [counts[-1] + n for n in own][1:]
        return counts

    def __missing__(self, word: str) -> bytes:
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        counts = self.counts(word)
        steps = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
        if len(word) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = steps
        return steps

    def steps(self, text: str) -> np.ndarray:
        """One step for each character: how many tokens more (or fewer) the text has with it."""
        if not text:
            return np.empty(0, np.int8)
        # The tokenizer puts a space before each text that is not empty.
        words = _UNIT.findall(SPACE + text.replace(" ", SPACE))
        steps = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int8)
        return np.append(steps[:1] + steps[1:2], steps[2:])


_COUNTERS: dict[int, PrefixCounter] = {}


def counter(model: bytes) -> PrefixCounter:
    """The counter of this worker; its memory of words lasts from task to task."""
    key = hash(model)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = PrefixCounter(model)
    return _COUNTERS[key]


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a sentencepiece file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def prefix_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps) of each row of ``docs`` (doc_id, text).

    The first i bytes of ``steps``, as signed numbers, add up to the tokens of the
    first i characters.  A null text counts as empty and has no tokens.  Repeated
    rows and null ids are kept; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counter(model)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            # A few texts at a time, so that long ones do not pile up.
            for at in range(0, len(texts), 256):
                part = texts.slice(at, 256)
                steps = [known.steps(t) for t in part.to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, 256), pc.binary_length(part).cast("int64"),
                    pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                    pa.array([s.tobytes() for s in steps], pa.binary())], names=["doc_id", "n_bytes", "n_tokens", "steps"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SCHEMA)


def write_prefix_counts(docs: DataFrame, path: str, model: bytes) -> None:
    """Store ``prefix_counts`` as Parquet; readers of totals do not touch the steps."""
    prefix_counts(docs, model).write.option("compression", "zstd").parquet(path)


def _asked(values: str, answer) -> Column:
    """``answer(counts of all prefixes, number)`` for each row's steps and number."""
    @F.pandas_udf("long")
    def ask(steps, number):
        return steps.combine(number, lambda s, n: answer(np.append(0, np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64)), int(n)))

    return ask("steps", values)


def tokens_before(values: str) -> Column:
    """The tokens of a stored text cut after as many characters as the column ``values`` says."""
    return _asked(values, lambda counts, n: counts[max(0, min(n, len(counts) - 1))])


def characters_within(values: str) -> Column:
    """The characters of the longest prefix with no more tokens than the column ``values`` says."""
    return _asked(values, lambda counts, n: np.flatnonzero(counts <= max(n, 0))[-1])


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 4096) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = new_folder(spark, "prefix-counts")
    write_prefix_counts(read_table(spark, base_dir, "documents"), path, vocabulary("piece_bpe_32k.model"))
    return spark.read.schema(SCHEMA).parquet(path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

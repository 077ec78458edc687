"""Toxicity of documents whose words may be disguised.

Words are disguised as a noisy channel would: digits and signs for letters
("1d10t"), signs between letters or hidden ones ("st*pid"), repeated letters
("stuuupid") and spaces between letters.  Each disguised word becomes a lattice of
possible letters, in which Viterbi decoding finds the likeliest word under a
character language model of the whole corpus.  The restored text is then scored
by words that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.quality import slices
from shoplake.sources import read_table

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Signs that may hide any letter, or stand between letters.
HIDES, BETWEEN = "*#%?", ".-_*/,'~"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Single letters decoded together, and how many of them twice.
WINDOW, OVERLAP = 200, 100
#: Log chance of changing a letter, of dropping a sign or a repeated letter; weight of toxic words in the model.
CHANGED, DROPPED, PRIOR = -1.0, -0.5, 0.3

_EDGE = re.compile(r"^[^\w@$€£*!(|+]+|[^\w@$*!+]+$|([*#$%&!@+~=_.\-])\1+$")
_SIGNS = re.compile(r"[^\W\d_][^\w\s]*[\d*#%?@$!|+(€£.\-_/,'~]+[^\W\d_]|^[\d@$!|+(€£*][^\W\d_]|[^\W\d_][\d@$!|+(€£*]$|([^\W\d_])\1\1")
_TWICE, _LONG_RUN = re.compile(r"([^\W\d_])\1"), re.compile(r"(.)\1{3,}", re.DOTALL)


def folded(word: str) -> str:
    """A word without accents."""
    return word if word.isascii() else "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def alphabet(lexicon: Iterable[str]) -> str:
    """a to z and all other letters of the words, without accents."""
    return LETTERS + "".join(sorted({c for w in lexicon for c in folded(w) if c not in LETTERS and c.isalpha()}))


def codes(letters: str) -> np.ndarray:
    """The number of each character's letter, from 1; 0 for all others, which are a word's border."""
    out = np.zeros(0x110000, dtype=np.int64)
    for i, c in enumerate(letters):
        out[[ord(c), ord(c.upper()[0])]] = i + 1
    for c in map(chr, [*range(0xC0, 0x530), *range(0x1E00, 0x2000)]):
        if c.isalpha() and folded(c) != c:
            out[ord(c)] = out[ord(folded(c)[0])]
    return out


def trigrams(text: str, code: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the text's triples of successive letters, by their codes, and how often each occurs."""
    x = np.concatenate([[0, 0], code[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)], [0, 0]])
    found = (x[:-2] * n + x[1:-1]) * n + x[2:]
    if n ** 3 > len(found):
        return np.unique(found, return_counts=True)
    counts = np.bincount(found)
    at = np.flatnonzero(counts)
    return at, counts[at]


def corpus_trigrams(docs: DataFrame, letters: str = LETTERS) -> dict[int, int]:
    """Trigram -> its count in all texts, over these letters."""
    n = len(letters) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codes(letters)
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                at, found = trigrams(" ".join(t or "" for t in texts.to_pylist()), code, n)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found, pa.int64())], names=["gram", "n"])

    sums = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r[0]: r[1] for r in sums.collect()}


def plain(word: str) -> str:
    """A word in lower case without signs around it."""
    return _EDGE.sub("", word.lower())


class Restorer(dict):
    """word -> its toxicity after decoding; words are remembered."""

    def __init__(self, counts: dict[int, float], lexicon: dict[str, float], remembered: int = 500_000):
        super().__init__()
        self.letters = alphabet(lexicon)
        self.codes = {c: i + 1 for i, c in enumerate(self.letters)}
        self.n = n = len(self.letters) + 1
        own: Counter[int] = Counter()
        # Toxicity without accents, and the words by their letters without repeats.
        self.folded: dict[str, float] = {}
        self.single: dict[str, list[str]] = {}
        for word, p in lexicon.items():
            bare = folded(word)
            x = [0, 0, *(self.codes.get(c, 0) for c in bare), 0]
            for a, b, c in zip(x, x[1:], x[2:]):
                own[(a * n + b) * n + c] += 1
            self.folded[bare] = max(p, self.folded.get(bare, 0.0))
            self.single.setdefault("".join(c for c, _ in groupby(bare)), []).append(bare)
        self.longest = max(map(len, self.folded), default=0)
        # Two letters -> log chance of each letter seen after them, and of any other one.
        self.after: dict[int, dict[int, float]] = {}
        self.other: dict[int, float] = {}
        sums: tuple[Counter[int], Counter[int]] = Counter(), Counter()
        for total, part in zip(sums, (counts, own)):
            for gram, m in part.items():
                total[gram // n] += m
        few = 1e-3
        for gram in counts.keys() | own.keys():
            two = gram // n
            whole, mine = (1 - PRIOR) / (sums[0][two] + n * few), PRIOR / (sums[1][two] + n * few)
            self.after.setdefault(two, {})[gram % n] = math.log(whole * (counts.get(gram, 0) + few) + mine * (own[gram] + few))
            self.other[two] = math.log((whole + mine) * few)
        self.lexicon, self.remembered = lexicon, remembered

    def decode(self, word: str) -> str:
        """The likeliest letters behind a disguised word."""
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for at, c in enumerate(word):
            hidden = c in HIDES
            letters = STANDS_FOR.get(c) or (c if c.isalpha() else "")
            cost = 0.0 if c.isalpha() else CHANGED
            skip = DROPPED if c in BETWEEN or c in HIDES or at and c == word[at - 1] else None if letters else 0.0
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, said) in best.items():
                if skip is not None and score + skip > ahead.get((a, b), (-1e9,))[0]:
                    ahead[a, b] = score + skip, said
                after, other = self.after.get(a * self.n + b, {}), self.other.get(a * self.n + b, -math.log(self.n))
                # A hidden letter is one that was seen after the two before it.
                for letter in (self.letters[n - 1] for n in after if n) if hidden else letters:
                    n = self.codes.get(letter, 0)
                    new = score + cost + after.get(n, other)
                    if new > ahead.get((b, n), (-1e9,))[0]:
                        ahead[b, n] = new, said + letter
            best = ahead
        ends = ((score + self.after.get(two := a * self.n + b, {}).get(0, self.other.get(two, -math.log(self.n))), said)
                for (a, b), (score, said) in best.items())
        return max(ends)[1]

    def disguised(self, word: str) -> float:
        """Toxicity of the word behind signs and repeated letters."""
        word = _LONG_RUN.sub(r"\1\1\1", folded(word))
        # Letters and their stand-ins can only be dropped as repeats, so a word with too many is none of the lexicon.
        kept = sum((c.isalpha() or c in STANDS_FOR) and c != before for before, c in zip(" " + word, word))
        return self.folded.get(self.decode(word), 0.0) if kept <= self.longest else 0.0

    def repeated(self, word: str) -> float:
        """Toxicity of the word that this one is with some letters repeated."""
        runs = [(c, len(list(same))) for c, same in groupby(folded(word))]
        return max((self.folded[w] for w in self.single.get("".join(c for c, _ in runs), ())
                    if all(n >= len(list(same)) for (_, n), (_, same) in zip(runs, groupby(w)))), default=0.0)

    def __missing__(self, word: str) -> float:
        bare = plain(word)
        found = self.lexicon.get(bare, 0.0)
        if not found and _TWICE.search(bare):
            found = self.repeated(bare)
        if not found and _SIGNS.search(lowered := word.lower()):
            found = max(map(self.disguised, {bare, lowered.strip(".,;:?\"'")}))
        self[word] = found
        return found

    def spaced(self, letters: str) -> float:
        """Toxicity of the worst word in a run of single letters; long runs are decoded in windows that overlap."""
        letters = _LONG_RUN.sub(r"\1\1\1", folded(letters.lower()))
        said = " ".join(self.decode(letters[i:i + WINDOW]) for i in range(0, max(1, len(letters) - OVERLAP), WINDOW - OVERLAP))
        return max((p for w, p in self.folded.items() if w in said), default=0.0)

    def scores(self, texts: pa.Array, base: float) -> np.ndarray:
        """Chance that each text is toxic: each toxic word alone may make it so."""
        if len(self) > self.remembered:
            self.clear()
        words = pc.utf8_split_whitespace(texts)
        flat, starts = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = flat.dictionary_encode()
        known = np.log1p(-np.fromiter(map(self.__getitem__, coded.dictionary.to_pylist()), float))
        word = np.append(0, np.cumsum(known[coded.indices.to_numpy()])) if len(flat) else np.zeros(1)
        clean = word[starts[1:]] - word[starts[:-1]]
        # Runs of three or more single characters are words written with spaces.
        single = np.concatenate([[0], (pc.utf8_length(flat).to_numpy() == 1).astype(int), [0]])
        begins, ends = np.flatnonzero(np.diff(single) == 1), np.flatnonzero(np.diff(single) == -1)
        for a, b in zip(begins[ends - begins > 2], ends[ends - begins > 2]):
            row = int(np.searchsorted(starts, a, "right")) - 1
            letters = "".join(flat.slice(a, min(b, starts[row + 1]) - a).to_pylist())
            if len(set(letters)) > 2:
                clean[row] += math.log1p(-self.spaced(letters))
        return 1 - (1 - base) * np.exp(clean)


def toxic_words(docs: DataFrame, labels: DataFrame, sampled: int = 10000, least: float = 0.5) -> tuple[dict, float]:
    """(word -> how surely it marks a toxic document, share of toxic documents without such words).

    Fitted on about ``sampled`` labelled documents, drawn by a hash of doc_id.
    A word is counted once for each word before it, since copies of a toxic text
    would otherwise make all its words suspicious, and is taken if even the low
    end of its toxic share is over ``least``.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chance = sampled / max(1, known.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1 << 30)) / float(1 << 30)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = (text or "").split()
                own = {(w, a) for a, x in zip(["", *found], found) if (w := plain(x)).isalpha() and len(w) > 2}
                rows = [("", str(zlib.crc32((text or "").encode()))), *own]
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows]), pa.array([a for _, a in rows]),
                                                  pa.array([toxic] * len(rows), pa.int32())],
                                                 names=["word", "before", "toxic"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(known.where(draw < chance)), "doc_id")
            .select("text", F.col("toxic").cast("int")).mapInArrow(words, "word string, before string, toxic int")
            .groupBy("word", "before").agg(F.avg("toxic").alias("toxic"))
            .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")))
    share, z = F.col("t") / F.col("n"), 2.0
    low = ((share + z * z / (2 * F.col("n")) - z * F.sqrt(share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") ** 2)))
           / (1 + z * z / F.col("n")))
    found = {r[0]: (r[1], r[2]) for r in rows.where((low > least) | (F.col("word") == "")).collect()}
    everything = found.pop("", (1, 0))
    return {w: min(0.99, t / n * n / (n + 1)) for w, (n, t) in found.items()}, everything[1] / max(1, everything[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """``docs`` with the chance that a document is toxic, 0 to 1.

    ``docs`` has doc_id and text and keeps all its columns (one named
    ``column`` is replaced).  Null and empty texts get the low score of a text
    without toxic words; so do all texts if no labels are given.
    """
    lexicon, share = toxic_words(docs, labels)
    counts = corpus_trigrams(docs, alphabet(lexicon))
    base = min(share / 2, 0.1)
    memory: list[Restorer] = []

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        if not memory:
            memory.append(Restorer(counts, lexicon))
        return pa.array(np.concatenate([np.empty(0), *(memory[0].scores(t, base) for _, t in slices(text))]))

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels, by crc32 of the id, is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    return score_toxicity(docs, labels, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

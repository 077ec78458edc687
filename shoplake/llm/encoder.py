"""Token ids of whole texts by a public tokenizer file, with words remembered.

Natural text repeats its words, and a byte-pair tokenizer never merges across
the space or line break before a word.  ``Encoder`` therefore gives the
tokenizers library each distinct word once per Python worker and joins the
remembered ids.  The ids equal those of one call over the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split into words at once, and words after which a worker starts its memory anew.
#: Workers outlive their stage, so what they keep also counts in all later ones; frequent words soon come back.
SLICE_BYTES, REMEMBERED = 4 << 20, 200_000

# Texts with runs of white space, or with spaces other than the plain one, are cut only
# where a single plain space stands between words.
_WHITE = r"\s\s|[\t\r\f\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CUT = re.compile(r"(?<=\S) (?=\S)")
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# Byte-level vocabularies write each byte as a printable character: its own
# where it has one, and for the others the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_REST = [b for b in range(256) if b not in set(_PRINTED)]
_AS_CHARACTER = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(_REST)}


class Encoder(dict):
    """word -> ids as unsigned 32-bit integers; a word "x" stands for " x" and "\\nx" for itself."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        # A plain byte-level tokenizer keeps the space as part of the word.
        self.space = " " if spec["pre_tokenizer"]["type"] == "ByteLevel" else ""
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        self.remembered = remembered
        self.newline = self.ids("\n")

    def ids(self, text: str) -> bytes:
        """The library's ids of a text, taken as it is."""
        return array("I", self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _piece(self, space: str, word: str) -> bytes:
        m = _WORD.fullmatch(word)
        if m is None:
            return self.ids(space + word)
        if m[2]:
            letters = self[m[1]] if space == self.space else self["\n" + m[1]][len(self.newline):]
            return letters + self["\n" + m[2]][len(self.newline):]
        letters = space + (m[1].lower() if self.lower else m[1])
        # Letters alone are one unit for the merges; no patterns have to be searched.
        unit = letters.encode().decode("latin-1").translate(_AS_CHARACTER)
        return array("I", [t.id for t in self.model.tokenize(unit)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[:1] == "\n":
            rest = word[1:]
            found = self.newline + (self._piece("", rest) if _WORD.fullmatch(rest) else self.ids(rest))
        else:
            found = self._piece(self.space, word)
        self[word] = found
        return found

    def _spaced(self, text: str) -> bytes:
        first, *words = _CUT.split(text)
        return self.ids(first) + b"".join([self.ids(self.space + w) for w in words])

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > self.remembered:
            self.clear()
        odd = np.flatnonzero(pc.match_substring_regex(texts, _WHITE).to_numpy(zero_copy_only=False))
        aside = [texts[int(i)].as_py() for i in odd]
        if len(odd):
            texts = pc.if_else(pc.match_substring_regex(texts, _WHITE), "", texts)
        marked = pc.binary_join_element_wise(
            pa.scalar("\n", pa.large_string()), pc.replace_substring(texts, "\n", " \n"), pa.scalar("", pa.large_string()))
        words = pc.split_pattern(marked, " ")
        coded = words.flatten().dictionary_encode()
        known = pa.array(map(self.__getitem__, coded.dictionary.to_pylist()), pa.large_binary())
        taken = known.take(coded.indices)
        ends = np.frombuffer(taken.buffers()[1], dtype="i8", count=len(taken) + 1, offset=taken.offset * 8) // 4
        ids = np.frombuffer(taken.buffers()[2] or b"", dtype="<u4")
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        # Each text was marked with a line break, whose ids go again.
        starts, stops = bounds[:-1] + len(self.newline) // 4, bounds[1:]
        parts = {int(i): np.frombuffer(self._spaced(t), dtype="<u4") for i, t in zip(odd, aside)}
        lengths = stops - starts
        for i, part in parts.items():
            lengths[i] = len(part)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        if parts:
            return np.concatenate([parts.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(starts, stops))]), offsets
        keep = np.ones(len(ids), dtype=bool)
        for k in range(len(self.newline) // 4):
            keep[bounds[:-1] + k] = False
        return ids[keep], offsets

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of the rows' texts joined, where each text starts and the last ends).

        The rows come in slices of bounded text size; null has no ids.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            base = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, "right")))
            yield at, *self._slice(texts.slice(at, to - at))
            at = to


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of this worker; its memory of words lasts from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to TOKENIZER_DIR.

    Spark ships it to the executors, which need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()

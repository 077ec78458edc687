"""Token ids equal those of the tokenizers library, whatever white space and special strings a text holds."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplake.llm.encoder import Encoder, definition

# Made-up pieces of texts: words, all kinds of white space, special strings and parts of them.
PIECES = ["the", "drill", " ", "  ", "\n", "\xa0", "\u3000", "\u2003", "\x85", "\t", "\r\n", "<|endoftext|>", "<|startoftext|>", "<|", "|>",
          "É", "é", "'s", "don't", "12", ".", ",", "x", "\x1c", "\u200b", "漢字", "🙂", " a", " The", "end.", "_", "-", "ß"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    rng = random.Random(4)
    texts = ["", "x\n\xa0 y", "end.\n\xa0\nNext"] + ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(10_000)]
    library = Tokenizer.from_str(definition(name))
    for at, ids, offsets in Encoder(definition(name)).encode(pa.array(texts)):
        for i, text in enumerate(texts[at:at + len(offsets) - 1]):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_that_never_return_do_not_fill_the_memory():
    # Made-up words, each different.
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(900)])
    encoder = Encoder(definition("word_bpe_49k.json"))
    for half in (texts[:450], texts[450:]):
        for _ in encoder.encode(half):
            pass
    assert len(encoder) < 600_000

"""Ids of whole texts against the tokenizers library, and that most words take the fast way."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from registrar.llm.word_tokens import WordTokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_library():
    words, plain, draw = WordTokens(FILE), Tokenizer.from_file(FILE), random.Random(2)
    # Texts made up for the test, control characters and special tokens included.
    letters = "etaoin" * 20 + "shrdlu'0123 \t\n\x0b\x1c.,!-_ABCXYZ\x7f\x00\u0301\u03a3\u03c3\u4e00" + "".join(map(chr, range(128, 400)))
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["", "it's we'll", "a <|endoftext|> b", "<|startoftext|>", "\u0130I \u039f\u03a3 end", "x" * 5000, "\u00e9t\u00e9 1\u00bd"]
    for text in texts:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_latin_words_are_not_encoded_one_by_one():
    words = WordTokens(FILE)
    words.ids("Voil\u00e0 un \u00e9t\u00e9 \u00e0 la mer, \u4e2d and more")
    assert list(words.words) == ["\u4e2d"]


def test_texts_together_have_the_ids_of_each():
    words, draw = WordTokens(FILE), random.Random(3)
    # Made up for the test, with repeated, empty and foreign words.
    some = ["it's", "Voilà", "", "中文", "12a", "<|endoftext|>", "Σ", "x" * 20_000, "end.\n", "\t"]
    for _ in range(3):
        texts = [" ".join(draw.choices(some, k=draw.randint(0, 8))) for _ in range(50)]
        ids, sizes = words.ids_of_all(texts)
        assert len(sizes) == len(texts)
        assert [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [words.ids(t) for t in texts]
    assert [len(x) for x in words.ids_of_all([])] == [0, 0]

"""Fast encoding of whole texts by vocabulary files whose merges end words with ``</w>``."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registrar.llm.bpe_automaton import byte_letters
from registrar.llm.text_batches import PieceCache, laid_out

# What such a file splits lower-case text into, for the characters up to U+017F that lower-case and
# compose alike everywhere; white space is dropped.
LETTERS, NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u017f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
PIECES_AND_LINES = re.compile(PIECES.pattern + "|\n")
OTHER = re.compile(r"[^\x01-\x1b\x20-\x7f\u00a1-\u012f\u0131-\u017f]")
END, END_MARK = "\0", "</w>"
LONG_WORD, MOST_KNOWN = 10_000, 400_000


class WordTokens:
    """Ids as the tokenizers library gives them, white space between words dropped.

    ``tiktoken`` finds those of Latin words several times faster. It gets each piece with a zero byte
    behind it, whose merges with the byte before come first of all. Words with other characters, and
    texts that may hold special tokens, go through tokenizers word by word.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters, vocabulary = byte_letters(), model["vocab"]
        whole = lambda token: bytes(letters[c] for c in token.removesuffix(END_MARK)) + (b"\0" if token.endswith(END_MARK) else b"")
        last = [letter + END_MARK for letter in letters]
        tokens = [*last, *letters, *("".join(pair) for pair in model["merges"])]
        ranks: dict[bytes, int] = {}
        for i, token in enumerate(tokens):
            ranks.setdefault(whole(token), i)
        self.line_end = ranks[b"\n" + END.encode()]
        self.numbers = np.array([vocabulary[token] for token in tokens], "<u4")
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        plain = Tokenizer.from_file(tokenizer_file)
        plain.no_truncation()
        plain.no_padding()
        self.known: dict[str, int] = {}
        self.known_ids = self._word_ids([])
        self.words = PieceCache(lambda w: np.array(plain.encode(w, add_special_tokens=False).ids, "<u4").tobytes())

    def _latin(self, text: str) -> bytes:
        found = PIECES.findall(text.lower())
        if not found:
            return b""
        try:
            ranks = self.fast.encode_ordinary(END.join(found) + END)
        except ValueError:  # a piece too long for the pattern
            return self._plain(text.split(" "))
        return self.numbers.take(ranks).tobytes()

    def _plain(self, words: list[str]) -> bytes:
        return b"".join(map(self.words.__getitem__, words))

    def ids(self, text: str) -> bytes:
        """Unsigned 32-bit ids, little-endian."""
        if "<|" in text:
            return self._plain(text.replace("\n", " ").split(" "))
        if not OTHER.search(text):
            return self._latin(text)
        words, out, at = text.replace("\n", " ").split(" "), [], 0
        for i, word in enumerate(words):
            if OTHER.search(word):
                out += self._latin(" ".join(words[at:i])), self.words[word]
                at = i + 1
        return b"".join([*out, self._latin(" ".join(words[at:]))])

    def ids_of_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts end to end, and how many each text has. Each distinct word is encoded once."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        which = self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist()).take(words.indices.to_numpy())
        ids, starts, sizes = self.known_ids
        before = np.concatenate([[0], np.cumsum(sizes.take(which))])
        return laid_out(ids, starts, sizes, which), np.diff(before.take(split.offsets.to_numpy()))

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word stands in ``known_ids``. Words stay known from one call to the next, until they are too many."""
        if len(self.known) > MOST_KNOWN or len(self.known_ids[0]) > 10 * MOST_KNOWN:
            self.known, self.known_ids = {}, self._word_ids([])
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            (ids, starts, sizes), more = self.known_ids, self._word_ids(new)
            self.known_ids = np.concatenate([ids, more[0]]), np.concatenate([starts, more[1] + len(ids)]), np.concatenate([sizes, more[2]])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where those of each word start and how many they are."""
        others = [i for i, w in enumerate(words) if OTHER.search(w) or "<|" in w or len(w) > LONG_WORD]
        latin = words.copy()
        for i in others:
            latin[i] = ""
        # One word a line, so that the line ends among the tokens tell the words apart.
        ranks = self.fast.encode_to_numpy(END.join(PIECES_AND_LINES.findall("\n".join([*latin, ""]).lower())) + END) if words else np.zeros(0, "<u4")
        ends = np.flatnonzero(ranks == self.line_end)
        starts = np.concatenate([[0], ends + 1])[:-1]
        sizes, found, at = ends - starts, [self.numbers.take(ranks)], len(ranks)
        for i in others:
            found.append(np.frombuffer(self.words[words[i]], "<u4"))
            starts[i], sizes[i] = at, len(found[-1])
            at += sizes[i]
        return np.concatenate(found), starts, sizes

"""Byte-pair encoding by an automaton that is compiled from the merge list.

The automaton reads tokens: after each token there is a state, and an arc leads to every token that
may follow. At first the tokens are the single bytes and every arc exists. Each merge of u and v,
in order, adds a gadget: the arc from u's state to v goes, and a new token uv gets the arcs into u
and the arcs out of v that exist at that time. States are not copied for that. They are kept as the
state of their right part, and arcs as those of their left part, each up to the gadget that made the
difference. In the end, exactly one path through the automaton spells a given word, and its arcs are
the word's tokens. Encoding follows the arcs over a table of byte transitions, for all distinct words
of a batch side by side; decoding writes out their labels.

Defined results for odd input: a null or empty text has no tokens; repeated rows are encoded one by
one; an empty table gives an empty result; other columns take no part.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.text_batches import keyed_texts, laid_out, small_slices

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 40
#: Stands between words where their bytes lie end to end.
GAP = 256
#: Pairs of tokens whose arcs are remembered, as a power of two.
REMEMBERED = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1 characters for
    themselves, the other bytes in order from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``labels``: the bytes of each token; ``merges``: left, right and merged token, in order."""
        self.labels = labels
        self.parts: dict[int, tuple[int, int, int]] = {}  # left, right, number of the gadget
        self.cuts: dict[tuple[int, int], int] = {}
        self.known: dict[tuple[int, int], bool] = {}
        made = {m[2] for m in merges}
        arcs = [t for t in labels if t not in made]
        for n, (u, v, uv) in enumerate(merges):
            if uv not in self.parts and self._open(u, v, n):
                self.parts[uv] = (u, v, n)
                arcs.append(uv)
            self.cuts.setdefault((u, v), n)
        self._compile(arcs)
        self.add_labels({})
        self.asked, self.answers = np.full(REMEMBERED, -1), np.zeros(REMEMBERED, bool)

    def _compile(self, arcs: list[int]) -> None:
        """The byte transitions over the arcs' labels: a row for each node that goes on, row 0 for all others."""
        steps: dict[int, int] = {}  # node * 512 + byte: next node
        ends, shorter, above = [-1], {}, [-1]
        for token in arcs:
            node = 0
            for byte in self.labels[token]:
                node = steps.setdefault(node << 9 | byte, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = token
        # A node comes after the one before it, so the next shorter token is known there.
        for step, node in steps.items():
            before = step >> 9
            above.append(ends[before] if ends[before] >= 0 else above[before])
            shorter[ends[node]] = above[node]
        self.ends = np.array(ends)
        self.shorter = np.full(max(self.labels, default=0) + 1, -1)
        for token, other in shorter.items():
            if token >= 0:
                self.shorter[token] = other
        inner = sorted({step >> 9 for step in steps} | {0})
        self.row = np.zeros(len(ends), np.int32)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.table = np.zeros((len(inner) + 1, GAP + 1), np.int32)
        for step, node in steps.items():
            self.table[self.row[step >> 9], step & 511] = node

    def add_labels(self, more: dict[int, bytes]) -> None:
        """Tokens that are only decoded. All labels lie end to end: where each starts, and its length."""
        self.labels = self.labels | more
        parts = [self.labels.get(i, b"") for i in range(max(self.labels, default=0) + 1)]
        self.sizes = np.array([len(x) for x in parts])
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(parts), np.uint8)

    def _open(self, x: int, y: int, gadgets: int = NEVER) -> bool:
        """Whether the arc from x's state to y exists after that many gadgets."""
        x_until = gadgets
        while True:
            b, b_until = y, gadgets
            while True:
                cut = self.cuts.get((x, b), NEVER)
                # In a row of equal tokens the leftmost pair merges first: hence "<=" for b.
                if cut < x_until and cut < gadgets and cut <= b_until:
                    return False
                if b not in self.parts:
                    break
                b, _, b_until = self.parts[b]
            if x not in self.parts:
                return True
            _, x, x_until = self.parts[x]

    def _follows(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether there are arcs from the states of ``x`` to ``y``; every token may come first (after -1)."""
        pair = (x + 1) << 32 | y
        place = (x * 40_503 + y * 9_973) % REMEMBERED
        new = np.flatnonzero((self.asked.take(place) != pair) & (x >= 0))
        found = self.answers.take(place) | (x < 0)
        if len(new):
            pairs, same = np.unique(pair.take(new), return_inverse=True)
            open_ = np.array([self._open((p >> 32) - 1, p & 0xFFFFFFFF) for p in pairs.tolist()])
            found[new] = open_.take(same)
            # Of pairs with one place, the last one stays there, and its answer with it.
            self.asked[place.take(new)] = pair.take(new)
            kept = new.compress(self.asked.take(place.take(new)) == pair.take(new))
            self.answers[place.take(kept)] = found.take(kept)
        return found

    def _longest(self, text: np.ndarray) -> np.ndarray:
        """The longest token at each place of ``text``, or -1."""
        found, at, n = np.full(len(text), -1), np.flatnonzero(text != GAP), 0
        node = np.zeros(len(at), np.int32)
        while len(at):
            node = self.table[self.row.take(node), text.take(at + n)]
            going = node > 0
            at, node, n = at.compress(going), node.compress(going), n + 1
            token = self.ends.take(node)
            found[at] = np.where(token >= 0, token, found.take(at))
        return found

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words end to end, and how many each has.

        Of the arcs at each place the longest is tried first; where none is left, the way leads back. One
        path at most leads to any place, so what is known of a place need not be kept by path."""
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.full(sizes.sum() + len(words), GAP, np.uint16)
        text[np.arange(sizes.sum()) + np.arange(len(words)).repeat(sizes)] = np.frombuffer(b"".join(words), np.uint8)
        untried, came, chosen = self._longest(text), np.full(len(text), -1), np.full(len(text), -1)
        at = starts.compress(sizes > 0)
        while len(at):
            token, last = untried.take(at), came.take(at)
            stuck = token < 0
            if stuck.any():
                if (last.compress(stuck) < 0).any():
                    raise ValueError("the vocabulary lacks a byte of the text")
                back = at.compress(stuck) - self.sizes.take(last.compress(stuck))
                chosen[back] = -1
                at, token, last = at.compress(~stuck), token.compress(~stuck), last.compress(~stuck)
            else:
                back = at[:0]
            untried[at] = self.shorter.take(token)
            fits = self._follows(last, token)
            on, token = at.compress(fits), token.compress(fits)
            chosen[on] = token
            on = on + self.sizes.take(token)
            came[on] = token
            at = np.concatenate([on.compress(text.take(on) != GAP), at.compress(~fits), back])
        taken = chosen >= 0
        before = np.concatenate([[0], np.cumsum(taken)])
        return chosen.compress(taken), before.take(starts + sizes) - before.take(starts)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens spell."""
        return laid_out(self.bytes, self.starts, self.sizes, ids)


class Encoder:
    """A byte-level vocabulary file with its merges compiled."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {i: bytes(map(letters.__getitem__, t)) for t, i in vocab.items() if t not in self.special}
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        self.automaton.add_labels({i: t.encode() for t, i in self.special.items()})
        self.split = regex.compile(SPLIT).findall
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _words(self, text: str) -> list[str]:
        """What the text is split into; a special token stays whole."""
        if not self.at_special or not any(s in text for s in self.special):
            return self.split(text)
        return [w for i, part in enumerate(self.at_special.split(text)) for w in ([part] if i % 2 else self.split(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and how many each text has."""
        found = [self._words(text) for text in texts]
        words = pa.array([w for x in found for w in x], pa.large_string()).dictionary_encode()
        distinct, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        # A special token has one letter's place among the words, and its own number in the end.
        ids, sizes = self.automaton.encode([b"a" if w in self.special else w.encode() for w in distinct])
        starts = np.cumsum(sizes) - sizes
        for i in [i for i, w in enumerate(distinct) if w in self.special]:
            ids[starts[i]] = self.special[distinct[i]]
        before = np.concatenate([[0], np.cumsum(sizes.take(which))])
        return laid_out(ids, starts, sizes, which).astype(np.int32), np.diff(before.take(np.cumsum([0, *map(len, found)])))


@lru_cache(maxsize=2)
def compiled(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file, compiled once in each Python process."""
    return Encoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and ids (array of int) of every document; ``vocabulary`` is a byte-level BPE file."""
    source = keyed_texts(docs, key, text)
    schema = T.StructType([T.StructField("key", source.schema["key"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = compiled(vocabulary)
        for batch in small_slices(batches, most_bytes=4_000_000):
            found, sizes = encoder.encode(batch.column("text").to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([batch.column("key"), ids], names=["key", "ids"])

    return source.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``encoded`` with the text that the token ids spell."""
    schema = T.StructType([f for f in encoded.schema if f.name != into] + [T.StructField(into, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(vocabulary).automaton
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                column = part.column(ids)
                sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
                spelled = _texts(automaton, column.flatten().to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([spelled if n == into else part.column(n) for n in schema.names], names=schema.names)

    return encoded.mapInArrow(decode, schema)


def _texts(automaton: MergeAutomaton, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The texts that ``ids`` spell, of which each has as many as ``sizes`` says."""
    spelled = automaton.decode(ids)
    ends = np.concatenate([[0], np.cumsum(automaton.sizes.take(ids))]).take(np.cumsum([0, *sizes]))
    data = spelled.tobytes()
    return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())

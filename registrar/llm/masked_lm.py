"""Language-model scores by masked pseudo-likelihood.

A small network predicts every token of a document from the tokens on both sides of it, and a
document's score is the sum of the log-probabilities that it gives to the tokens there are. A token
id is written as three digits, each predicted given the ones before, so a prediction needs three
small layers instead of one as wide as the vocabulary. Their biases are token frequencies over the
whole corpus.

Training reads all documents. Each task counts its tokens and trains its own copy of the network on
every position of each of its documents; the copies are then averaged by Spark, in
blocks and in two steps, so that no task or driver holds more than a bounded part of them. What is
gathered grows with the number of tasks, and so with the corpus.

Both steps take texts, or the token ids that ``token_ids`` has stored, so that a text is split only once.

Defined results for odd input: a null or empty text has no tokens, a sum of 0 and a null mean;
repeated rows are scored one by one; an empty table gives an empty result; only the text is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.text_batches import keyed_texts, small_slices, stored
from registrar.llm.word_tokens import WordTokens

BLOCK = 32_768
#: The length of each text, kept beside its ids so that training takes the same steps with either.
TEXT_BYTES = "text_bytes"


@dataclass(frozen=True)
class Network:
    """``reach`` tokens on either side predict the one between them."""

    vocabulary: int = 49_408
    width: int = 16
    reach: int = 3
    rate: float = 0.1
    seed: int = 5


class MaskedModel:
    def __init__(self, how: Network):
        self.how, draw = how, np.random.default_rng(how.seed)
        self.base = math.ceil(how.vocabulary ** (1 / 3))
        # The last row stands for what lies outside a document and stays zero.
        self.shapes = {"tokens": (how.vocabulary + 1, how.width), "places": (2 * how.reach, how.width), "digits": (how.width, 3 * self.base)}
        self.weights = {"tokens": draw.standard_normal(self.shapes["tokens"]).astype(np.float32) * 0.3,
                        "places": np.ones(self.shapes["places"], np.float32), "digits": np.zeros(self.shapes["digits"], np.float32)}
        self.weights["tokens"][-1] = 0
        self.squares = {k: np.full(v.shape[:1] if k == "tokens" else v.shape, 1e-3, np.float32) for k, v in self.weights.items()}
        self.offsets = [o for o in range(-how.reach, how.reach + 1) if o]
        self.blocks = np.eye(3, dtype=np.float32).repeat(self.base, 0)  # sums over each digit's values
        ids, b = np.arange(how.vocabulary), self.base
        self.digits = np.stack([ids // b ** 2, ids // b % b + b, ids % b + 2 * b], 1)
        self.set_counts(np.zeros(how.vocabulary))

    def set_counts(self, counts: np.ndarray) -> None:
        """Biases from token frequencies; every token counts as seen a little."""
        b = self.base
        full = np.zeros(b ** 3)
        full[:self.how.vocabulary] = counts + 0.1
        full = full.reshape(b, b, b)
        share = lambda x: np.log(x / np.maximum(x.sum(-1, keepdims=True), 1e-9) + 1e-12).astype(np.float32)
        # By an id's first two digits: what is known of each digit once the ones before it are.
        self.biases = np.concatenate([np.broadcast_to(share(full.sum((1, 2))), (b * b, b)), share(full.sum(2)).repeat(b, 0),
                                      share(full).reshape(b * b, b)], 1)

    def _digits(self, ids: np.ndarray) -> np.ndarray:
        """Where each id's three digits stand in its row of answers, all rows laid end to end."""
        return self.digits.take(ids, 0) + np.arange(0, len(ids) * 3 * self.base, 3 * self.base)[:, None]

    def _answers(self, hidden: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """For every value of each digit the logarithm of its probability, up to a constant."""
        x = hidden @ self.weights["digits"]
        far = max(x.max(), -x.min()) > 60
        x += self.biases.take(ids // self.base, 0)
        if far:  # exponentials could leave the range of numbers
            by_digit = x.reshape(len(x), 3, self.base)
            by_digit -= by_digit.max(2, keepdims=True)
        return x

    def _mix(self) -> np.ndarray:
        """The weights of the places as a matrix that adds up the tokens around in one product."""
        return np.concatenate([np.diag(p) for p in self.weights["places"]])

    def log_chances(self, padded: np.ndarray) -> np.ndarray:
        """For ids with ``reach`` outside marks at both ends: each token's log-probability."""
        r, out, mix = self.how.reach, [], self._mix()
        for at in range(r, len(padded) - r, 512):
            end = min(at + 512, len(padded) - r)
            near = self.weights["tokens"].take(padded.take(np.arange(at, end)[:, None] + self.offsets), 0)
            ids = np.minimum(padded[at:end], self.how.vocabulary - 1)
            x = self._answers(near.reshape(end - at, -1) @ mix, ids)
            found = x.take(self._digits(ids)).sum(1)
            out.append(found - np.log(np.exp(x, out=x) @ self.blocks).sum(1))
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def learn(self, padded: np.ndarray, at: np.ndarray) -> None:
        """One pass of Adagrad over the positions."""
        w, squares, outside, width = self.weights, self.squares, self.how.vocabulary, self.how.width
        offsets = np.array(self.offsets)
        row, column = np.arange(len(offsets) * width), np.tile(np.arange(width), len(offsets))
        mix = self._mix()
        places = np.arange(len(offsets) * 512)
        bits = len(places).bit_length()
        for start in range(0, len(at), 512):
            here = at[start:start + 512]
            around, ids = padded.take(here[:, None] + offsets).reshape(-1), padded.take(here)
            near = w["tokens"].take(around, 0).reshape(len(ids), -1)
            hidden = near @ mix
            wrong = self._answers(hidden, ids)
            np.exp(wrong, out=wrong)
            wrong *= (1 / (wrong @ self.blocks)) @ self.blocks.T
            wrong.reshape(-1)[self._digits(ids)] -= 1
            to_hidden = wrong @ w["digits"].T
            self._step("digits", hidden.T @ wrong / len(ids))
            self._step("places", (near.T @ to_hidden)[row, column].reshape(-1, width) / len(ids))
            mix[row, column] = w["places"].reshape(-1)
            each = (to_hidden @ mix.T).reshape(-1, width)
            # Each token around is changed once, by the mean over all places where it stands.
            ordered = np.sort((around.astype(np.int64) << bits) + places[:len(around)])
            tokens = ordered >> bits
            first = np.concatenate([[0], np.flatnonzero(tokens[1:] != tokens[:-1]) + 1])
            rows, times = tokens.take(first), np.diff(np.append(first, len(tokens)))
            change = self._means(each.take(ordered & (1 << bits) - 1, 0), first, times)
            change[rows == outside] = 0
            seen = squares["tokens"].take(rows) + np.einsum("rw,rw->r", change, change) / width
            squares["tokens"][rows] = seen
            change *= (self.how.rate / np.sqrt(seen))[:, None]
            w["tokens"][rows] = w["tokens"].take(rows, 0) - change

    @staticmethod
    def _means(x: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Means over groups of rows, by the row where each group starts and the number of its rows."""
        pairs = x.view(np.complex64) if x.shape[1] % 2 == 0 else x  # complex numbers add two columns at a time
        return np.add.reduceat(pairs, first, axis=0).view(np.float32) / times.astype(np.float32)[:, None]

    def _step(self, name: str, change: np.ndarray) -> None:
        self.squares[name] += change ** 2
        self.weights[name] -= (self.how.rate * change / np.sqrt(self.squares[name])).astype(np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[k].reshape(-1) for k in self.shapes])

    def set_flat(self, values: np.ndarray) -> None:
        at = 0
        for k, shape in self.shapes.items():
            self.weights[k] = values[at:at + math.prod(shape)].reshape(shape).astype(np.float32)
            at += math.prod(shape)


class TextReader:
    """Texts to ids, through a tokenizer that drops white space."""

    def __init__(self, tokenizer_file: str, how: Network):
        self.file, self.tokens = tokenizer_file, None
        self.kept = np.dtype("<u2" if how.vocabulary <= 1 << 16 else "<u4")  # how ids are stored
        self.reach, self.outside = how.reach, how.vocabulary

    def ids(self, texts: list[str] | list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has; a text may be given as ids."""
        if texts and isinstance(texts[0], bytes):
            return np.frombuffer(b"".join(texts), self.kept), np.array([len(x) for x in texts]) // self.kept.itemsize
        if self.tokens is None:
            self.tokens = WordTokens(self.file)
        return self.tokens.ids_of_all(texts)

    def padded(self, texts: list[str] | list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' ids with outside marks around each, and where each text starts and ends."""
        ids, sizes = self.ids(texts)
        starts = np.cumsum(sizes + self.reach) - sizes
        padded = np.full(len(ids) + self.reach * (len(texts) + 1), self.outside, np.int32)
        padded[np.arange(len(ids)) + np.repeat(np.arange(1, len(texts) + 1) * self.reach, sizes)] = ids
        return padded, starts, starts + sizes


def token_ids(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", how: Network = Network()) -> DataFrame:
    """``docs`` with the key and, in place of the text, its token ids (binary), worked out and stored once."""
    source = keyed_texts(docs, key, text)
    schema = T.StructType([source.schema["key"], T.StructField("text", T.BinaryType()), T.StructField(TEXT_BYTES, T.IntegerType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TextReader(tokenizer_file, how)
        for batch in small_slices(batches, most_bytes=4_000_000):
            ids, sizes = reader.ids(batch.column("text").to_pylist())
            ends = pa.array(np.cumsum([0, *sizes]) * reader.kept.itemsize, pa.int32())
            found = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, ends.buffers()[1], pa.py_buffer(ids.astype(reader.kept).tobytes())])
            lengths = pc.binary_length(batch.column("text")).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("key"), found, lengths], names=schema.names)

    return stored(source.mapInArrow(split, schema), "token-ids").withColumnsRenamed({"key": key, "text": text})


def _summed(parts: DataFrame, by: list[str]) -> DataFrame:
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float64) for x in rows["total"])
        return pd.DataFrame([[*(rows[c].iloc[0] for c in by), total.tobytes()]], columns=[*by, "total"])
    return parts.groupBy(*by).applyInPandas(add, ", ".join(f"{c} int" for c in by) + ", total binary")


def train_masked_model(docs: DataFrame, tokenizer_file: str, text: str = "text", how: Network = Network()) -> MaskedModel:
    found = F.coalesce(text, F.lit("").cast(docs.schema[text].dataType))
    source = docs.select(found.alias("text"), (F.col(TEXT_BYTES) if TEXT_BYTES in docs.columns else F.octet_length(found)).alias("size"))
    groups = max(1, math.isqrt(source.rdd.getNumPartitions()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, reader = MaskedModel(how), TextReader(tokenizer_file, how)
        counts, learned, seen = np.zeros(how.vocabulary), 0, 0
        for batch in small_slices(batches, most_bytes=2_000_000, sizes="size"):
            ids, starts, _ = reader.padded(batch.column("text").to_pylist())
            counts += np.bincount(ids, minlength=how.vocabulary + 1)[:-1]
            model.set_counts(counts)
            at = np.flatnonzero(ids < how.vocabulary)
            seen += len(starts)
            learned += len(at)
            model.learn(ids, np.random.default_rng(seen).permutation(at))
        if learned:
            values = np.concatenate([[learned], counts, model.flat().astype(np.float64) * learned])
            blocks = [values[i:i + BLOCK].tobytes() for i in range(0, len(values), BLOCK)]
            group = TaskContext.get().partitionId() % groups
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([group] * len(blocks), pa.int32()),
                                              pa.array(blocks, pa.binary())], names=["block", "part", "total"])

    learned = source.mapInArrow(learn, "block int, part int, total binary")
    blocks = _summed(_summed(learned, ["block", "part"]).drop("part"), ["block"]).collect()
    model = MaskedModel(how)
    if blocks:
        values = np.concatenate([np.frombuffer(r.total) for r in sorted(blocks, key=lambda r: r.block)])
        model.set_counts(values[1:how.vocabulary + 1])
        model.set_flat(values[how.vocabulary + 1:] / values[0])
    return model


def score_documents(docs: DataFrame, model: MaskedModel, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_tokens, log_likelihood (the sum over all tokens) and mean_log_likelihood."""
    source = keyed_texts(docs, key, text)
    schema = T.StructType([T.StructField("key", source.schema["key"].dataType), *T.StructType.fromDDL(
        "n_tokens long, log_likelihood double, mean_log_likelihood double")])
    shared = source.sparkSession.sparkContext.broadcast(model)  # of one size, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, reader = shared.value, TextReader(tokenizer_file, shared.value.how)
        for batch in small_slices(batches, most_bytes=1_000_000):
            ids, starts, ends = reader.padded(batch.column("text").to_pylist())
            sums = np.concatenate([[0.0], np.cumsum(np.where(ids[own.how.reach:-own.how.reach] < own.how.vocabulary, own.log_chances(ids), 0), dtype=np.float64)])
            total, n = sums[ends - own.how.reach] - sums[starts - own.how.reach], ends - starts
            mean = pa.array(total / np.maximum(n, 1), pa.float64(), mask=n == 0)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int64()), pa.array(total, pa.float64()), mean], names=schema.names)

    return source.mapInArrow(score, schema).withColumnRenamed("key", key)

"""A byte-level convolutional network that judges the quality of whole documents.

A document's bytes are looked up as learned vectors. Learned filters run over windows of bytes, and
overlapping chunks of windows, which cover the whole document, keep each filter's mean and largest
answer. A second layer of filters reads the chunks; each one's largest answer anywhere in the
document is kept (max-pooling), and those combine into one probability. Training is plain numpy on a
bounded sample of labelled rows; scoring runs over all documents in Arrow batches.

Defined results for odd input: a null or empty text is scored as a text of padding alone; repeated
rows are scored one by one; an empty table gives an empty result; only the text is read.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.text_batches import keyed_texts, small_slices

#: Bytes between windows, windows between chunks. A window spans two steps, and so does a chunk.
STEP, HOP = 4, 16
BLOCK = STEP * HOP
#: Blocks of a document that are scored at once.
PART = 4096


@dataclass(frozen=True)
class Training:
    """``rows`` and ``total_bytes`` bound the labelled sample. Of a text over ``longest`` bytes it holds a part
    of that length from anywhere in the text."""

    rows: int = 6000
    longest: int = 1_000_000
    total_bytes: int = 120_000_000
    passes: int = 6
    batch: int = 32
    rate: float = 0.004
    width: int = 8
    filters: int = 24
    patterns: int = 32
    seed: int = 7


class QualityNetwork:
    def __init__(self, how: Training = Training()):
        draw = np.random.default_rng(how.seed)
        w, f, p = how.width, how.filters, how.patterns
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"bytes": draw.standard_normal((256, w)).astype(np.float32) * 0.5, "filters": normal(2 * STEP * w, f),
                        "filter_bias": np.zeros(f, np.float32), "patterns": normal(2 * f, p),
                        "pattern_bias": np.zeros(p, np.float32), "out": normal(p, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}

    def _forward(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        w = self.weights
        blocks = np.array([len(t) // BLOCK + 1 for t in texts])
        raw = np.frombuffer(b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks)), np.uint8)
        steps = w["bytes"][raw].reshape(len(raw) // STEP, -1)
        windows = np.concatenate([steps, np.roll(steps, -1, 0)], axis=1)  # each step and the next one
        last = np.cumsum(blocks) * HOP - 1  # a document's last step stands beside itself
        windows[last, steps.shape[1]:] = steps[last]
        answers = np.maximum(windows @ w["filters"] + w["filter_bias"], 0)
        by_block = answers.reshape(-1, HOP, answers.shape[1])
        means, tops = by_block.mean(1), by_block.max(1)
        starts = np.concatenate([[0], np.cumsum(blocks)[:-1]])
        later = np.minimum(np.arange(len(means)) + 1, np.repeat(starts + blocks - 1, blocks))
        chunks = np.concatenate([(means + means[later]) / 2, np.maximum(tops, tops[later])], axis=1)
        found = np.maximum(chunks @ w["patterns"] + w["pattern_bias"], 0)
        pooled = np.maximum.reduceat(found, starts)
        score = self._probability(pooled)
        return {"raw": raw, "windows": windows, "answers": answers, "by_block": by_block, "tops": tops, "later": later,
                "chunks": chunks, "found": found, "pooled": pooled, "starts": starts, "blocks": blocks,
                "last": last, "score": score}

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(pooled @ self.weights["out"] + self.weights["out_bias"][0]).astype(np.float64)))

    def _pooled_in_parts(self, text: bytes) -> np.ndarray:
        """What a whole text gives, in memory for a part: a chunk needs no more than the two blocks behind it."""
        blocks, best = len(text) // BLOCK + 1, []
        for at in range(0, blocks, PART):
            if at + PART < blocks:
                best.append(self._forward([text[at * BLOCK:(at + PART + 2) * BLOCK]])["found"][:PART].max(0))
            else:
                best.append(self._forward([text[at * BLOCK:]])["pooled"][0])
        return np.max(best, axis=0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if sum(map(len, texts)) < PART * BLOCK:
            return self._forward(texts)["score"]
        return self._probability(np.stack([self._pooled_in_parts(t) for t in texts]))

    def _gradients(self, x: dict[str, np.ndarray], wrong: np.ndarray) -> dict[str, np.ndarray]:
        """``wrong``: the loss by each document's logit."""
        w, f = self.weights, self.weights["filters"].shape[1]
        best = [s + x["found"][s:s + n].argmax(0) for s, n in zip(x["starts"], x["blocks"])]
        to_found = np.zeros_like(x["found"])
        for chunk, doc_wrong, pooled in zip(best, wrong, x["pooled"]):
            np.add.at(to_found, (chunk, np.arange(len(chunk))), doc_wrong * w["out"] * (pooled > 0))
        to_chunks = to_found @ w["patterns"].T
        to_means, to_tops = np.zeros_like(x["tops"]), np.zeros_like(x["tops"])
        to_means += to_chunks[:, :f] / 2
        np.add.at(to_means, x["later"], to_chunks[:, :f] / 2)
        own = x["tops"] >= x["tops"][x["later"]]
        to_tops += to_chunks[:, f:] * own
        np.add.at(to_tops, x["later"], to_chunks[:, f:] * ~own)
        top = x["by_block"] == x["tops"][:, None]
        to_answers = ((to_means / HOP)[:, None] + (to_tops / top.sum(1))[:, None] * top).reshape(x["answers"].shape)
        to_answers *= x["answers"] > 0
        to_windows = to_answers @ w["filters"].T
        half = to_windows.shape[1] // 2
        to_steps, to_next = to_windows[:, :half].copy(), to_windows[:, half:]
        to_steps[x["last"]] += to_next[x["last"]]
        to_next[x["last"]] = 0
        to_steps[1:] += to_next[:-1]
        to_bytes = to_steps.reshape(len(x["raw"]), -1)
        return {"bytes": np.stack([np.bincount(x["raw"], c, 256) for c in to_bytes.T], 1), "filters": x["windows"].T @ to_answers,
                "filter_bias": to_answers.sum(0), "patterns": x["chunks"].T @ to_found, "pattern_bias": to_found.sum(0),
                "out": x["pooled"].T @ wrong, "out_bias": np.array([wrong.sum()])}

    def _batch_gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss. Long texts are read a few at a time, so that a batch of them needs no more memory."""
        cuts, total = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // 250_000)) + 1, {}
        for rows in np.split(np.arange(len(texts)), cuts):
            x = self._forward([texts[i] for i in rows])
            found = self._gradients(x, ((x["score"] - labels[rows]) / len(texts)).astype(np.float32))
            total = {k: total[k] + g if total else g for k, g in found.items()}
        return total

    @classmethod
    def trained(cls, texts: list[bytes], labels: np.ndarray, how: Training = Training()) -> "QualityNetwork":
        """Adam on the logistic loss. With one class only, the score is that class for any text."""
        net = cls(how)
        if len(set(labels.tolist())) < 2:
            net.weights["out"][:] = 0
            net.weights["out_bias"][0] = 9.0 if len(labels) == 0 or labels[0] else -9.0
            return net
        draw = np.random.default_rng(how.seed)
        first = {k: np.zeros_like(v) for k, v in net.weights.items()}
        second = {k: np.zeros_like(v) for k, v in net.weights.items()}
        passes = max(how.passes, -(-600 * how.batch // len(texts)))  # small samples are read more often
        total, step = passes * -(-len(texts) // how.batch), 0
        for _ in range(passes):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), how.batch):
                rows = order[at:at + how.batch]
                step += 1
                rate = how.rate * (1 - (step - 1) / total)
                for k, g in net._batch_gradients([texts[i] for i in rows], labels[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    net.weights[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return net


def labelled_sample(docs: DataFrame, labels: DataFrame, how: Training = Training(), key: str = "doc_id", text: str = "text",
                    label: str = "quality") -> DataFrame:
    """text and label of documents to learn from: all that ``labels`` names, or an even share of them, chosen by a
    hash of the key, if they are more than ``how.rows`` or about ``how.total_bytes``. Only chosen texts are read
    further than their length, and none is shuffled."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias(label)).filter(F.col(label).isin(0, 1))
    rows = known.count()
    size = docs.agg(F.avg(F.octet_length(text))).first()[0] or 1.0
    share = int(1_000_000 * min(1.0, how.rows / max(1, rows), how.total_bytes / (size * max(1, rows))))
    chosen = known.filter(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < share).limit(2 * how.rows)
    # At most twice ``how.rows`` small rows, whatever the corpus.
    return docs.select(F.col(key).alias("_key"), text).join(F.broadcast(chosen), "_key").select(text, label)


def train_quality_network(sample: DataFrame, text: str = "text", label: str = "quality", how: Training = Training()) -> QualityNetwork:
    """A network trained on all of ``sample``, which comes to the driver (see ``labelled_sample``): a text and a
    label (1 good, 0 bad; rows with another one are left out)."""
    body = F.encode(F.coalesce(text, F.lit("")), "utf-8")
    start = F.pmod(F.xxhash64(text), F.greatest(F.octet_length(body) - how.longest, F.lit(0)) + 1).cast("int")
    rows = (sample.select(F.substring(body, start + 1, F.lit(how.longest)).alias("text"), F.col(label).cast("int").alias("label"))
            .filter(F.col("label").isin(0, 1)).toPandas().sort_values(["text", "label"], ignore_index=True))
    return QualityNetwork.trained([bytes(x) for x in rows["text"]], rows["label"].to_numpy(np.float64), how)


def score_documents(docs: DataFrame, net: QualityNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and score (0 to 1, higher: better) of every row."""
    return with_score(keyed_texts(docs, key, text), net, "score").select(F.col("key").alias(key), "score")


def with_score(docs: DataFrame, net: QualityNetwork, into: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with a column ``into``: the score of its text."""
    schema = T.StructType([*docs.schema, T.StructField(into, T.DoubleType())])
    packed = pickle.dumps(net.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = QualityNetwork()
        own.weights = pickle.loads(packed)
        for batch in small_slices(batches, text, 250_000):
            scores = own.score([(x or "").encode() for x in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)

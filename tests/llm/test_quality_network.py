"""The quality network on held-out rows, and its gradients. Junk texts are made up."""

from __future__ import annotations

import numpy as np

from registrar.llm.quality_network import BLOCK, PART, QualityNetwork, Training, labelled_sample, score_documents, train_quality_network
from tests.conftest import sf_dir


def test_gradients_match_finite_differences():
    net = QualityNetwork(Training(filters=5, patterns=4))
    draw = np.random.default_rng(8)
    texts, labels = [draw.integers(32, 120, n, np.uint8).tobytes() for n in (280, 240, 3)], np.array([1.0, 0, 1])
    assert np.allclose(net.score(texts), [net.score([t])[0] for t in texts])
    loss = lambda: -np.sum(np.log(np.where(labels == 1, s := net.score(texts), 1 - s)))
    x = net._forward(texts)
    found = net._gradients(x, (x["score"] - labels).astype(np.float32))
    for name in ("out", "patterns", "filters", "filter_bias", "bytes"):
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        old, step = net.weights[name][at], 1e-3
        net.weights[name][at] = old + step
        up = loss()
        net.weights[name][at] = old - step
        slope = (up - loss()) / (2 * step)
        net.weights[name][at] = old
        assert abs(slope - found[name][at]) < 0.05 * abs(slope) + 1e-3, name


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet").selectExpr("doc_id", "text", "1 as score")
    labelled = docs.join(spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet"), "doc_id")
    how = Training(rows=1500, passes=4)
    sample = labelled_sample(docs, labelled.filter("doc_id % 3 != 0").select("doc_id", "quality"), how)
    assert 1200 < sample.count() < 1800
    net = train_quality_network(sample, how=how)
    held_out = labelled.filter("doc_id % 3 = 0")
    quality = {r.doc_id: r.quality for r in held_out.select("doc_id", "quality").collect()}
    scores = {r.doc_id: r.score for r in score_documents(held_out, net).collect()}
    assert np.mean([(scores[k] >= 0.5) == q for k, q in quality.items()]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "é" * 300_000), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_documents(odd, net).collect()) and score_documents(odd, net).count() == 4
    assert score_documents(odd.limit(0), net).count() == 0


def test_one_class_gives_that_class(spark):
    rows = spark.createDataFrame([("a", 1), (None, 1), ("b", None)], "text string, quality int")
    assert train_quality_network(rows).score([b"x"])[0] > 0.5
    assert train_quality_network(rows.limit(0)).score([b"x"])[0] > 0.5


def test_long_texts_are_learned_from(spark):
    draw = np.random.default_rng(4)
    text = lambda words: " ".join(draw.choice(words, 4500))
    good, bad = ["river", "stone", "house", "tree"], ["$$$!", "BUY!", "##WIN", "NOW!!"]
    rows = spark.createDataFrame([(text(good if i % 2 else bad), i % 2) for i in range(12)], "text string, quality int")
    net = train_quality_network(rows, how=Training(batch=2))
    assert net.score([text(bad).encode()])[0] < 0.5 < net.score([text(good).encode()])[0]


def test_very_long_texts_are_scored_in_parts():
    net, draw = QualityNetwork(), np.random.default_rng(2)
    for size in (PART * BLOCK - 1, PART * BLOCK, 2 * PART * BLOCK + 7, 3 * PART * BLOCK - BLOCK):
        text = draw.integers(32, 120, size, np.uint8).tobytes()
        assert np.allclose(net.score([text, b"short"]), net._forward([text, b"short"])["score"])

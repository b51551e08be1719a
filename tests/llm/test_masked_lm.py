"""The masked model: probabilities, scores token by token, and what training teaches it."""

from __future__ import annotations

import os
import random

import numpy as np

from registrar.llm.masked_lm import MaskedModel, Network, TextReader, score_documents, token_ids, train_masked_model
from tests.conftest import sf_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chances_of_all_tokens_sum_to_one():
    how = Network(vocabulary=50, width=4, reach=2)
    model, draw = MaskedModel(how), np.random.default_rng(0)
    model.weights["digits"] = draw.standard_normal(model.shapes["digits"]).astype(np.float32)
    model.set_counts(draw.integers(0, 90, 50))
    total = 0.0
    for token in range(50):
        ids = np.array([50, 50, 3, 7, token, 9, 50, 50], np.int32)
        total += np.exp(model.log_chances(ids)[2])
    assert abs(total - 1) < 1e-3


def orderly(draw, n=250):
    """Words that each leave two choices for the next one."""
    words, out = "red blue tree house river stone cloud bird fish road lamp door glass paper green moon".split(), [0]
    for _ in range(n):
        out.append((out[-1] * 3 + draw.choice((1, 2))) % len(words))
    return " ".join(words[i] for i in out)


def test_training_reads_every_position(spark):
    draw = random.Random(3)
    texts = [orderly(draw, 60), "red", "blue tree", "", orderly(draw, 10), "moon"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    want = MaskedModel(Network())
    ids, starts, ends = TextReader(FILE, want.how).padded(texts)
    want.set_counts(np.bincount(ids, minlength=want.how.vocabulary + 1)[:-1])
    at = np.concatenate([np.arange(s, e) for s, e in zip(starts, ends)])
    want.learn(ids, np.random.default_rng(len(texts)).permutation(at))
    assert np.allclose(train_masked_model(docs, FILE).flat(), want.flat(), atol=1e-5)


def test_documents_score_above_their_shuffled_words(spark):
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, orderly(draw), 1) for i in range(500)], "doc_id long, text string, n_tokens int")
    model = train_masked_model(docs.filter("doc_id % 5 != 0"), FILE)
    held_out = docs.filter("doc_id % 5 = 0").collect()
    draw = random.Random(1)
    rows = [(r.doc_id, r.text) for r in held_out] + [(-1 - r.doc_id, " ".join(draw.sample(w := r.text.split(), len(w)))) for r in held_out]
    rows += [(10 ** 9, None), (10 ** 9 + 1, ""), (10 ** 9 + 2, "zq")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(table, model, FILE).collect()}
    assert np.mean([got[r.doc_id].log_likelihood > got[-1 - r.doc_id].log_likelihood for r in held_out]) > 0.95
    assert (got[10 ** 9].n_tokens, got[10 ** 9].log_likelihood, got[10 ** 9].mean_log_likelihood) == (0, 0.0, None)
    text = held_out[0].text
    ids, _, _ = TextReader(FILE, model.how).padded([text])
    r = model.how.reach
    each = [model.log_chances(ids[i - r:i + r + 1])[0] for i in range(r, len(ids) - r)]
    assert abs(sum(each) - got[held_out[0].doc_id].log_likelihood) < 1e-2 * len(each) ** 0.5
    assert score_documents(docs.limit(0), train_masked_model(docs.limit(0), FILE), FILE).count() == 0


def test_stored_ids_give_the_scores_of_their_texts(spark):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").select("doc_id", "text")
    ids = token_ids(docs, FILE)
    model = train_masked_model(ids.coalesce(1), FILE)
    assert np.allclose(model.flat(), train_masked_model(docs.coalesce(1), FILE).flat(), atol=1e-5)
    want, got = ({(r.doc_id, r.n_tokens, round(r.log_likelihood, 2)) for r in score_documents(x, model, FILE).collect()} for x in (docs, ids))
    assert got == want and ids.count() == docs.count()

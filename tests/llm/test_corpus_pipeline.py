"""The corpus pipeline over stored and built documents. Personal data and junk here are made up."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, keep_one_of_each_group, run
from tests.conftest import sf_dir


def prose(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["the", "er", "on", "an", "re", "he", "in", "ed"], k=draw.randint(1, 3))) for _ in range(n)) + "."


def test_each_stage_takes_effect_and_keeps_the_columns(spark):
    folder = sf_dir("sf0.01")
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(1, prose(1), "en", "a", 9), (2, prose(1) + " more", "en", "a", 9), (2, prose(1) + " more", "en", "a", 9), (None, prose(3), None, None, None),
            (4, None, "en", "a", 0), (5, "BUY!! NOW!! " * 60, "en", "a", 9), (6, prose(6) + " write to ann@mail.example.com", "en", "a", 9)]
    docs = spark.createDataFrame(rows, stored.schema)
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == stored.schema.names
        docs = spark.createDataFrame(docs.collect(), stored.schema)
    left = {r.doc_id: r for r in docs.collect()}
    assert left.keys() == {1, None, 6} and docs.count() == 3
    assert left[1].text == prose(1) and left[1].n_chars == len(prose(1)) and left[6].text == prose(6) + " write to [EMAIL]"
    packed = STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {1, None, 6}
    for _, stage in STAGES:
        assert stage(spark, stored.limit(0), folder).count() == 0


def test_copies_without_an_id_go(spark):
    rows = [(None, prose(1)), (7, prose(1)), (None, prose(1) + " more"), (9, prose(1)), (None, prose(2)), (None, prose(2)), (None, ""), (None, ""), (3, prose(3)), (3, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(7, prose(1)), (None, prose(2)), (None, ""), (None, ""), (3, prose(3))], key=str)


def test_other_columns_stay_as_they_are(spark):
    names = ["judged", "clean", "score", "row", "spans", "redacted", "kept", "key"]
    docs = spark.createDataFrame([(1, prose(1), *names), (2, prose(2), *names)], ["doc_id", "text", *names])
    for _, stage in STAGES[:-1]:
        rows = stage(spark, docs, sf_dir("sf0.001")).collect()
        assert rows and all(tuple(r)[2:] == tuple(names) for r in rows)
    assert STAGES[-1][1](spark, docs, "").count() == 2


def test_whole_run(spark):
    assert run(spark, sf_dir("sf0.001")).count() > 50

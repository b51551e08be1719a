"""Jobs over the text tables: each takes a session and the folder holding ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import (bpe_automaton, first_fit, masked_lm, near_duplicates, nearest, packing, personal_data, quality_network,
                           quality_rules, url_filter)

#: Host, path, verdict: the site policy of the crawl.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return quality_rules.clean_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site policy lets each crawled page in, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data lies in every document: counts by kind and positions."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    placed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(placed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
                        placed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4,096: where every piece lies."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by the byte-level vocabulary and decoded again, as digests."""
    file = _vocabulary("byte_bpe_50k.json")
    encoded = bpe_automaton.encode_documents(read_table(spark, data_dir, "documents"), file)
    return bpe_automaton.decode_documents(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, by a network trained on labelled documents outside the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = quality_network.train_quality_network(quality_training_rows(docs, labels))
    return quality_network.score_documents(docs, net).select(
        "doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def quality_training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and quality of a sample of the labelled documents that a model may learn from."""
    return quality_network.labelled_sample(docs, labels.filter(~_held_out("doc_id")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, 20)


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts each document's tokens."""
    file = _vocabulary("word_bpe_49k.json")
    docs = masked_lm.token_ids(read_table(spark, data_dir, "documents"), file)
    return masked_lm.score_documents(docs, masked_lm.train_masked_model(docs, file), file)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def sequences_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 1,024, or of a smaller power of two: where every piece lies."""
    packed = first_fit.pack_documents(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before kept, and the folder of the stored
tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import near_duplicates, packing, personal_data, quality_network, quality_rules
from registrar.llm.jobs import quality_training_rows, read_table
from registrar.llm.text_batches import stored


def _free(docs: DataFrame, name: str) -> str:
    """``name``, longer if need be, so that no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its text replaced by another column, its length brought up to date, and no
    column more than before."""
    columns = [F.col(text).alias("text") if c == "text" else
               F.coalesce(F.char_length(text), F.lit(0)).cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
               for c in docs.columns if c != text]
    return docs.select(*columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them. Null and empty texts
    have too few words and go; repeated rows are judged one by one."""
    judged, text = _free(docs, "judged"), _free(docs, "clean")
    kept = quality_rules.with_verdict(docs, into=judged).filter(F.col(judged)["kept"])
    return _with_text(kept.withColumn(text, F.col(judged)["clean_text"]).drop(judged), text)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network holds for good. Null and empty texts are scored like any
    other, repeated rows one by one."""
    sample = quality_training_rows(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    score = _free(docs, "score")
    return quality_network.with_score(docs, quality_network.train_quality_network(sample), score).filter(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, once; one without a
    doc_id only if no other is in the group. Documents without words are no duplicates."""
    row = _free(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(numbered.select(row, "text"), key=row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    chosen = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    # Repeated rows without words are left to drop; those without a doc_id can't be told to be repeats.
    return (numbered.join(chosen, row, "left_semi").withColumn(row, F.when(F.col("doc_id").isNull(), F.col(row)))
            .dropDuplicates(["doc_id", "text", row]).select(*docs.columns))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind. Null texts stay null; repeated rows stay."""
    spans, text = _free(docs, "spans"), _free(docs, "redacted")
    found = personal_data.find_personal_data(docs, into=spans)
    return _with_text(found.withColumn(text, personal_data.redacted(F.col("text"), F.col(spans))).drop(spans), text)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4,096. A null or empty text is an end token alone;
    repeated rows are packed one by one."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", clean_lines), ("quality classifier", keep_good), ("n-gram Jaccard join", keep_one_of_each_group),
          ("personal data", redact), ("best-fit packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

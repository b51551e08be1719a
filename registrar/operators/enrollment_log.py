"""Apply a change log to the graded enrollments, without admission rules.

Inserts always add their row. An update or delete needs a stored row equal to
its before-image in all five fields (trailing blanks ignored); it removes one such
row (an update then adds its new row), else it is skipped. Whether a change
applies depends on earlier applied changes to the same row value, so updates and deletes
are resolved with the fixed point of ``ordered`` keyed by row value. Stored and inserted rows take
no part in its rounds: how many of them came before a change is counted once. The result is
the net count of every row value, expanded back to rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions import trimmed
from registrar.operators.ordered import SEQ, prior_value, reliable_checkpoint, release, settle
from registrar.sources import dedupe_requests

ROW = ["student_id", "course_id", "session", "semester", "grade"]


def _fields(prefix: str | None) -> list[Column]:
    out = []
    for c in ROW:
        col = F.col(c) if prefix is None else F.col(prefix).getField(c)
        out.append(trimmed(col).alias(c) if c in ("student_id", "course_id", "session") else col.alias(c))
    return out


def change_log(req: DataFrame, *ops: str) -> DataFrame:
    """(request_seq, op, new, old): distinct changes with trimmed row values; ``old`` is null without a before-image."""
    return (dedupe_requests(req, *(ops or ("insert", "update", "delete")))
            .select(SEQ, "op", F.struct(*_fields(None)).alias("new"),
                    F.when(F.col("old").isNotNull(), F.struct(*_fields("old"))).alias("old")))


def _moves(applied: DataFrame) -> DataFrame:
    """(value, request_seq, n): the rows that updates and deletes add (1) and remove (-1)."""
    return (applied.filter("op = 'update'").select(F.col("new").alias("value"), SEQ, F.lit(1).alias("n"))
            .unionByName(applied.select(F.col("old").alias("value"), SEQ, F.lit(-1).alias("n"))))


def _counted(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` by value and request; copies of a request count once, stored rows (of no request) each."""
    return rows.groupBy("value", SEQ, *by).agg(F.count(F.lit(1)).alias("copies"))


def apply_enrollment_changes(spark: SparkSession, rows: DataFrame, req: DataFrame) -> DataFrame:
    """The enrollment rows after applying the log in request_seq order."""
    added = (rows.select(F.struct(*ROW).alias("value"), F.lit(None).cast("bigint").alias(SEQ))
             .unionByName(req.filter("op = 'insert'").select(F.struct(*_fields(None)).alias("value"), SEQ)))
    changes = reliable_checkpoint(spark, change_log(req, "update", "delete").filter("old is not null"))
    once = F.when(F.col(SEQ).isNull(), F.col("copies")).otherwise(1)
    named = _counted(added.join(changes.select(F.col("old").alias("value")), "value", "left_semi")).withColumn("n", once)
    base = prior_value(changes, "old", named, "value", "n", "held", F.sum).fillna(0, ["held"])

    def step(cur: DataFrame) -> DataFrame:
        moved = prior_value(cur, "old", _moves(cur.filter("accepted")), "value", "n", "moved", F.sum)
        return moved.withColumn("accepted", F.col("held") + F.coalesce("moved", F.lit(0)) > 0).drop("moved")

    settled, _ = settle(spark, base, F.col("held") > 0, step, label="apply_enrollment_changes")
    release(spark, changes)
    # All that concerns one value meets once, for both counts.
    parts = added.withColumn("n", F.lit(1)).unionByName(_moves(settled.filter("accepted"))).repartition("value")
    net = _counted(parts, "n").groupBy("value").agg(F.sum(once * F.col("n")).alias("n")).filter("n > 0")
    return net.select(F.explode(F.array_repeat("value", F.col("n").cast("int"))).alias("r")).select("r.*")

"""Exam slots: no student sits two exams at once, and no exam could be held earlier.

Courses that share a student clash. Every course has a priority: more clashes first, then a hash. A course
takes the first slot that no clashing course of higher priority has; all courses whose higher ones are
placed do so at once. A slot then never changes, and each round only hands on what was placed in the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators.ordered import release, reliable_checkpoint
from registrar.sources import Tables

COURSE = ["session", "semester", "course_id"]


def exams(t: Tables) -> DataFrame:
    """session, semester, course_id, students."""
    return (t.student_courses.groupBy(*COURSE).agg(F.count_distinct("student_id").alias("students")))


def clashes(t: Tables) -> DataFrame:
    """Both directions of every pair of courses that share a student in a term: course_id and other.

    A student's courses of one term are few, so the pairs are about as many as the enrollments.
    """
    held = (t.student_courses.groupBy("student_id", "session", "semester").agg(F.collect_set("course_id").alias("held"))
            .filter(F.size("held") > 1))
    return (held.select("session", "semester", "held", F.explode("held").alias("course_id"))
            .select(*COURSE, F.explode("held").alias("other")).filter("course_id <> other").distinct())


def exam_timetable(spark: SparkSession, t: Tables) -> DataFrame:
    """session, semester, course_id, students, clashes and slot (from 1, for each term)."""
    pairs = reliable_checkpoint(spark, clashes(t))
    counts = pairs.groupBy(*COURSE).agg(F.count("*").alias("clashes"))
    nodes = exams(t).join(counts, COURSE, "left").withColumn("clashes", F.coalesce("clashes", F.lit(0).cast("long")))
    nodes = reliable_checkpoint(spark, nodes.withColumn("exam", F.xxhash64(*COURSE)))
    rank = lambda: F.struct(F.col("clashes").alias("clashes"), F.col("exam").alias("hash"), F.col("course_id").alias("id"))
    ranks = nodes.select(*COURSE, rank().alias("rank"))
    others = ranks.select("session", "semester", F.col("course_id").alias("other"), F.col("rank").alias("other_rank"))
    later = reliable_checkpoint(spark, pairs.join(ranks, COURSE).join(others, ["session", "semester", "other"])
                                .filter("rank > other_rank").select(*COURSE, "other"))
    waiting = later.groupBy("session", "semester", F.col("other").alias("course_id")).agg(F.count("*").alias("waiting"))
    free = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("taken") + 1), "taken"))
    cur = reliable_checkpoint(spark, nodes.join(waiting, COURSE, "left").select(
        *nodes.columns, F.coalesce("waiting", F.lit(0).cast("long")).alias("waiting"),
        F.array().cast("array<int>").alias("taken"), F.lit(None).cast("int").alias("slot")))
    while not cur.filter("slot is null").isEmpty():
        ready = F.col("slot").isNull() & (F.col("waiting") == 0)
        placed = cur.filter(ready).select(*COURSE, free.alias("placed"))
        told = (later.join(placed, COURSE).groupBy("session", "semester", F.col("other").alias("course_id"))
                .agg(F.count("*").alias("settled"), F.collect_set("placed").alias("slots")))
        following = reliable_checkpoint(spark, cur.join(told, COURSE, "left").select(
            *nodes.columns, (F.col("waiting") - F.coalesce("settled", F.lit(0))).alias("waiting"),
            F.when(F.col("slots").isNull(), F.col("taken")).otherwise(F.array_union("taken", "slots")).alias("taken"),
            F.when(ready, free).otherwise(F.col("slot")).alias("slot")))
        release(spark, cur)
        cur = following
    return cur.select(*COURSE, "students", "clashes", "slot")

"""Student-ID lineage: follow the transfer log from every replaced ID to the current one.

Chains are resolved by pointer doubling: each round replaces a row's pointer by
its target's pointer and adds the target's hop count, so a chain of length L
settles in about log2(L) rounds of one self-join each. A branch (an ID starting
two different links) or a cycle yields null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators.ordered import reliable_checkpoint
from registrar.sources import Tables


def student_id_lineage(spark: SparkSession, t: Tables) -> DataFrame:
    links = (t.student_dept_change.select(F.col("old_student_id").alias("id"), F.col("new_student_id").alias("nxt"))
             .filter(F.col("id").isNotNull() & F.col("nxt").isNotNull()).distinct())
    n_links = links.count()
    out_deg = links.groupBy("id").agg(F.count(F.lit(1)).alias("deg"), F.first("nxt").alias("nxt"))
    starts = out_deg.select(F.col("id").alias("nxt"), F.lit(True).alias("_is_start"), F.col("deg").alias("_deg"))
    # state: id -> (cur, hops, done, bad); done when cur starts no link
    state = (out_deg.join(starts, "nxt", "left")
             .select("id", F.col("nxt").alias("cur"), F.lit(1).alias("hops"),
                     F.col("_is_start").isNull().alias("done"),
                     (F.col("deg") > 1).alias("bad")))
    state = reliable_checkpoint(spark, state)
    while state.filter(~F.col("done") & ~F.col("bad")).limit(1).count() > 0:
        target = state.select(F.col("id").alias("cur"), F.col("cur").alias("t_cur"), F.col("hops").alias("t_hops"),
                              F.col("done").alias("t_done"), F.col("bad").alias("t_bad"))
        moving = ~F.col("done") & ~F.col("bad")
        nxt = (state.join(target, "cur", "left")
               .select("id",
                       F.when(moving, F.col("t_cur")).otherwise(F.col("cur")).alias("cur"),
                       F.when(moving, F.col("hops") + F.col("t_hops")).otherwise(F.col("hops")).alias("hops"),
                       F.when(moving, F.col("t_done")).otherwise(F.col("done")).alias("done"),
                       (F.col("bad") | (moving & F.coalesce("t_bad", F.lit(False)))).alias("bad")))
        nxt = nxt.withColumn("bad", F.col("bad") | (F.col("hops") > n_links))
        state = reliable_checkpoint(spark, nxt)
    students = t.student.select(F.col("student_id").alias("current_id")).distinct().withColumn("_in", F.lit(True))
    return (state.select(F.col("id").alias("old_id"),
                         F.when(~F.col("bad"), F.col("cur")).alias("current_id"),
                         F.when(~F.col("bad"), F.col("hops")).cast("int").alias("hops"))
            .join(students, "current_id", "left")
            .select("old_id", "current_id", "hops", F.coalesce("_in", F.lit(False)).alias("in_student")))

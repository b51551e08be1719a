"""Ordered offering changes: new offerings and cancellations.

New offerings couple through each professor's session load and through the
offering key; cancellations through the offering key and through the balances
of the students whose enrollments they remove. Both resolve with the fixed point
of ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions import fails
from registrar.operators import offering_checks as oc
from registrar.operators.enrollment_checks import course_lookup
from registrar.operators.ordered import prior_sum, reliable_checkpoint, settle
from registrar.sources import Tables

OFFER_KEY = oc.OFFER_KEY
OFFER_COLUMNS = ["course_id", "session", "semester", "professor_id", "capacity", "enrollments"]


def admit_offerings(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame, int]:
    """New offerings in order: course, professor, load, resigned, then constraints."""
    stored_keys = t.course_offers.select(*OFFER_KEY).distinct().withColumn("offer_exists", F.lit(True))
    base = (oc.with_references(t, oc.offering_inserts(req))
            .join(oc.professor_loads(t), ["professor_id", "session"], "left")
            .join(stored_keys, OFFER_KEY, "left")
            .withColumn("held", F.coalesce("held", F.lit(0).cast("bigint")))
            .withColumn("offer_exists", F.coalesce("offer_exists", F.lit(False)))
            .withColumn("resigned", oc.resigned())
            .withColumn("static_bad", F.col("session").isNull() | F.col("semester").isNull()
                        | ~fails(F.col("semester").isin(1, 2)) | F.col("offer_exists")))

    def step(cur: DataFrame) -> DataFrame:
        acc = cur.filter(F.col("accepted"))
        load = prior_sum(cur, ["professor_id", "session"], acc, ["professor_id", "session"], F.lit(1), "load_prior")
        dup = prior_sum(cur, OFFER_KEY, acc, OFFER_KEY, F.lit(1), "dup_prior")
        j = cur.drop("load_prior", "dup_prior", "rule").join(load, "request_seq").join(dup, "request_seq")
        rule = (F.when(~F.col("course_known"), F.lit("course"))
                .when(~F.col("professor_known"), F.lit("professor"))
                .when(F.col("held") + F.col("load_prior") >= oc.MAX_PROFESSOR_OFFERINGS, F.lit("load"))
                .when(F.col("resigned"), F.lit("resigned"))
                .when(F.col("static_bad") | (F.col("dup_prior") > 0), F.lit("constraint")))
        return j.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())

    zero = F.lit(0).cast("bigint")
    seed = base.withColumns({"load_prior": zero, "dup_prior": zero, "rule": F.lit(None).cast("string")})
    initial = (F.col("course_known") & F.col("professor_known") & (F.col("held") < oc.MAX_PROFESSOR_OFFERINGS)
               & ~F.col("resigned") & ~F.col("static_bad"))
    settled, rounds = settle(spark, seed, initial, step, label="admit_offerings")
    rule = F.col("rule")
    verdicts = settled.select("request_seq", "accepted", "rule",
                              F.when(rule == "constraint", F.lit("constraint violation"))
                              .when(rule.isNotNull(), F.lit("invalid")).alias("message"))
    offers = t.course_offers.unionByName(settled.filter("accepted").select(*OFFER_COLUMNS))
    return t.with_(course_offers=offers), verdicts, rounds


# ---- cancellations -----------------------------------------------------------

def refunds_per_student(t: Tables, offerings: DataFrame) -> DataFrame:
    """(offering key, student_id, refund, rows): what cancelling each of ``offerings`` takes
    from each enrolled student, round(credits) per removed row."""
    return (t.student_courses.join(offerings.select(*OFFER_KEY), OFFER_KEY, "left_semi")
            .join(course_lookup(t).select("course_id", "c"), "course_id", "left")
            .groupBy(*OFFER_KEY, "student_id")
            .agg(F.sum(F.coalesce("c", F.lit(0))).cast("bigint").alias("refund"),
                 F.count(F.lit(1)).alias("rows_removed")))


def cancel_offerings(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame, int]:
    """Cancellations in order: 'missing' without a stored target (or one already
    cancelled), 'constraint' when a student's balance would turn negative.

    Cancelling only lowers balances, so the first request for an offering settles the others: they
    find it gone, or fail as the first did. Each offering's students are therefore read once.
    """
    stored_keys = t.course_offers.select(*OFFER_KEY).distinct().withColumn("exists", F.lit(True))
    asked = oc.offering_rows(req, "delete").select("request_seq", *OFFER_KEY)
    first = asked.groupBy(*OFFER_KEY).agg(F.min("request_seq").alias("request_seq"))
    dels = reliable_checkpoint(spark, first.join(stored_keys, OFFER_KEY, "left").withColumn("exists", F.coalesce("exists", F.lit(False))))
    students = t.student.select("student_id", "tot_credits").dropDuplicates(["student_id"])
    pairs = (dels.filter("exists").select("request_seq", *OFFER_KEY).join(refunds_per_student(t, dels), OFFER_KEY)
             .join(students, "student_id", "left").select("request_seq", "student_id", "refund", "tot_credits"))
    pairs = reliable_checkpoint(spark, pairs)

    def step(cur: DataFrame) -> DataFrame:
        acc_pairs = pairs.join(cur.filter("accepted").select("request_seq"), "request_seq", "left_semi")
        spent = prior_sum(pairs, ["student_id"], acc_pairs, ["student_id"], "refund", "spent_before",
                          ids=("request_seq", "student_id"))
        negative = (pairs.join(spent, ["request_seq", "student_id"])
                    .filter(fails(F.col("tot_credits") - F.col("spent_before") - F.col("refund") < 0))
                    .select("request_seq").distinct().withColumn("negative", F.lit(True)))
        rule = F.when(~F.col("exists"), F.lit("missing")).when(F.col("negative"), F.lit("constraint"))
        return (cur.drop("rule").join(negative, "request_seq", "left").withColumn("rule", rule).drop("negative")
                .withColumn("accepted", F.col("rule").isNull()))

    settled, rounds = settle(spark, dels.withColumn("rule", F.lit(None).cast("string")), F.col("exists"), step, label="cancel_offerings")
    firsts = settled.select(*[F.col(c).alias(f"_{c}") for c in OFFER_KEY], F.col("request_seq").alias("_first"), F.col("rule").alias("_rule"))
    same = F.lit(True)
    for c in OFFER_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    later = F.col("request_seq") > F.col("_first")
    verdicts = (asked.join(firsts, same)
                .withColumn("rule", F.when(later & F.col("_rule").isNull(), F.lit("missing")).otherwise(F.col("_rule")))
                .select("request_seq", F.col("rule").isNull().alias("accepted"), "rule"))
    return apply_cancellations(t, settled.filter("accepted").select(*OFFER_KEY)), verdicts, rounds


def apply_cancellations(t: Tables, cancelled: DataFrame) -> Tables:
    """Remove the offerings, their enrollments, and refund round(credits) per removed row."""
    refunds = (refunds_per_student(t, cancelled)
               .groupBy("student_id").agg(F.sum("refund").alias("_r")))
    students = (t.student.join(refunds, "student_id", "left")
                .withColumn("tot_credits", (F.col("tot_credits") - F.coalesce("_r", F.lit(0))).cast("int"))
                .select(*t.student.columns))
    return t.with_(course_offers=t.course_offers.join(cancelled, OFFER_KEY, "left_anti"),
                   student_courses=t.student_courses.join(cancelled, OFFER_KEY, "left_anti"),
                   student=students)


def offering_credit_refunds(t: Tables, req: DataFrame) -> DataFrame:
    """Credits each student would lose if every requested cancellation took effect."""
    keys = (oc.offering_rows(req, "delete").select(*OFFER_KEY).distinct()
            .join(t.course_offers.select(*OFFER_KEY), OFFER_KEY, "left_semi"))
    return (refunds_per_student(t, keys).groupBy("student_id")
            .agg(F.sum("refund").cast("bigint").alias("refund"),
                 F.sum("rows_removed").cast("bigint").alias("rows_removed")))


OFFERING_CREDIT_REFUNDS_SQL = """
WITH k AS (SELECT DISTINCT rtrim(course_id) AS course_id, rtrim(session) AS session, semester
           FROM offering_requests WHERE op = 'delete'),
c AS (SELECT DISTINCT k.* FROM k JOIN course_offers o ON rtrim(o.course_id) = k.course_id
      AND rtrim(o.session) = k.session AND o.semester = k.semester)
SELECT rtrim(sc.student_id) AS student_id,
       CAST(sum(coalesce(CAST(round(cr.credits, 0) AS INTEGER), 0)) AS BIGINT) AS refund,
       CAST(count(*) AS BIGINT) AS rows_removed
FROM student_courses sc JOIN c ON rtrim(sc.course_id) = c.course_id AND rtrim(sc.session) = c.session
  AND sc.semester = c.semester
LEFT JOIN courses cr ON rtrim(cr.course_id) = rtrim(sc.course_id)
GROUP BY 1
"""

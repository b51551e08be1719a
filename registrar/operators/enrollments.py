"""Ordered enrollment changes: admission (insert), updates and drops.

Admission couples requests through two keys. Seats couple requests of one
offering; balances, term loads and held courses couple requests of one student.
Neither needs to be walked request by request:

* an offering that has n seats left closes with its n-th acceptance, so all that requests
  need to know of each other's seats is one request_seq per offering (``closing_requests``);
* a student can take few courses, so the courses taken so far are a short list, and every
  rule is an expression over the request and that list (``judged``). Until a student takes
  the first one nothing changes, so it is the earliest request that passes (a minimum).
  From then on limits only come closer, so of repeated requests for one offering only
  the first can be accepted. What is left to go through in order is at most one
  request per student and offering (``courses_taken``).

The two are worked out in turn until no offering closes earlier or later than
before. A verdict depends on earlier ones only, so the result is that of judging requests one by one.
Credits travel as integer hundredths so sums stay exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.functions import fails, round_half_away, trimmed
from registrar.operators import enrollment_checks as ec
from registrar.operators.ordered import (
    SEQ,
    prior_sum,
    prior_sum_bucketed,
    prior_value,
    release,
    reliable_checkpoint,
    running_before,
    seq_bounds,
    settle,
)
from registrar.operators.reports import known_credits
from registrar.sources import Tables, dedupe_requests

OFFER_KEY = ec.OFFER_KEY
ROW = ["student_id", "course_id", "session", "semester", "grade"]
# Acceptances of one offering are counted in blocks of this many request numbers.
SEQ_BLOCK = 1_000_000
# What the rules read of a request. All but its number follow from the student and the offering.
JUDGED = ["c", "cents", "seats", "tot_credits", "total_cents", "term_courses", "term_cents"]


def finds_seat(closes: str = "closes") -> Column:
    """Whether a request comes before the offering's last seat is gone."""
    return F.coalesce(F.col(SEQ) <= F.col(closes), F.lit(True))


def _cents(c: str) -> Column:
    return (F.col(c) * 100).cast("bigint")


def _whole(cents: Column) -> Column:
    """Hundredths to a whole number, halves away from zero."""
    return F.round(cents / 100).cast("bigint")


def _sum_of_cents(taken: Column) -> Column:
    return F.aggregate(taken, F.lit(0).cast("bigint"), lambda total, x: total + x["cents"])


def _offerings(t: Tables) -> DataFrame:
    """Per course its credits and ``offers``: the seats left in each of its terms."""
    offer = F.struct("session", "semester", (F.col("capacity") - F.col("enrollments")).cast("bigint").alias("seats"))
    offers = ec.stored_offers(t).groupBy("course_id").agg(F.collect_list(offer).alias("offers"))
    return known_credits(t).select("course_id", "credits").join(offers, "course_id", "full")


def _students(t: Tables) -> DataFrame:
    """Per student the stored balance and ``stored``: the enrollments with their credits."""
    enrollment = F.struct("course_id", "session", "semester", F.coalesce(_cents("credits"), F.lit(0).cast("bigint")).alias("cents"))
    stored = (t.student_courses.filter("student_id is not null").join(known_credits(t), "course_id", "left")
              .groupBy("student_id").agg(F.collect_list(enrollment).alias("stored")))
    known = t.student.select("student_id", "tot_credits", F.lit(True).alias("student_known")).dropDuplicates(["student_id"])
    return known.join(stored, "student_id", "full")


def admission_base(t: Tables, req: DataFrame) -> DataFrame:
    """Insert requests with what their rules read from the snapshot: ``seats`` left in the
    offering, the student's stored load, and in ``fixed`` the rule that fails whatever comes before.

    All requests of a student are in one partition, and so are copies of a request. Whoever keeps this
    frame in memory can join and group it by student any number of times without moving requests again."""
    parts = int(t.student.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same_term = lambda x: (x["session"] == F.col("session")) & (x["semester"] == F.col("semester"))
    asked = (ec.enrollment_inserts(req, copies=True).join(_offerings(t), "course_id", "left")
             .select(SEQ, *ROW, "credits", F.get(F.filter("offers", same_term), F.lit(0))["seats"].alias("seats"))
             .repartition(parts, "student_id").dropDuplicates(["student_id", SEQ]))
    none = F.array().cast("array<struct<course_id:string,session:string,semester:int,cents:bigint>>")
    state = (asked.join(_students(t), "student_id", "left")
             .withColumns({"stored": F.coalesce("stored", none), "student_known": F.coalesce("student_known", F.lit(False)),
                           "c": round_half_away("credits")})
             .withColumn("term", F.filter("stored", same_term)))
    held = F.coalesce(F.exists("stored", lambda x: x["course_id"] == F.col("course_id")), F.lit(False))
    courses = F.array_distinct(F.filter(F.transform("term", lambda x: x["course_id"]), lambda x: x.isNotNull()))
    return state.select(SEQ, *ROW, "c", "tot_credits", F.size(courses).cast("bigint").alias("term_courses"), _cents("credits").alias("cents"),
                        "seats", _sum_of_cents(F.col("term")).alias("term_cents"), _sum_of_cents(F.col("stored")).alias("total_cents"),
                        F.when(ec.first_year_violation(), "first_year_course")
                        .when(ec.static_constraint() | held, "constraint").alias("fixed"))


def judged(request: Callable[[str], Column], balance: Column, term_courses: Column, term_cents: Column, held: Column,
           limits: ec.AdmissionLimits) -> Column:
    """The first rule but that of seats which a request breaks in the given state, or null."""
    term = _whole(term_cents + request("cents"))
    return (F.when(term_courses >= limits.term_courses, "term_course_limit")
            .when(balance + request("c") > limits.total_credits, "total_credit_limit")
            .when(request("fixed").isNotNull(), request("fixed"))
            .when(held, "constraint")
            .when(term + (request("c") if limits.requested_counts_twice else 0) > limits.term_credits, "term_credit_limit"))


def judged_after(request: Callable[[str], Column], taken: Column, limits: ec.AdmissionLimits) -> Column:
    """``judged`` in the state that the stored enrollments and the courses ``taken`` since make."""
    same_term = F.filter(taken, lambda x: (x["session"] == request("session")) & (x["semester"] == request("semester")))
    # The first course taken replaces the stored balance, which may be off, by what the enrollments give.
    balance = F.when(F.size(taken) == 0, request("tot_credits")).otherwise(_whole(request("total_cents") + _sum_of_cents(taken)))
    return judged(request, balance, request("term_courses") + F.size(same_term), request("term_cents") + _sum_of_cents(same_term),
                  F.exists(taken, lambda x: x["course_id"] == request("course_id")), limits)


def courses_taken(asked: DataFrame, limits: ec.AdmissionLimits, limits_tighten: bool) -> DataFrame:
    """student_id, taken: the accepted ones of requests that find a seat, in order, with what later requests depend on.

    If limits only tighten, only the first of repeated requests can pass. Repeats are merged before a student's
    requests are listed: a student with any number of requests brings at most one per offering.
    """
    stored = judged(F.col, F.col("tot_credits"), F.col("term_courses"), F.col("term_cents"), F.lit(False), limits)
    first = asked.filter(stored.isNull()).groupBy("student_id").agg(F.min(SEQ).alias("first"))
    which = ["student_id", *OFFER_KEY, *JUDGED]
    later = asked.join(first, "student_id").filter(F.col(SEQ) >= F.col("first"))
    distinct = later.groupBy(*which).agg(F.min(SEQ).alias(SEQ)) if limits_tighten else later.select(*which, SEQ)
    lists = distinct.groupBy("student_id").agg(F.array_sort(F.collect_list(F.struct(SEQ, *OFFER_KEY, *JUDGED))).alias("asked"))

    def take(taken: Column, x: Column) -> Column:
        rule = judged_after(lambda name: F.lit(None).cast("string") if name == "fixed" else x[name], taken, limits)
        return F.when(rule.isNull(), F.concat(taken, F.array(x))).otherwise(taken)

    kept = lambda x: F.struct(*[x[c].alias(c) for c in (SEQ, *OFFER_KEY, "cents", "seats")])
    return lists.select("student_id", F.transform(F.aggregate("asked", F.slice("asked", 1, 0), take), kept).alias("taken"))


def closing_requests(taken: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """The offering's key and ``closes``: the request that takes its last seat.

    Acceptances are first counted by blocks of request numbers; only those of the block in which the
    last seat goes are put in order, so a common course is never sorted in one task.
    """
    accepted = (taken.select(F.explode("taken").alias("x")).select("x.*").filter("seats is not null")
                .withColumn("block", F.floor(F.col(SEQ) / seq_block)))
    before = Window.partitionBy(*OFFER_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (accepted.groupBy(*OFFER_KEY, "block").agg(F.count(F.lit(1)).alias("n"), F.first("seats").alias("seats"))
            .withColumn("left", F.col("seats") - F.coalesce(F.sum("n").over(before), F.lit(0)))
            .filter("left between 1 and n").select(*OFFER_KEY, "block", "left"))
    place = F.row_number().over(Window.partitionBy(*OFFER_KEY, "block").orderBy(SEQ))
    return (accepted.join(last, [*OFFER_KEY, "block"]).withColumn("place", place).filter("place = left")
            .select(*OFFER_KEY, F.col(SEQ).alias("closes")))


def settle_admissions(spark: SparkSession, t: Tables, base: DataFrame, limits: ec.AdmissionLimits,
                      seq_block: int = SEQ_BLOCK) -> tuple[DataFrame, DataFrame, int]:
    """The courses each student takes, the request that closes each offering, and the number of rounds.

    After the first round only students with a request that finds its offering open instead of closed,
    or closed instead of open, are judged again. What requests are joined with is written first, so
    that Spark knows when it is small enough to leave the requests where they are.
    """
    asked = base.filter(F.col("fixed").isNull() & (F.col("term_courses") < limits.term_courses)
                        & F.coalesce(F.col("seats") > 0, F.lit(True)))
    # A course of negative credits makes room, so a repeated request could pass after it.
    limits_tighten = t.courses.filter("credits < 0").isEmpty()
    taken = reliable_checkpoint(spark, courses_taken(asked, limits, limits_tighten))
    closes = reliable_checkpoint(spark, closing_requests(taken, seq_block))
    former, rounds = closes.limit(0), 1
    while True:
        moved = reliable_checkpoint(spark, former.withColumnRenamed("closes", "before").join(closes, OFFER_KEY, "full")
                                    .filter(~F.col("closes").eqNullSafe(F.col("before"))))
        turned = finds_seat() != finds_seat("before")
        students = reliable_checkpoint(spark, asked.join(moved, OFFER_KEY).filter(turned).select("student_id").distinct())
        for old in (former, moved):
            release(spark, old)
        if students.isEmpty():
            release(spark, students)
            return taken, closes, rounds
        rounds += 1
        again = asked.join(students, "student_id", "left_semi").join(closes, OFFER_KEY, "left").filter(finds_seat())
        following = reliable_checkpoint(spark, taken.join(students, "student_id", "left_anti")
                                        .unionByName(courses_taken(again, limits, limits_tighten)))
        for old in (taken, students):
            release(spark, old)
        taken, former = following, closes
        closes = reliable_checkpoint(spark, closing_requests(taken, seq_block))


def with_verdicts(base: DataFrame, taken: DataFrame, closes: DataFrame, limits: ec.AdmissionLimits, name: str = "rule") -> DataFrame:
    """``base`` with the first rule that each request breaks (null: accepted)."""
    before = F.coalesce(F.filter("taken", lambda x: x[SEQ] < F.col(SEQ)), F.array())
    full = fails(F.col("seats") <= 0) | ~finds_seat()
    return (base.join(closes, OFFER_KEY, "left").join(taken, "student_id", "left").withColumn("before", before)
            .select(*[base[c] for c in base.columns],
                    F.when(full, "capacity").otherwise(judged_after(F.col, F.col("before"), limits)).alias(name)))


def judge_admissions(spark: SparkSession, t: Tables, req: DataFrame, readings: dict[str, ec.AdmissionLimits],
                     result: Callable[[DataFrame], DataFrame], seq_block: int = SEQ_BLOCK) -> tuple[DataFrame, int]:
    """What ``result`` makes of the judged insert requests, and the number of rounds.

    Under each name in ``readings``, a request has the first rule that it breaks if those limits hold for all.
    Requests are brought to their students once for all readings, and only the result is written."""
    base = admission_base(t, req).persist()
    requests, used, rounds = base, [], 0
    for name, limits in readings.items():
        taken, closes, took = settle_admissions(spark, t, base, limits, seq_block)
        requests = with_verdicts(requests, taken, closes, limits, name)
        used += [taken, closes]
        rounds += took
    written = reliable_checkpoint(spark, result(requests))
    base.unpersist()
    for old in used:
        release(spark, old)
    return written, rounds


def admit_enrollments(spark: SparkSession, t: Tables, req: DataFrame, limits: ec.AdmissionLimits = ec.AdmissionLimits(),
                      seq_block: int = SEQ_BLOCK) -> tuple[Tables, DataFrame, int]:
    """Ordered admission of insert requests.

    Returns the new tables (enrollments inserted, seats counted, balances refreshed
    for students who gained an enrollment), one verdict per request and the number
    of rounds it took.
    """
    # Only accepted requests become rows, so only their fields are kept.
    row = F.when(F.col("rule").isNull(), F.struct(*ROW)).alias("row")
    settled, rounds = judge_admissions(spark, t, req, {"rule": limits}, lambda judged: judged.select(SEQ, "rule", row), seq_block)
    verdicts = settled.select(SEQ, F.col("rule").isNull().alias("accepted"), "rule", ec.rule_message(F.col("rule")).alias("message"))
    return apply_admissions(t, settled.filter(F.col("rule").isNull()).select("row.*")), verdicts, rounds


def apply_admissions(t: Tables, accepted: DataFrame) -> Tables:
    enrollments = t.student_courses.unionByName(accepted)
    seats = accepted.groupBy(*OFFER_KEY).agg(F.count(F.lit(1)).alias("_new"))
    offers = (t.course_offers.join(seats, OFFER_KEY, "left")
              .withColumn("enrollments", (F.col("enrollments") + F.coalesce("_new", F.lit(0))).cast("int"))
              .select(*t.course_offers.columns))
    gained = accepted.select("student_id").distinct()
    totals = (enrollments.join(gained, "student_id", "left_semi").join(known_credits(t), "course_id")
              .groupBy("student_id").agg(round_half_away(F.sum("credits")).alias("_bal")))
    students = (t.student.join(gained.withColumn("_g", F.lit(True)), "student_id", "left")
                .join(totals, "student_id", "left")
                .withColumn("tot_credits", F.when(F.col("_g"), F.coalesce("_bal", F.lit(0)))
                            .otherwise(F.col("tot_credits")))
                .select(*t.student.columns))
    return t.with_(student_courses=enrollments, course_offers=offers, student=students)


def term_cap_impact(spark: SparkSession, t: Tables, req: DataFrame) -> DataFrame:
    """Insert requests that are accepted under one reading of the term credit limit only: the
    requested course counted twice, as the rule stands, or once. Each reading is judged from the
    stored tables, so a request can also win or lose by what others gain."""
    readings = {name: ec.AdmissionLimits(requested_counts_twice=twice) for name, twice in (("rule_twice", True), ("rule_once", False))}
    return judge_admissions(spark, t, req, readings, lambda judged: (
        judged.filter(F.col("rule_twice").isNull() != F.col("rule_once").isNull())
        .select(SEQ, "student_id", *OFFER_KEY, "rule_twice", "rule_once")))[0]


def enrollment_verdict_summary(spark: SparkSession, t: Tables, req: DataFrame) -> DataFrame:
    """Requests per (session, semester, rule) after ordered admission."""
    return judge_admissions(spark, t, req, {"rule": ec.AdmissionLimits()}, lambda judged: (
        judged.groupBy("session", "semester", "rule").agg(F.count(F.lit(1)).alias("requests"))))[0]


# ---- updates -----------------------------------------------------------------

def _old(c: str):
    return trimmed(F.col("old").getField(c))


def enrollment_changes(req: DataFrame, op: str) -> DataFrame:
    return (dedupe_requests(req, op)
            .select("request_seq", *[trimmed(c).alias(c) if c in ("student_id", "course_id", "session")
                                     else F.col(c) for c in ROW],
                    _old("student_id").alias("old_student_id"), _old("course_id").alias("old_course_id")))


def update_enrollments(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame, int]:
    """Apply enrollment changes in order: 'missing' without a target, 'constraint' for a
    bad new row, a key held by another row or a balance turning negative; accepted
    changes move round(new credits) - round(old credits) onto the new row's student."""
    courses = ec.course_lookup(t).select("course_id", "c")
    students = t.student.select("student_id", "tot_credits", F.lit(True).alias("_known")) \
        .dropDuplicates(["student_id"])
    upd = reliable_checkpoint(spark, enrollment_changes(req, "update"))
    named = (upd.select("student_id", "course_id")
             .unionByName(upd.select(F.col("old_student_id").alias("student_id"), F.col("old_course_id").alias("course_id"))))
    counts = reliable_checkpoint(spark, t.student_courses.join(named, ["student_id", "course_id"], "left_semi")
                                 .groupBy("student_id", "course_id").agg(F.count(F.lit(1)).alias("_n")))
    null_field = F.lit(False)
    for c in ROW:
        null_field = null_field | F.col(c).isNull()
    base = (upd.join(courses, "course_id", "left")
            .join(courses.select(F.col("course_id").alias("old_course_id"), F.col("c").alias("old_c")),
                  "old_course_id", "left")
            .join(students, "student_id", "left")
            .join(counts.select(F.col("student_id").alias("old_student_id"),
                                F.col("course_id").alias("old_course_id"), F.col("_n").alias("old_n0")),
                  ["old_student_id", "old_course_id"], "left")
            .join(counts.select("student_id", "course_id", F.col("_n").alias("new_n0")),
                  ["student_id", "course_id"], "left")
            .withColumn("delta", F.coalesce("c", F.lit(0)) - F.coalesce("old_c", F.lit(0)))
            .withColumn("static_bad", null_field | ~fails(F.col("semester").isin(1, 2))
                        | ~fails(F.col("grade").between(0, 10)) | F.col("_known").isNull()
                        | F.col("c").isNull())
            .select(SEQ, *ROW, "old_student_id", "old_course_id", "old_n0", "new_n0", "tot_credits", "delta", "static_bad"))
    new_key, old_key = (F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ("student_id", "course_id")]) for prefix in ("", "old_"))

    def step(cur: DataFrame) -> DataFrame:
        """Requests carry their sums from key to key, so that none has to be joined back."""
        # A row that keeps its key leaves as many rows under it as before.
        acc = cur.filter(F.col("accepted") & (new_key != old_key))
        ev = (acc.select(SEQ, new_key.alias("key"), F.lit(1).alias("n"))
              .unionByName(acc.select(SEQ, old_key.alias("key"), F.lit(-1).alias("n"))))
        j = prior_value(cur.withColumn("_at", old_key), "_at", ev, "key", "n", "old_delta", F.sum)
        j = prior_value(j.withColumn("_at", new_key), "_at", ev, "key", "n", "new_delta", F.sum)
        j = running_before(j.drop("_at"), ["student_id"], F.when(F.col("accepted"), F.col("delta")), "bal_delta", bounds)
        same_key = new_key == old_key
        old_n = F.coalesce("old_n0", F.lit(0)) + F.coalesce("old_delta", F.lit(0))
        new_n = F.coalesce("new_n0", F.lit(0)) + F.coalesce("new_delta", F.lit(0))
        held_other = F.when(same_key, new_n - 1).otherwise(new_n) > 0
        negative = fails(F.col("tot_credits") + F.col("bal_delta") + F.col("delta") < 0)
        rule = (F.when(old_n <= 0, F.lit("missing"))
                .when(F.col("static_bad") | (old_n > 1) | held_other | negative, F.lit("constraint")))
        return (j.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())
                .drop("old_delta", "new_delta", "bal_delta"))

    bounds = seq_bounds(upd, buckets=max(1, min(256, upd.count() // 100_000)))
    seed = base.withColumn("rule", F.lit(None).cast("string"))
    settled, rounds = settle(spark, seed, ~F.col("static_bad") & F.coalesce(F.col("old_n0") == 1, F.lit(False)),
                             step, label="update_enrollments")
    for old in (upd, counts):
        release(spark, old)
    verdicts = settled.select("request_seq", "accepted", "rule")
    return apply_updates(t, settled.filter("accepted")), verdicts, rounds


def apply_updates(t: Tables, acc: DataFrame) -> Tables:
    """Net effect of accepted updates per (student, course) key: the last event of a key
    decides whether its row is the stored one, a new row, or gone."""
    plus = acc.select("request_seq", "student_id", "course_id", F.lit(1).alias("_d"),
                      F.struct(*ROW).alias("_row"))
    minus = acc.select("request_seq", F.col("old_student_id").alias("student_id"),
                       F.col("old_course_id").alias("course_id"), F.lit(-1).alias("_d"),
                       F.lit(None).cast(plus.schema["_row"].dataType).alias("_row"))
    ev = plus.unionByName(minus)
    w = Window.partitionBy("student_id", "course_id").orderBy(F.col("request_seq").desc(), F.col("_d").desc())
    last = (ev.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("student_id", "course_id", "_row"))
    touched = ev.select("student_id", "course_id").distinct()
    kept = t.student_courses.join(touched, ["student_id", "course_id"], "left_anti")
    created = last.filter(F.col("_row").isNotNull()).select("_row.*")
    moved = acc.groupBy("student_id").agg(F.sum("delta").alias("_m"))
    students = (t.student.join(moved, "student_id", "left")
                .withColumn("tot_credits", (F.col("tot_credits") + F.coalesce("_m", F.lit(0))).cast("int"))
                .select(*t.student.columns))
    return t.with_(student_courses=kept.unionByName(created), student=students)


# ---- drops -------------------------------------------------------------------

def drop_enrollments(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame, int]:
    """Remove every enrollment of the before-image's (student, course) in order;
    'missing' when none remains, 'constraint' when the balance would turn negative.
    Seats are not released."""
    asked = enrollment_changes(req, "delete").select(
        "request_seq", F.col("old_student_id").alias("student_id"), F.col("old_course_id").alias("course_id"))
    per_key = (t.student_courses.join(asked, ["student_id", "course_id"], "left_semi")
               .join(ec.course_lookup(t).select("course_id", "c"), "course_id", "left")
               .groupBy("student_id", "course_id")
               .agg(F.count(F.lit(1)).alias("n0"), F.sum(F.coalesce("c", F.lit(0))).alias("refund")))
    students = t.student.select("student_id", "tot_credits").dropDuplicates(["student_id"])
    drops = (asked.join(per_key, ["student_id", "course_id"], "left")
             .join(students, "student_id", "left")
             .withColumn("refund", F.coalesce("refund", F.lit(0)).cast("bigint"))
             .withColumn("exists", F.coalesce(F.col("n0") > 0, F.lit(False))))
    key = ["student_id", "course_id"]

    def step(cur: DataFrame) -> DataFrame:
        acc = cur.filter(F.col("accepted"))
        gone = prior_sum(cur, key, acc, key, F.lit(1), "dropped_before")
        spent = prior_sum_bucketed(cur, ["student_id"], acc, ["student_id"], "refund", "refunded_before", bounds)
        j = cur.drop("dropped_before", "refunded_before", "rule").join(gone, "request_seq").join(spent, "request_seq")
        rule = (F.when(~F.col("exists") | (F.col("dropped_before") > 0), F.lit("missing"))
                .when(fails(F.col("tot_credits") - F.col("refunded_before") - F.col("refund") < 0),
                      F.lit("constraint")))
        return j.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())

    bounds = seq_bounds(drops, buckets=max(1, min(256, drops.count() // 100_000)))
    seed = drops.withColumns({"dropped_before": F.lit(0).cast("bigint"),
                              "refunded_before": F.lit(0).cast("bigint"), "rule": F.lit(None).cast("string")})
    settled, rounds = settle(spark, seed, F.col("exists"), step, label="drop_enrollments")
    verdicts = settled.select("request_seq", "accepted", "rule")
    acc = settled.filter("accepted")
    kept = t.student_courses.join(acc.select(*key), key, "left_anti")
    spent = acc.groupBy("student_id").agg(F.sum("refund").alias("_r"))
    new_students = (t.student.join(spent, "student_id", "left")
                    .withColumn("tot_credits", (F.col("tot_credits") - F.coalesce("_r", F.lit(0))).cast("int"))
                    .select(*t.student.columns))
    return t.with_(student_courses=kept, student=new_students), verdicts, rounds

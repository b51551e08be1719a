"""Ordered student changes: admissions, plain updates and department transfers.

All three resolve their feed with the fixed point of ``ordered``: the static
rules come from one join with the snapshot, the dynamic ones (serials issued
before me, values taken before me, transfers logged before me) from running
sums of accepted earlier requests.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.functions import email_matches, issued_email
from registrar.operators import student_checks as sc
from registrar.operators.ordered import prior_sum, reliable_checkpoint, running_before, settle
from registrar.sources import Tables

MSG_INVALID = "invalid"
MSG_PARSE = "invalid input syntax for type integer"
MSG_CONSTRAINT = "constraint violation"
REQUIRED = ["student_id", "first_name", "contact_number", "tot_credits"]


def _exists(t_col: DataFrame, column: str, name: str) -> DataFrame:
    return (t_col.select(F.col(column).alias(f"_{name}_v")).filter(F.col(f"_{name}_v").isNotNull())
            .distinct().withColumn(name, F.lit(True)))


def _flag_join(df: DataFrame, lookup: DataFrame, on: str, name: str) -> DataFrame:
    # Merged, since a lookup holds a value of every student and would pass through the driver to be broadcast.
    return (df.join(lookup.hint("merge"), F.col(on) == F.col(f"_{name}_v"), "left").drop(f"_{name}_v")
            .withColumn(name, F.coalesce(name, F.lit(False))))


def _null_required() -> Column:
    out = F.lit(False)
    for c in REQUIRED:
        out = out | F.col(c).isNull()
    return out


# ---- admissions --------------------------------------------------------------

def admission_base(t: Tables, req: DataFrame, rules: sc.StudentRules) -> DataFrame:
    depts = t.department.select(F.col("dept_id").alias("_d_v")).distinct().withColumn("dept_known", F.lit(True))
    b = sc.with_cohorts(t, sc.student_inserts(req))
    b = _flag_join(b, _exists(t.student, "student_id", "id_taken"), "student_id", "id_taken")
    b = _flag_join(b, _exists(t.student, "contact_number", "contact_taken"), "contact_number", "contact_taken")
    b = _flag_join(b, _exists(t.student, "email_id", "email_taken"), "email_id", "email_taken")
    b = (b.join(depts, F.col("dept_id") == F.col("_d_v"), "left").drop("_d_v")
         .withColumn("dept_known", F.coalesce("dept_known", F.lit(False))))
    return b.withColumns({
        "parse_bad": sc.parse_failed(),
        "email_bad": ~email_matches(F.col("email_id"), F.col("student_id"), rules.email_suffix),
        "static_bad": _null_required() | F.coalesce(F.col("tot_credits") < 0, F.lit(False))
        | ~F.col("dept_known") | F.col("id_taken") | F.col("contact_taken") | F.col("email_taken"),
    })


def admission_rule(serial_prior: Column, dup: Column) -> Column:
    return (F.when(F.col("parse_bad"), F.lit("parse"))
            .when(~F.col("cohort_open"), F.lit("cohort"))
            .when(F.col("id_seq").isNotNull() & (F.col("id_seq") + serial_prior != F.col("serial")), F.lit("serial"))
            .when(F.col("email_bad"), F.lit("email"))
            .when(F.col("static_bad") | dup, F.lit("constraint")))


def student_message(rule: Column) -> Column:
    return (F.when(rule == "parse", F.lit(MSG_PARSE))
            .when(rule == "constraint", F.lit(MSG_CONSTRAINT))
            .when(rule.isNotNull(), F.lit(MSG_INVALID)))


COHORT_MEMBER_COLUMNS = ["request_seq", "student_id", "dept_id", "id_dept", "entry_year", "serial", "id_seq",
                         "cohort_open", "email_bad", "static_bad", "dup_other"]


def fold_cohort(members: pd.DataFrame, external: pd.DataFrame) -> pd.DataFrame:
    """Judge the admissions whose ID names one cohort, in request_seq order.

    The cohort's serial counter starts at its stored next serial and advances with
    every accepted member whose department column is this cohort, and with every
    accepted request of another ID naming this cohort in its department column
    (``external``, from the previous round). A repeated ID falls in the same cohort,
    so ID uniqueness is exact here.
    """
    ext = sorted(external["request_seq"].tolist())
    members = members.sort_values("request_seq")
    cols = [members[c].tolist() for c in COHORT_MEMBER_COLUMNS]
    seqs, rules = [], []
    counter = None
    taken: set = set()
    e = 0
    bumps = 0
    for seq, sid, dept, id_dept, year, serial, id_seq, open_, email_bad, static_bad, dup_other in zip(*cols):
        while e < len(ext) and ext[e] < seq:
            bumps += 1
            e += 1
        if counter is None and not (id_seq is None or id_seq != id_seq):
            counter = int(id_seq)
        current = None if counter is None else counter + bumps
        if not open_:
            rule = "cohort"
        elif current is not None and current != int(serial):
            rule = "serial"
        elif email_bad:
            rule = "email"
        elif static_bad or dup_other or sid in taken:
            rule = "constraint"
        else:
            rule = None
            taken.add(sid)
            if dept == id_dept and counter is not None:
                counter += 1
        seqs.append(seq)
        rules.append(rule)
    return pd.DataFrame({"request_seq": pd.Series(seqs, dtype="int64"), "rule": pd.Series(rules, dtype=object)})


def admit_students(spark: SparkSession, t: Tables, req: DataFrame,
                   rules: sc.StudentRules = sc.StudentRules()) -> tuple[Tables, DataFrame, int]:
    """Admissions in order: each sees the serials and students left by earlier ones.

    Each cohort (named inside the ID) is folded exactly in one pass; the fixed point
    only carries what crosses cohorts: requests whose department column names
    another cohort, and contact or email addresses repeated across cohorts.
    """
    base = admission_base(t, req, rules)
    group = ["id_dept", "entry_year"]

    def step(cur: DataFrame) -> DataFrame:
        acc = cur.filter(F.col("accepted"))
        j, taken = cur.drop("dup_contact", "dup_email", "rule", "dup_other"), F.col("accepted").cast("int")
        for column, name in (("contact_number", "dup_contact"), ("email_id", "dup_email")):
            j = running_before(j, [column], taken, name)
        j = j.withColumn("dup_other", (F.col("dup_contact") > 0) | (F.col("dup_email") > 0))
        j = reliable_checkpoint(spark, j)
        external = (acc.filter(~F.col("dept_id").eqNullSafe(F.col("id_dept")))
                    .select("request_seq", F.col("dept_id").alias("id_dept"), "entry_year"))
        members = j.filter(~F.col("parse_bad"))
        judged = (members.select(*COHORT_MEMBER_COLUMNS).groupBy(*group)
                  .cogroup(external.groupBy(*group))
                  .applyInPandas(lambda a, b: fold_cohort(a, b), "request_seq bigint, rule string"))
        return (j.join(judged.hint("merge"), "request_seq", "left")
                .withColumn("rule", F.when(F.col("parse_bad"), F.lit("parse")).otherwise(F.col("rule")))
                .withColumn("accepted", F.col("rule").isNull()))

    zero = F.lit(0).cast("bigint")
    seed = base.withColumns({"dup_contact": zero, "dup_email": zero, "dup_other": F.lit(False),
                             "rule": F.lit(None).cast("string")})
    initial = ~F.col("parse_bad") & F.col("cohort_open") & ~F.col("email_bad") & ~F.col("static_bad")
    settled, rounds = settle(spark, seed, initial, step, label="admit_students")
    verdicts = settled.select("request_seq", "accepted", "rule", student_message(F.col("rule")).alias("message"))
    acc = settled.filter("accepted")
    students = t.student.unionByName(acc.select(*sc.STUDENT_COLUMNS))
    issued = acc.groupBy("dept_id", "entry_year").agg(F.count(F.lit(1)).alias("_n"))
    cohorts = (t.valid_entry.join(issued, ["dept_id", "entry_year"], "left")
               .withColumn("seq_number", (F.col("seq_number") + F.coalesce("_n", F.lit(0))).cast("int"))
               .select(*t.valid_entry.columns))
    return t.with_(student=students, valid_entry=cohorts), verdicts, rounds


def cohort_fill(t: Tables, req: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per open cohort: serials given out before the feed, its admission requests by outcome
    (``verdicts`` of ``admit_students``) and the serial that comes next."""
    ids = (t.student.select("student_id")
           .unionByName(t.student_dept_change.select(F.col("old_student_id").alias("student_id")))
           .unionByName(t.student_dept_change.select(F.col("new_student_id").alias("student_id"))))
    year, serial = F.substring("student_id", 1, 4).alias("_year"), F.substring("student_id", 8, 3).alias("serial")
    issued = (ids.select(F.substring("student_id", 5, 3).alias("dept_id"), year, serial)
              .filter(F.col("serial").rlike(r"^[0-9]+\z")).groupBy("dept_id", "_year")
              .agg(F.count_distinct("serial").alias("issued")))
    counts = {"accepted": F.col("rule").isNull()} | {f"rejected_{r}": F.col("rule") == r for r in
                                                     ("parse", "serial", "email", "constraint")}
    asked = (sc.student_inserts(req).select("request_seq", "dept_id", year)
             .join(verdicts.select("request_seq", "rule").hint("merge"), "request_seq").groupBy("dept_id", "_year")
             .agg(*[F.count_if(c).alias(n) for n, c in counts.items()]))
    filled = (t.valid_entry.withColumn("_year", F.col("entry_year").cast("string"))
              .join(issued, ["dept_id", "_year"], "left").join(asked, ["dept_id", "_year"], "left")
              .fillna(0, ["issued", *counts]))
    return filled.select("dept_id", "entry_year", "issued", *counts,
                         (F.col("seq_number") + F.col("accepted")).alias("next_seq"))


# ---- plain updates -----------------------------------------------------------

def update_candidates(t: Tables, req: DataFrame) -> DataFrame:
    """Updates naming no stored student, or keeping the stored (non-null) department."""
    stored = t.student.select(
        F.col("student_id").alias("old_student_id"), F.col("dept_id").alias("old_dept_id"),
        F.col("contact_number").alias("old_contact"), F.col("email_id").alias("old_email"),
        F.lit(True).alias("stored")).dropDuplicates(["old_student_id"])
    u = sc.student_rows(req, "update").join(stored, "old_student_id", "left")
    return u.filter(F.col("stored").isNull()
                    | (F.col("dept_id").isNotNull() & F.col("old_dept_id").isNotNull()
                       & (F.col("dept_id") == F.col("old_dept_id"))))


def _holders(t: Tables, column: str, name: str) -> DataFrame:
    return (t.student.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(f"_{name}_v"))
            .agg(F.count(F.lit(1)).alias(name)))


def _with_holder(cur: DataFrame) -> DataFrame:
    """``cur`` with ``root`` brought up to date: the student who holds ``old_student_id`` when the
    request comes, given which requests are taken as accepted."""
    moved = cur.filter(F.col("accepted") & F.col("root").isNotNull() & (F.col("student_id") != F.col("prev_id")))
    event = lambda holder: F.struct(holder.alias("holder"))
    moves = (moved.select("request_seq", F.col("student_id").alias("_v"), event(F.col("root")).alias("_event"))
             .unionByName(moved.select("request_seq", F.col("prev_id").alias("_v"),
                                       event(F.lit(None).cast("string")).alias("_event"))))
    asked = cur.join(moves.select("_v").distinct(), F.col("old_student_id") == F.col("_v")).select(
        "request_seq", "_v", F.lit(None).cast(moves.schema["_event"].dataType).alias("_event"), F.lit(True).alias("_asked"))
    # a request asks before its own move
    before = Window.partitionBy("_v").orderBy("request_seq", F.col("_asked").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    found = (asked.unionByName(moves.withColumn("_asked", F.lit(False)))
             .withColumn("_event", F.last("_event", ignorenulls=True).over(before)).filter("_asked")
             .select("request_seq", "_event"))
    return (cur.drop("root").join(found, "request_seq", "left")
            .withColumn("root", F.when(F.col("_event").isNotNull(), F.col("_event.holder"))
                        .when(F.col("stored"), F.col("old_student_id"))).drop("_event"))


def update_students(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame, int]:
    """Plain updates in order, table constraints only; each sees earlier accepted ones.

    ``root`` is the stored ID of the student a request names: whoever holds the named ID
    at that time, which earlier updates may have given or taken. Uniqueness of ID, contact
    and email is checked against each value's holders at the request's time: stored holders
    plus, for every accepted earlier update, +1 on its new value and -1 on the value that
    student held just before it. An ID whose holder has another department than the request
    is 'missing', since plain updates never change the department.
    """
    named = (t.student_courses.select(F.col("student_id").alias("_n_v"))
             .unionByName(t.student_dept_change.select(F.col("old_student_id").alias("_n_v")))
             .unionByName(t.student_dept_change.select(F.col("new_student_id").alias("_n_v")))
             .distinct().withColumn("named", F.lit(True)))
    b = update_candidates(t, req).withColumn("stored", F.coalesce("stored", F.lit(False)))
    for col, name in (("student_id", "id_h0"), ("contact_number", "contact_h0"), ("email_id", "email_h0")):
        b = (b.join(_holders(t, col, name), F.col(col) == F.col(f"_{name}_v"), "left").drop(f"_{name}_v")
             .withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint")))
    b = (b.join(named, F.col("old_student_id") == F.col("_n_v"), "left").drop("_n_v")
         .withColumn("named", F.coalesce("named", F.lit(False)))
         .withColumn("static_bad", _null_required() | F.coalesce(F.col("tot_credits") < 0, F.lit(False))))
    # a request that names nobody stands alone
    student = F.coalesce("root", F.concat(F.lit("\u0001"), F.col("request_seq").cast("string")))
    ident = Window.partitionBy(student).orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)

    def step(cur: DataFrame) -> DataFrame:
        last = F.last(F.when(F.col("accepted"), F.struct(
            F.col("student_id").alias("i"), F.col("contact_number").alias("c"), F.col("email_id").alias("e"),
            F.col("dept_id").alias("d"))), ignorenulls=True)
        w = (_with_holder(cur.drop("prev", "d_id", "d_contact", "d_email", "rule"))
             .withColumn("prev", last.over(ident)))
        w = reliable_checkpoint(spark, w.withColumns({
            "prev_id": F.coalesce(F.col("prev.i"), F.col("old_student_id")),
            "prev_contact": F.when(F.col("prev").isNotNull(), F.col("prev.c")).otherwise(F.col("old_contact")),
            "prev_email": F.when(F.col("prev").isNotNull(), F.col("prev.e")).otherwise(F.col("old_email")),
        }))
        acc = w.filter(F.col("accepted") & F.col("root").isNotNull())
        sums = []
        for new, prev, out in (("student_id", "prev_id", "d_id"), ("contact_number", "prev_contact", "d_contact"),
                               ("email_id", "prev_email", "d_email")):
            ev = (acc.select("request_seq", F.col(new).alias("_v"), F.lit(1).alias("_d"))
                  .unionByName(acc.select("request_seq", F.col(prev).alias("_v"), F.lit(-1).alias("_d"))))
            sums.append(prior_sum(w, [new], ev, ["_v"], "_d", out))
        j = w
        for s in sums:
            j = j.join(s, "request_seq")

        def taken(h0, d, new, prev):
            holders = F.col(h0) + F.col(d) - F.when(F.col(prev).eqNullSafe(F.col(new)), 1).otherwise(0)
            return F.col(new).isNotNull() & (holders > 0)

        id_changed = F.col("student_id") != F.col("prev_id")
        other_dept = F.col("prev").isNotNull() & ~F.col("dept_id").eqNullSafe(F.col("prev.d"))
        rule = (F.when(F.col("root").isNull() | other_dept, F.lit("missing"))
                .when(F.col("static_bad") | taken("id_h0", "d_id", "student_id", "prev_id")
                      | taken("contact_h0", "d_contact", "contact_number", "prev_contact")
                      | taken("email_h0", "d_email", "email_id", "prev_email")
                      | F.coalesce(id_changed & F.col("named"), F.lit(False)), F.lit("constraint")))
        return (j.withColumn("rule", rule).withColumn("accepted", F.col("rule").isNull())
                .withColumn("_state", F.struct("accepted", "root", "prev_id")))

    zero = F.lit(0).cast("bigint")
    prev_t = "struct<i:string,c:string,e:string,d:string>"
    seed = b.withColumns({"root": F.when(F.col("stored"), F.col("old_student_id")),
                          "accepted": F.col("stored") & ~F.col("static_bad"), "prev": F.lit(None).cast(prev_t), "prev_id": F.when(F.col("stored"), F.col("old_student_id")),
                          "prev_contact": F.lit(None).cast("string"), "prev_email": F.lit(None).cast("string"),
                          "d_id": zero, "d_contact": zero, "d_email": zero, "rule": F.lit(None).cast("string")})
    settled, rounds = settle(spark, seed, F.struct("accepted", "root", "prev_id"), step, label="update_students",
                             flag="_state")
    verdicts = settled.select("request_seq", "accepted", "rule")
    acc = settled.filter("accepted")
    last_w = Window.partitionBy("root").orderBy(F.col("request_seq").desc())
    final = (acc.withColumn("_rn", F.row_number().over(last_w)).filter("_rn = 1")
             .select("root", *sc.STUDENT_COLUMNS))
    kept = t.student.join(final.select(F.col("root").alias("student_id")), "student_id", "left_anti")
    return t.with_(student=kept.unionByName(final.drop("root"))), verdicts, rounds


# ---- transfers ---------------------------------------------------------------

def transfer_students(spark: SparkSession, t: Tables, req: DataFrame,
                      rules: sc.StudentRules = sc.StudentRules()) -> tuple[Tables, DataFrame, int]:
    """Department changes in order. Accepting re-keys the student everywhere, rebuilds
    the email from the new ID, logs the change and advances the new cohort's serial.

    Departments must be known on both sides, and the log then bars a second change, so a
    student moves at most once.
    """
    depts = t.department.select(F.col("dept_id").alias("_d_v")).distinct().withColumn("dept_known", F.lit(True))
    ids = t.student.select(F.col("student_id").alias("_i_v")).distinct().withColumn("id_stored", F.lit(True))
    both = F.col("dept_id").isNotNull() & F.col("old_dept_id").isNotNull()
    b = sc.with_transfer_state(t, sc.transfer_requests(t, req))
    b = (b.join(depts, F.col("dept_id") == F.col("_d_v"), "left").drop("_d_v")
         .join(ids, F.col("student_id") == F.col("_i_v"), "left").drop("_i_v")
         .withColumn("dept_known", F.coalesce("dept_known", F.lit(False)) & both)
         .withColumn("id_stored", F.coalesce("id_stored", F.lit(False))))

    def step(cur: DataFrame) -> DataFrame:
        w = reliable_checkpoint(spark, running_before(cur.drop("moves", "id_delta", "message"), ["old_student_id"],
                                                      F.col("accepted").cast("int"), "moves"))
        acc = w.filter(F.col("accepted"))
        ev = (acc.select("request_seq", F.col("student_id").alias("_v"), F.lit(1).alias("_d"))
              .unionByName(acc.select("request_seq", F.col("old_student_id").alias("_v"), F.lit(-1).alias("_d"))))
        j = w.join(prior_sum(w, ["student_id"], ev, ["_v"], "_d", "id_delta"), "request_seq")
        logged = F.coalesce("changed_before", F.lit(False)) | (F.col("moves") > 0)
        message = sc.transfer_message(logged, F.col("grade_sum"), F.col("grade_count"), rules)
        other_holds = ((F.col("student_id") != F.col("old_student_id"))
                       & (F.col("id_stored").cast("int") + F.col("id_delta") > 0))
        constraint = ~F.col("dept_known") | F.col("student_id").isNull() | F.coalesce(other_holds, F.lit(False))
        return (j.withColumn("message", F.coalesce(message, F.when(constraint, F.lit("constraint"))))
                .withColumn("accepted", F.col("message").isNull()))

    zero = F.lit(0).cast("bigint")
    seed = b.withColumns({"moves": zero, "id_delta": zero, "message": F.lit(None).cast("string")})
    initial = (sc.transfer_message(F.col("changed_before"), F.col("grade_sum"), F.col("grade_count"), rules).isNull()
               & F.col("dept_known") & F.col("student_id").isNotNull())
    settled, rounds = settle(spark, seed, initial, step, label="transfer_students")
    verdicts = settled.select("request_seq", "accepted", "message")
    acc = settled.filter("accepted").withColumn("email_id", issued_email(F.col("student_id"), rules.email_suffix))
    students = (t.student.join(acc.select(F.col("old_student_id").alias("student_id")), "student_id", "left_anti")
                .unionByName(acc.select(*sc.STUDENT_COLUMNS)))
    rekey = acc.select(F.col("old_student_id").alias("student_id"), F.col("student_id").alias("_new"))
    enrollments = (t.student_courses.join(rekey, "student_id", "left")
                   .withColumn("student_id", F.coalesce("_new", "student_id")).drop("_new")
                   .select(*t.student_courses.columns))
    log = t.student_dept_change.unionByName(acc.select(
        "old_student_id", "old_dept_id", F.col("dept_id").alias("new_dept_id"), F.col("student_id").alias("new_student_id")))
    issued = (acc.groupBy("dept_id", F.substring("student_id", 1, 4).try_cast("int").alias("entry_year"))
              .agg(F.count(F.lit(1)).alias("_n")))
    cohorts = (t.valid_entry.join(issued, ["dept_id", "entry_year"], "left")
               .withColumn("seq_number", (F.col("seq_number") + F.coalesce("_n", F.lit(0))).cast("int"))
               .select(*t.valid_entry.columns))
    return (t.with_(student=students, student_courses=enrollments, student_dept_change=log, valid_entry=cohorts),
            verdicts, rounds)

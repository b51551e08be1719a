"""Department renames and deletions, carried through every table.

All requests are judged together: the state that one finds (who has a code, under what name, which
departments are gone) is the latest accepted change before it, looked up for all at once and again
until no verdict changes. The accepted code changes are then composed into one map from each code to the
last one it leads to, and the accepted deletions into one set. Each table is rewritten once, however many
requests there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions import fails
from registrar.operators import offering_checks as oc
from registrar.operators.enrollment_checks import course_lookup
from registrar.operators.ordered import SEQ, prior_value, prior_sum, release, reliable_checkpoint, settle
from registrar.sources import Tables

OFFER_KEY = oc.OFFER_KEY
MAX_CODE_LENGTH = 3
MAX_NAME_LENGTH = 40
#: The stored departments count as changes made before any request.
BEFORE_ALL = -(1 << 62)


def prefix() -> Column:
    """The department's code in a course ID."""
    return F.substring("course_id", 1, 3)


# ---- renames -----------------------------------------------------------------

def _code_states(t: Tables, accepted: DataFrame) -> DataFrame:
    """request_seq, code, state: from then on the code belongs to a department of that name, or to none."""
    held = lambda code, name: (F.col(code).alias("code"), F.struct(F.lit(True).alias("used"), F.col(name).alias("name")).alias("state"))
    left = F.struct(F.lit(False).alias("used"), F.lit(None).cast("string").alias("name"))
    return (t.department.select(F.lit(BEFORE_ALL).alias(SEQ), *held("dept_id", "dept_name"))
            .unionByName(accepted.select(SEQ, *held("target", "name")))
            .unionByName(accepted.filter("target <> dept_id").select(SEQ, F.col("dept_id").alias("code"), left.alias("state"))))


def judge_renames(spark: SparkSession, t: Tables, req: DataFrame) -> DataFrame:
    """request_seq, dept_id, target (the code afterwards), name (afterwards), rule and accepted."""
    asked = oc.department_rows(req, "update").select(
        SEQ, "dept_id", F.coalesce("new_dept_id", "dept_id").alias("target"), "new_dept_name")

    def step(cur: DataFrame) -> DataFrame:
        accepted = cur.filter("accepted")
        states = _code_states(t, accepted)
        found = prior_value(cur.select(SEQ, "dept_id", "target", "new_dept_name", "_prev"), "dept_id", states, "code", "state", "own")
        found = prior_value(found, "target", states, "code", "state", "there").withColumn("name", F.coalesce("new_dept_name", "own.name"))
        names = (t.department.select(F.lit(BEFORE_ALL).alias(SEQ), F.col("dept_name").alias("held"), F.lit(1).alias("change"))
                 .unionByName(accepted.select(SEQ, F.col("name").alias("held"), F.lit(1).alias("change")))
                 .unionByName(accepted.select(SEQ, F.col("own.name").alias("held"), F.lit(-1).alias("change"))))
        found = prior_value(found, "name", names, "held", "change", "holders", F.sum)
        others = F.col("holders") - F.col("name").eqNullSafe(F.col("own.name")).cast("int")
        rule = (F.when(~fails(F.col("own.used")), F.lit("missing"))
                .when((F.col("target") != F.col("dept_id")) & fails(F.col("there.used")), F.lit("code_in_use"))
                .when((F.char_length("target") > MAX_CODE_LENGTH) | fails(F.char_length("name") > MAX_NAME_LENGTH) | fails(others > 0),
                      F.lit("constraint")))
        return (found.withColumn("rule", rule).drop("there", "holders").withColumn("accepted", F.col("rule").isNull())
                .withColumn("_state", F.struct("accepted", "name", "own")))

    state = "struct<used:boolean,name:string>"
    seed = asked.withColumns({"own": F.lit(None).cast(state), "name": F.col("new_dept_name"), "rule": F.lit(None).cast("string"), "accepted": F.lit(False)})
    settled, _ = settle(spark, seed, F.struct("accepted", "name", "own"), step, label="rename_departments", flag="_state")
    return settled


def code_map(spark: SparkSession, accepted: DataFrame) -> DataFrame:
    """old and new code of every code that an accepted change ever replaced: where a row that has it
    now ends up, change after change."""
    moves = accepted.filter("target <> dept_id").select(SEQ, "dept_id", "target")
    # Seen backwards in time, the next change of a code is the latest one before.
    back = moves.select((-F.col(SEQ)).alias(SEQ), "dept_id", "target")
    told = back.select(SEQ, "dept_id", F.struct((-F.col(SEQ)).alias("at")).alias("next"))
    cur = reliable_checkpoint(spark, prior_value(back, "target", told, "dept_id", "next", "next").select(
        (-F.col(SEQ)).alias(SEQ), "dept_id", "target", F.col("next.at").alias("next")))
    while not cur.filter("next is not null").isEmpty():
        further = cur.select(F.col(SEQ).alias("next"), F.col("target").alias("_target"), F.col("next").alias("_next"))
        following = reliable_checkpoint(spark, cur.join(further, "next", "left").select(
            SEQ, "dept_id", F.coalesce("_target", "target").alias("target"), F.col("_next").alias("next")))
        release(spark, cur)
        cur = following
    return (cur.groupBy(F.col("dept_id").alias("old_code")).agg(F.min_by("target", SEQ).alias("new_code"))
            .filter("old_code <> new_code"))


def recoded(df: DataFrame, codes: DataFrame, *columns: str, course: bool = False) -> DataFrame:
    """``df`` with replaced codes in ``columns`` and, if asked, at the start of every course ID."""
    names = df.columns
    for column in columns:
        df = df.join(codes, F.col(column) == F.col("old_code"), "left").withColumn(column, F.coalesce("new_code", column)).select(*names)
    if course:
        changed = F.concat("new_code", F.substring("course_id", 4, 1 << 20))
        df = df.join(codes, prefix() == F.col("old_code"), "left").withColumn("course_id", F.coalesce(changed, "course_id")).select(*names)
    return df


def rename_departments(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame]:
    """Renames and code changes in order; a new code is carried into every table."""
    judged = judge_renames(spark, t, req)
    accepted = judged.filter("accepted")
    last = F.max_by("state", SEQ).alias("state")
    department = (_code_states(t, accepted).groupBy("code").agg(last).filter("state.used")
                  .select(F.col("code").alias("dept_id"), F.col("state.name").alias("dept_name")))
    new = t.with_(department=department)
    if not accepted.filter("target <> dept_id").isEmpty():
        codes = code_map(spark, accepted)
        new = new.with_(
            student=recoded(t.student, codes, "dept_id"), professor=recoded(t.professor, codes, "dept_id"),
            courses=recoded(t.courses, codes, "dept_id", course=True), valid_entry=recoded(t.valid_entry, codes, "dept_id"),
            student_dept_change=recoded(t.student_dept_change, codes, "old_dept_id", "new_dept_id"),
            course_offers=recoded(t.course_offers, codes, course=True), student_courses=recoded(t.student_courses, codes, course=True))
    return new, judged.select(SEQ, "accepted", "rule")


# ---- deletions ---------------------------------------------------------------

def _department_facts(t: Tables, asked: DataFrame) -> DataFrame:
    """dept_id and what no deletion changes: used, students, named (by a cohort, the log or an
    enrollment that outlives its course)."""
    offered = t.course_offers.select(*OFFER_KEY)
    own = t.student_courses.join(asked, prefix() == F.col("dept_id"), "left_semi")
    left = own.join(t.courses.select("course_id"), "course_id", "left_semi").join(offered, OFFER_KEY, "left_anti")
    facts = [(t.department.select("dept_id"), "used"), (t.student.select("dept_id"), "students"), (t.valid_entry.select("dept_id"), "named"),
             (t.student_dept_change.select(F.explode(F.array("old_dept_id", "new_dept_id")).alias("dept_id")), "named"),
             (left.select(prefix().alias("dept_id")), "named")]
    every = reduce(DataFrame.unionByName, [df.join(asked, "dept_id", "left_semi").select("dept_id", F.lit(fact).alias("fact")) for df, fact in facts])
    return every.groupBy("dept_id").agg(*[F.max(F.col("fact") == name).alias(name) for name in ("used", "students", "named")])


def _needs(t: Tables, asked: DataFrame) -> DataFrame:
    """dept_id, other: a department can go only once the other one has, since a course of the other names it
    or is taught by its professor. ``other`` is '' where a course is not stored and so never goes."""
    named = t.courses.join(asked, "dept_id", "left_semi").select("dept_id", prefix().alias("other"))
    stored = t.courses.select("course_id").distinct().withColumn("stored", F.lit(True))
    taught = (t.course_offers.join(t.professor.join(asked, "dept_id", "left_semi").select("professor_id", "dept_id"), "professor_id")
              .join(stored, "course_id", "left").select("dept_id", F.when(F.col("stored"), prefix()).otherwise("").alias("other")))
    return named.unionByName(taught).filter("dept_id <> other").distinct()


def _refunds(t: Tables, departments: DataFrame) -> DataFrame:
    """dept_id, student_id and the credits that go with the enrollments in the department's offerings."""
    removed = (t.student_courses.withColumn("dept_id", prefix()).join(departments, "dept_id", "left_semi")
               .join(t.course_offers.select(*OFFER_KEY), OFFER_KEY, "left_semi"))
    return (removed.join(course_lookup(t).select("course_id", "c"), "course_id")
            .groupBy("dept_id", "student_id").agg(F.sum(F.coalesce("c", F.lit(0))).cast("bigint").alias("refund")))


def delete_departments(spark: SparkSession, t: Tables, req: DataFrame) -> tuple[Tables, DataFrame]:
    """Deletions in order; an empty department goes with its courses, professors,
    offerings and their enrollments, refunding the credits once."""
    asked = oc.department_rows(req, "delete").select(SEQ, "dept_id")
    facts = _department_facts(t, asked.select("dept_id").distinct())
    asked = reliable_checkpoint(spark, asked.join(facts, "dept_id", "left"))
    fixed = (F.when(~fails(F.col("used")), F.lit("missing")).when(fails(F.col("students")), F.lit("has_students"))
             .when(fails(F.col("named")), F.lit("constraint")))
    # Few departments are empty, so what follows reads little.
    empty = asked.filter(fixed.isNull()).select(SEQ, "dept_id")
    departments = empty.select("dept_id").distinct()
    needs = reliable_checkpoint(spark, empty.join(_needs(t, departments), "dept_id"))
    refunds = reliable_checkpoint(spark, _refunds(t, departments))
    balances = t.student.select("student_id", "tot_credits").dropDuplicates(["student_id"])
    pairs = reliable_checkpoint(spark, empty.join(refunds, "dept_id").join(balances, "student_id"))

    def step(cur: DataFrame) -> DataFrame:
        gone = cur.filter("accepted")
        before = prior_sum(cur, ["dept_id"], gone, ["dept_id"], F.lit(1), "gone")
        met = prior_sum(needs, ["other"], gone, ["dept_id"], F.lit(1), "met", ids=(SEQ, "other"))
        spent = prior_sum(pairs, ["student_id"], pairs.join(gone.select(SEQ), SEQ, "left_semi"), ["student_id"], "refund", "spent", ids=(SEQ, "student_id"))
        blocked = (met.filter("met = 0").select(SEQ).unionByName(
            pairs.join(spent, [SEQ, "student_id"]).filter("tot_credits - spent - refund < 0").select(SEQ))
            .distinct().withColumn("blocked", F.lit(True)))
        rule = F.when(F.col("gone") > 0, F.lit("missing")).when(F.col("blocked"), F.lit("constraint"))
        return (cur.drop("rule").join(before, SEQ).join(blocked, SEQ, "left").withColumn("rule", rule).drop("gone", "blocked")
                .withColumn("accepted", F.col("rule").isNull()))

    settled, _ = settle(spark, empty.withColumn("rule", F.lit(None).cast("string")), F.lit(True), step, label="delete_departments")
    rule = F.when(fixed.isNotNull(), fixed).otherwise(F.col("rule"))
    message = F.when(F.col("rule") == "has_students", oc.MSG_HAS_STUDENTS).when(F.col("rule") == "constraint", "constraint violation")
    verdicts = (asked.join(settled.select(SEQ, "rule"), SEQ, "left").withColumn("rule", rule)
                .select(SEQ, F.col("rule").isNull().alias("accepted"), "rule", message.alias("message")))
    return apply_deletions(t, settled.filter("accepted").select("dept_id"), refunds), verdicts


DELETE_CHANGES = ("department", "courses", "professor", "course_offers", "student_courses", "student")


def apply_deletions(t: Tables, gone: DataFrame, refunds: DataFrame) -> Tables:
    courses = t.courses.select("course_id", prefix().alias("dept_id")).join(gone, "dept_id", "left_semi").select("course_id")
    offers = t.course_offers.join(courses, "course_id", "left_semi").select(*OFFER_KEY)
    spent = refunds.join(gone, "dept_id", "left_semi").groupBy("student_id").agg(F.sum("refund").alias("_r"))
    students = (t.student.join(spent, "student_id", "left")
                .withColumn("tot_credits", (F.col("tot_credits") - F.coalesce("_r", F.lit(0))).cast("int"))
                .select(*t.student.columns))
    return t.with_(
        department=t.department.join(gone, "dept_id", "left_anti"), courses=t.courses.join(courses, "course_id", "left_anti"),
        professor=t.professor.join(gone, "dept_id", "left_anti").select(*t.professor.columns),
        course_offers=t.course_offers.join(offers, OFFER_KEY, "left_anti").select(*t.course_offers.columns),
        student_courses=t.student_courses.join(offers, OFFER_KEY, "left_anti").select(*t.student_courses.columns), student=students)

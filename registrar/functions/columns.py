"""Column expressions shared by every operator.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain of every email address the university issues: <student_id>@<dept><suffix>.
EMAIL_SUFFIX = ".example.edu"

# An integer text: an optional sign followed by ASCII digits (\z: no trailing newline).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Drop trailing blanks, which never count in CHAR columns."""
    return F.rtrim(col(c))


def int_text(c: str | Column) -> Column:
    """Read a text as an integer; null when it is not an optional sign and digits."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def unparsable(c: str | Column) -> Column:
    """True when a non-null text is not an integer."""
    c = col(c)
    return c.isNotNull() & ~c.rlike(INTEGER_TEXT)


def round_half_away(c: str | Column) -> Column:
    """Round a decimal to an integer, halves away from zero (Spark's HALF_UP)."""
    return F.round(col(c), 0).cast("int")


def passes(pred: Column) -> Column:
    """A check holds unless it is false: a null comparison passes."""
    return F.coalesce(pred, F.lit(True))


def fails(pred: Column) -> Column:
    """A guard fires only when it is true: a null guard does not fire."""
    return F.coalesce(pred, F.lit(False))


def first_rule(*cases: tuple[Column, str]) -> Column:
    """The name of the first case whose condition is true, else null."""
    out = None
    for cond, name in cases:
        out = (F.when(fails(cond), F.lit(name)) if out is None
               else out.when(fails(cond), F.lit(name)))
    return out


def key_text(*parts: str | Column) -> Column:
    """Key parts without trailing blanks joined by '|', a null part as empty text."""
    return F.concat_ws("|", *[F.coalesce(trimmed(col(p).cast("string")), F.lit("")) for p in parts])


def mean_double(c: str | Column) -> Column:
    """Exact decimal sum divided by the count, as double (stable across engines)."""
    c = col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def decimal_lit(v: str) -> Column:
    return F.lit(Decimal(v))


# ---- structured student IDs: YYYY + DDD + NNN -------------------------------

def id_year_text(sid: Column) -> Column:
    return F.substring(sid, 1, 4)


def id_dept(sid: Column) -> Column:
    """Characters 5-7; null only when the ID is shorter than 5 characters."""
    return F.when(F.length(sid) >= 5, F.substring(sid, 5, 3))


def id_serial_text(sid: Column) -> Column:
    return F.right(sid, F.lit(3))


def session_year_text(session: Column) -> Column:
    return F.substring(session, 1, 4)


def email_matches(email: Column, sid: Column, suffix: str = EMAIL_SUFFIX) -> Column:
    """The email rule of admission: null passes; else it has '@', the domain after
    the first '@' is the ID's department plus the suffix, and it starts with the ID.
    Exact comparisons: case matters."""
    at = F.instr(email, "@")
    domain = F.substring(email, at + 1, F.lit(1 << 20))
    ok = (at > 0) & (domain == F.concat(id_dept(sid), F.lit(suffix))) & \
         (F.substring(email, 1, 10) == sid)
    return email.isNull() | F.coalesce(ok, F.lit(False))


def issued_email(sid: Column, suffix: str = EMAIL_SUFFIX) -> Column:
    """The address issued to a student ID: <id>@<dept inside the ID><suffix>."""
    return F.concat(sid, F.lit("@"), F.substring(sid, 5, 3), F.lit(suffix))

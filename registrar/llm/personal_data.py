"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything is a DataFrame expression. Splitting a text by a pattern gives what lies between its
matches, so running sums of lengths place every match in code points. Card numbers must pass
Luhn's check and bank accounts (IBAN) the remainder by 97. Addresses, card and phone numbers of
the right form are always spans; a bank account or a secret (key, token, password) is one if its
score reaches ``min_score``, which words such as "password" just before it help to reach.

Defined results for odd input: a null text counts as empty and has no spans; repeated rows are
judged one by one; an empty table gives an empty result; other columns take no part. Work stays
within the row, and every pattern runs in time proportional to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


@dataclass(frozen=True)
class Kind:
    """``needs``: a cheap pattern without which a text holds no match. ``always``: a confirmed
    match is a span whatever its score. ``part``: what of a confirmed match is the span."""

    name: str
    pattern: str
    needs: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True
    part: Callable[[Column], Column] = lambda v: v


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _card(value: Column) -> Column:
    return F.char_length(_digits(value)).between(13, 19) & _luhn(_digits(value))


def _ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _iban(value: Column) -> Column:
    """Letters count as 10 to 35; the first four characters go last; the remainder by 97 is 1."""
    compact = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return F.char_length(compact).between(15, 34) & (rest == 1)


def _account(value: Column) -> Column:
    """A confirmed account number at the start of the match, which may have run on into capital words."""
    words = F.split(value, " ")
    shorter = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda n: F.array_join(F.slice(words, 1, F.size(words) - n), " "))
    return F.get(F.filter(shorter, _iban), F.lit(0))


def _secret(value: Column) -> Column:
    return value.rlike("[A-Za-z]") & (F.char_length(F.regexp_replace(value, "[^0-9]", "")) >= 2)


# A match may begin where the last one ended or where its first run of characters does. That finds
# the same matches as trying every character of a run, in linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda v: F.lit(True), 0.9, r"(?i)e-?mail|contact|write to"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _ip, 0.6,
         r"(?i)\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", "[0-9][\x20-]?[0-9]", _card, 0.8, r"(?i)card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda v: F.char_length(_digits(v)).between(9, 15), 0.7, r"(?i)phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", lambda v: _account(v).isNotNull(), 0.9, r"(?i)iban|account|bank", False, _account),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])(?:AKIA[A-Z0-9]{16}(?![A-Za-z0-9+/_-])|[A-Za-z0-9+/_-]{12,}+)",
         "[0-9]", _secret, 0.3, r"(?i)(?:passw(?:or)?d|token|secret|api.?key|credential)[\x20\"':=]*$", False),
)
CONTEXT_BONUS, KNOWN_FORM_BONUS = 0.4, 0.5


def _spans(kind: Kind, text: Column, near: int, min_score: float) -> Column:
    """The kind's confirmed matches in a text, by start."""
    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        around = F.right(x["gap"], F.lit(near)) if not kind.always else F.concat_ws(
            " ", F.right(x["gap"], F.lit(near)), F.left(x["after"], F.lit(near)))
        score = F.lit(kind.score) + F.when(around.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0) + F.when(
            F.startswith(x["hit"], F.lit("AKIA")), KNOWN_FORM_BONUS).otherwise(0.0)
        score = F.least(F.lit(1.0), score)
        taken = x["hit"].isNotNull() & kind.confirmed(x["hit"])
        if not kind.always:
            taken = taken & (score >= min_score)
        value = kind.part(x["hit"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.char_length(value)).alias("end"),
                        value.alias("value"), score.alias("score"))
        return F.struct(end.alias("at"), F.when(taken, F.concat(acc["spans"], F.array(span).cast(SPANS)))
                        .otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("hit"),
                          F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))).alias("after"))
    pieces = pieces.cast("array<struct<gap:string,hit:string,after:string>>")
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(kind.needs), found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", kinds: tuple[Kind, ...] = KINDS,
                       near: int = 40, min_score: float = 0.6) -> DataFrame:
    """``docs`` with a column ``into``: spans (kind, start, end, value, score) by kind, then start.

    Positions are code points from 0; ``end`` is exclusive. A column of that name is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans(k, body, near, min_score) for k in kinds]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["parts"], F.array(
                F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))).otherwise(acc["parts"]).alias("parts"))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                       lambda acc: F.concat(F.array_join(acc["parts"], ""),
                                            F.substring(text, acc["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)

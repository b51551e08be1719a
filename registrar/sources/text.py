"""Tables as delimited text: one line for each row, whatever its values hold.

Fields stand in column order between tabs. ``\\N`` is null; a backslash, tab or line break inside a value is
written as ``\\\\``, ``\\t``, ``\\n`` or ``\\r``. Files can therefore be cut at any line break and read in
parallel. This is the text format in which PostgreSQL copies tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.functions import trimmed
from registrar.sources.schema import TableSpec

NULL = "\\N"
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"
WHOLE = r"^\s*[+-]?[0-9]+\s*\z"


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def text_fields(spec: TableSpec) -> dict[str, Column]:
    """Each column's value as it stands in a line."""
    return {c: F.coalesce(_replaced(F.col(c).cast("string"), [("\\", "\\\\"), *ESCAPES]), F.lit(NULL)) for c, _ in spec.columns}


def write_lines(fields: DataFrame, path: str) -> None:
    """Write rows of ``fields`` (one array of strings) as lines."""
    fields.select(F.array_join(F.col(fields.columns[0]), "\t").alias("value")).write.text(path)


def _value(field: Column) -> Column:
    """The text that a field stands for. Doubled backslashes part the rest, so that no other escape
    is read across them."""
    plain = F.array_join(F.transform(F.split(field, r"\\\\"), lambda part: _replaced(part, [(new, old) for old, new in ESCAPES])), "\\")
    return F.when(field != NULL, F.when(F.contains(field, F.lit("\\")), plain).otherwise(field))


def read_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns, typed, with ``first_value`` and ``failure``: the first column that does not fit and
    why ('missing', 'type' or 'too_long'), null for a line that fits. Fields beyond the last column are 'extra'.

    Blanks around numbers don't count, nor do trailing blanks of text. Nulls always fit.
    """
    names = [c for c, _ in spec.columns]
    fields = F.split("value", "\t", -1)
    texts = lines.select(F.size(fields).alias("_fields"), *[_value(F.get(fields, F.lit(i))).alias(c) for i, c in enumerate(names)])
    typed, failures = [], []
    for i, (name, kind) in enumerate(spec.columns):
        reason = F.when(F.col("_fields") <= i, "missing")
        if isinstance(kind, T.StringType):
            typed.append(F.col(name))
            if spec.max_length.get(name) is not None:
                reason = reason.when(F.char_length(trimmed(name)) > spec.max_length[name], "too_long")
        else:
            form = WHOLE if isinstance(kind, T.IntegerType) else NUMBER
            number = F.when(F.col(name).rlike(form), F.regexp_replace(name, r"\s", "").try_cast(kind))
            typed.append(number.alias(name))
            reason = reason.when(F.col(name).isNotNull() & number.isNull(), "type")
        failures.append(F.when(reason.isNotNull(), F.struct(F.lit(name).alias("column_name"), reason.alias("reason"))))
    failures.append(F.when(F.col("_fields") > len(names), F.struct(F.lit(names[-1]).alias("column_name"), F.lit("extra").alias("reason"))))
    return texts.select(*typed, trimmed(names[0]).alias("first_value"), F.coalesce(*failures).alias("failure"))

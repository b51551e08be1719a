"""Small tables built in tests, with the declared schemas."""

from __future__ import annotations

from decimal import Decimal

from registrar.sources import SNAPSHOT, Tables


def tables(spark, **rows) -> Tables:
    """A snapshot bundle; tables not given are empty. Rows are tuples in schema order."""
    out = {}
    for spec in SNAPSHOT:
        data = [tuple(Decimal(v) if isinstance(v, str) and spec.schema[i].dataType.typeName() == "decimal" else v
                      for i, v in enumerate(r)) for r in rows.get(spec.name, [])]
        out[spec.name] = spark.createDataFrame(data, spec.schema)
    return Tables(**out)


def collect(df, *cols) -> set:
    """The set of values (one column) or tuples (several columns)."""
    if len(cols) == 1:
        return {r[cols[0]] for r in df.collect()}
    return {tuple(r[c] for c in cols) for r in df.collect()}

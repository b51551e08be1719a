"""A snapshot in which every declared rule holds, and the rows that had to go for it.

Rows are removed for the first of three reasons: a broken check, a key or unique value that another row
has first, and a reference to a row that is gone. References never lead back to the table they start from,
so tables are cleaned parents first and each is read once: when a table's turn comes, the rows that
its parents keep are final.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.functions import fails, key_text
from registrar.operators.integrity import DOMAIN_CHECKS, REFERENCES
from registrar.operators.ordered import reliable_checkpoint
from registrar.sources import SNAPSHOT, SPECS, Tables
from registrar.sources.schema import TableSpec

#: Columns that no two rows may share. Professors may share a contact number.
UNIQUE = [(s.name, c) for s in SNAPSHOT for c in s.unique]


def parents_first() -> list[TableSpec]:
    """The tables in an order in which references point backwards only."""
    ordered: list[TableSpec] = []
    while len(ordered) < len(SNAPSHOT):
        done = {s.name for s in ordered}
        ordered += [s for s in SNAPSHOT if s.name not in done
                    and all(parent in done for child, _, parent, _ in REFERENCES if child == s.name)]
    return ordered


def broken_check(spec: TableSpec) -> Column:
    """Whether a row breaks a declared check; comparisons with null don't."""
    broken = [~F.expr(rule) for table, _, rule in DOMAIN_CHECKS if table == spec.name]
    if spec.name == "courses":
        broken += [F.substring("course_id", 1, 3) != F.col("dept_id"), ~F.substring("course_id", 4, 3).rlike(r"^[0-9]{3}\z")]
    return reduce(lambda a, b: a | b, map(fails, broken), F.lit(False))


def marked_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with ``repeats``: whether a row with a smaller key has the same value in a unique column,
    or a smaller row has the same key."""
    key, shared = F.struct(*spec.key), F.lit(False)
    for table, column in UNIQUE:
        if table == spec.name:
            # Few values occur twice, so the joined side is small; nulls, which may be many, never take part.
            first = (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value"))
                     .agg(F.min(key).alias(f"_first_{column}"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
            df = df.join(first, F.col(column) == F.col("_value"), "left").drop("_value")
            shared = shared | fails(F.col(f"_first_{column}") < key)
    others = [c for c, _ in spec.columns if c not in spec.key]
    place = F.row_number().over(Window.partitionBy(*spec.key).orderBy(*others)) if others else F.lit(1)
    return df.withColumn("repeats", shared | (place > 1)).select(*[c for c, _ in spec.columns], "repeats")


def without_parent(df: DataFrame, spec: TableSpec, kept: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``orphaned``: whether a value that is not null names no row that its table keeps."""
    orphaned = F.lit(False)
    for table, column, parent, parent_column in REFERENCES:
        if table == spec.name:
            found = f"_found_{column}"
            keys = kept[parent].select(F.col(parent_column).alias("_key"), F.lit(True).alias(found))
            df = df.join(keys, F.col(column) == F.col("_key"), "left").drop("_key")
            orphaned = orphaned | (F.col(column).isNotNull() & F.col(found).isNull())
    return df.withColumn("orphaned", orphaned)


def clean_snapshot(spark: SparkSession, t: Tables) -> tuple[Tables, dict[str, DataFrame]]:
    """The cleaned tables, and for each table the rows removed from it with the ``rule`` they broke."""
    kept, removed = {}, {}
    for spec in parents_first():
        columns = [c for c, _ in spec.columns]
        judged = getattr(t, spec.name).withColumn("broken", broken_check(spec))
        sound = without_parent(marked_duplicates(judged.filter(~F.col("broken")), spec), spec, kept)
        rule = F.when(F.col("repeats"), "duplicate").when(F.col("orphaned"), "reference")
        marked = reliable_checkpoint(spark, sound.select(*columns, rule.alias("rule")).unionByName(
            judged.filter("broken").select(*columns, F.lit("check").alias("rule"))))
        kept[spec.name] = marked.filter("rule is null").drop("rule")
        removed[spec.name] = marked.filter("rule is not null")
    return Tables(**kept), removed


def removed_rows(removed: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_key and rule of every removed row."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), key_text(*SPECS[name].key).alias("row_key"), "rule")
                                          for name, df in removed.items()])


# ---- reference SQL -----------------------------------------------------------

def _removed_sql() -> str:
    """The same in SQL: each table's rows with their rule, parents first."""
    checks = {
        "student": "tot_credits < 0", "courses": "credits <= 0 OR substr(course_id, 1, 3) <> dept_id "
        "OR NOT regexp_full_match(substr(course_id, 4, 3), '[0-9]{3}')",
        "student_courses": "semester NOT IN (1, 2) OR grade < 0 OR grade > 10", "course_offers": "semester NOT IN (1, 2)",
        "professor": "resign_year < start_year"}
    parts = []
    for spec in parents_first():
        n, key = spec.name, ", ".join(spec.key)
        columns = ", ".join(f"rtrim({c}) AS {c}" if c in spec.string_columns else c for c, _ in spec.columns)
        others = ", ".join(f"{c} NULLS FIRST" for c, _ in spec.columns if c not in spec.key)
        shared = "".join(f" OR EXISTS (SELECT 1 FROM {n}_sound o WHERE o.{c} = s.{c} AND o.{spec.key[0]} < s.{spec.key[0]})" for c in spec.unique)
        lost = "".join(f" OR (s.{c} IS NOT NULL AND s.{c} NOT IN (SELECT {pc} FROM {p}_judged WHERE rule IS NULL))"
                       for table, c, p, pc in REFERENCES if table == n)
        parts += [f"{n}_all AS (SELECT {columns}, row_number() OVER () AS place FROM {n})",
                  f"{n}_sound AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {others}) AS nth FROM {n}_all "
                  f"WHERE NOT coalesce({checks.get(n, 'false')}, false))",
                  f"{n}_judged AS (SELECT *, CASE WHEN nth > 1{shared} THEN 'duplicate' WHEN false{lost} THEN 'reference' END AS rule FROM {n}_sound s)"]
    told = " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, concat_ws('|', {', '.join(s.key)}) AS row_key, coalesce(j.rule, 'check') AS rule "
        f"FROM {s.name}_all a LEFT JOIN (SELECT place, rule FROM {s.name}_judged) j USING (place) WHERE j.place IS NULL OR j.rule IS NOT NULL"
        for s in SNAPSHOT)
    return f"WITH {', '.join(parts)} {told}"


REMOVED_ROWS_SQL = _removed_sql()

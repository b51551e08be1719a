"""Typed scans, conformance, writes and SQL registration of the academic tables.

A table lives at ``<data_dir>/<name>.parquet``. Snapshot tables are read with their
declared schema and conformed: CHAR padding (trailing blanks) is removed from every
string column, so all later comparisons are plain equality. Request feeds are read
as stored; their operators trim what they compare.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions import key_text, trimmed
from registrar.sources.schema import REQUEST_SCHEMAS, SNAPSHOT, SPECS, TableSpec


@dataclass(frozen=True)
class Tables:
    """The eight snapshot tables. Operators return a new bundle; none mutates."""

    department: DataFrame
    student: DataFrame
    courses: DataFrame
    student_courses: DataFrame
    professor: DataFrame
    course_offers: DataFrame
    valid_entry: DataFrame
    student_dept_change: DataFrame

    def with_(self, **changed: DataFrame) -> "Tables":
        return replace(self, **changed)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference), values as stored."""
    schema = SPECS[name].schema if name in SPECS else REQUEST_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trailing blanks removed from every string column; order and types kept."""
    strings = set(spec.string_columns)
    return df.select([trimmed(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The eight snapshot tables, typed and conformed."""
    return Tables(**{s.name: conform(read_raw(spark, data_dir, s.name), s) for s in SNAPSHOT})


def read_requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def dedupe_requests(df: DataFrame, *ops: str) -> DataFrame:
    """Replays share a request_seq and are equal in every column: keep one. Naming the wanted ``ops``
    here filters before that, in the scan itself."""
    return (df.filter(F.col("op").isin(*ops)) if ops else df).dropDuplicates(["request_seq"])


def too_long_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, string column) whose trimmed value exceeds the declared length.

    A single projection per table builds the candidate array, then one explode:
    the table is scanned once however many columns are checked.
    """
    checks = [(c, n) for c, n in spec.max_length.items() if n is not None]
    cands = F.array(*[
        F.when(F.char_length(trimmed(c)) > n,
               F.struct(F.lit(c).alias("column_name"),
                        F.char_length(trimmed(c)).cast("int").alias("char_length")))
        for c, n in checks])
    return (df.select(key_text(*spec.key).alias("row_key"), F.explode(cands).alias("v"))
            .filter(F.col("v").isNotNull())
            .select(F.lit(spec.name).alias("table_name"), "v.column_name", "v.char_length",
                    "row_key"))


def within_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose every string value fits its declared length (after trimming)."""
    cond = F.lit(True)
    for c, n in spec.max_length.items():
        if n is not None:
            cond = cond & F.coalesce(F.char_length(trimmed(c)) <= n, F.lit(True))
    return df.filter(cond)


def write_tables(tables: dict[str, DataFrame] | Tables, out_dir: str) -> None:
    """Persist each table to ``<out_dir>/<name>.parquet``, a directory readers use once complete."""
    items = tables.items() if isinstance(tables, Tables) else tables.items()
    for name, df in items:
        df.write.mode("overwrite").parquet(table_path(out_dir, name))


def register_views(tables: dict[str, DataFrame] | Tables) -> None:
    """Expose tables and reports to SQL by name."""
    items = tables.items() if isinstance(tables, Tables) else tables.items()
    for name, df in items:
        df.createOrReplaceTempView(name)


# ---- shared working folders --------------------------------------------------

def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session. Only a local-mode session without one gets a
    private folder, since all its tasks run on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="registrar-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for a job's written tables: under ``spark.registrar.output.dir``
    when set, else under the checkpoint folder."""
    base = spark.conf.get("spark.registrar.output.dir", None) or os.path.join(
        checkpoint_dir(spark), "registrar-output")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"

"""Micro-batch runner: keep derived tables exact while a request feed streams in.

Each micro-batch of the feed is appended to a durable change log under the job's
folder, keyed by batch id, so a batch replayed after a failure overwrites its own
slot and is never applied twice. Then a new version of the derived tables is
written and a small marker names the latest complete version:

* **incremental path**: when the batch's new requests (replays of logged requests
  removed) all come after the log's highest request_seq, earlier verdicts cannot
  change, so only the new requests are applied, to the previous version;
* **full path**: when some request arrives late (a smaller request_seq than one
  already applied), the version is re-derived from the snapshot and the whole log.

Either way the log is deduplicated by request_seq and applied in request_seq
order, so late rows, replays and restarts (resuming from the streaming checkpoint
in the same folder) all give the result of the offline job.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources import REQUEST_SCHEMAS
from registrar.sources.tables import output_dir, table_path

log_ = logging.getLogger(__name__)

# Reads a table of the version being written, by name.
Written = Callable[[str], DataFrame]
# A version's tables in the order of writing; one that builds on an earlier one is given as a function.
Derived = dict[str, DataFrame | Callable[[Written], DataFrame]]
Derive = Callable[[SparkSession, DataFrame], Derived]
Advance = Callable[[SparkSession, DataFrame, str], Derived]


def feed_source(data_dir: str, feed: str) -> str:
    """A path the file stream source accepts: the feed folder, or a one-file glob."""
    path = table_path(data_dir, feed)
    if os.path.isdir(path) or "://" in path:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _latest(spark: SparkSession, out: str):
    try:
        row = spark.read.parquet(f"{out}/latest").first()
    except AnalysisException:
        return None
    return row


def write_version(spark: SparkSession, version: str, tables: Derived) -> None:
    schemas = {}

    def written(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(table_path(version, name))

    for name, table in tables.items():
        df = table(written) if callable(table) else table
        df.write.mode("overwrite").parquet(table_path(version, name))
        schemas[name] = df.schema


def run_stream(spark: SparkSession, data_dir: str, feed: str, derive: Derive, label: str,
               out_dir: str | None = None, max_files_per_trigger: int | None = None,
               advance: Advance | None = None) -> str:
    """Stream ``feed`` to completion (available-now trigger) and return the folder of the
    latest derived version. Reusing ``out_dir`` resumes where the last run stopped.

    ``derive(spark, log)`` builds a version from the whole log; ``advance(spark, new,
    previous_version)`` builds it from the previous version and requests that all
    come after it."""
    out = (out_dir or output_dir(spark, label)).rstrip("/")
    schema = REQUEST_SCHEMAS[feed]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_source(data_dir, feed))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")
        log = spark.read.schema(schema).parquet(f"{out}/log/batch=*")
        prev = _latest(spark, out)
        version = f"{out}/versions/{batch_id}"
        tables = None
        high = None
        if advance is not None and prev is not None and prev["batch"] < batch_id:
            earlier = spark.read.parquet(f"{out}/log").filter(F.col("batch") <= prev["batch"]).select("request_seq")
            new = (spark.read.schema(schema).parquet(f"{out}/log/batch={batch_id}")
                   .join(earlier, "request_seq", "left_anti"))
            low, high = new.agg(F.min("request_seq"), F.max("request_seq")).first()
            if low is None:
                tables = {name: spark.read.parquet(table_path(prev["version"], name)) for name in prev["names"]}
                high = prev["high"]
            elif prev["high"] is None or low > prev["high"]:
                tables = advance(spark, new, prev["version"])
        if tables is None:
            log_.info("%s batch %d: re-derived from the whole log", label, batch_id)
            tables = derive(spark, log)
            high = log.agg(F.max("request_seq")).first()[0]
        else:
            log_.info("%s batch %d: applied incrementally", label, batch_id)
        write_version(spark, version, tables)
        spark.createDataFrame([(int(batch_id), version, high, sorted(tables))],
                              "batch bigint, version string, high bigint, names array<string>") \
            .write.mode("overwrite").parquet(f"{out}/latest")

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = _latest(spark, out)
    if latest is None:
        version = f"{out}/versions/empty"
        write_version(spark, version, derive(spark, spark.createDataFrame([], schema)))
        return version
    return latest["version"]

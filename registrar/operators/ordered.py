"""Ordered resolution of request batches as Spark jobs.

A batch of requests must be judged as if each were its own transaction, in
request_seq order: a verdict depends on the effects of *accepted* earlier
requests (seats taken, serials issued, credits moved). We resolve this without
a serial loop:

1. Every request gets the static part of its verdict from one join with the
   snapshot.
2. Given a guess of which requests are accepted, each dynamic quantity (seats
   taken before me, serials issued before me, credits held before me, ...) is a
   running sum of accepted events with the same key and a smaller request_seq:
   a window over that key (``prior_sum``).
3. The verdicts recomputed from those sums are the next guess. Iterate until
   no verdict changes.

A verdict depends only on verdicts of earlier requests, so by induction on
request_seq the fixed point is unique and equals serial execution: after round
k at least the first k requests are settled, so the loop always terminates. In
practice chains are short and a few rounds suffice. Each round is checkpointed
to the shared checkpoint folder, so lineage stays one round deep and a lost
executor recomputes at most one round.

Hot keys (one offering holding a large share of all requests) use
``prior_sum_bucketed``: the key's timeline is split into request_seq ranges,
each range summed in its own task, and the per-range totals prefix-summed in a
table of keys x ranges.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.sources import checkpoint_dir

log = logging.getLogger(__name__)

SEQ = "request_seq"


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def prior_sum(probes: DataFrame, probe_keys: Sequence[str | Column],
              events: DataFrame, event_keys: Sequence[str | Column],
              value: str | Column, out: str, ids: Sequence[str] = (SEQ,)) -> DataFrame:
    """(ids..., out): for each probe row, the sum of ``value`` over events with
    equal key and a smaller request_seq (0 when none).

    Probes and events are unioned and one window per key sums events in order; a
    probe sorts before an event with the same request_seq, so a request never sees
    its own event. Keys with a null part never match. ``ids`` identify a probe row
    (request_seq unless a request probes several keys).
    """
    n = len(probe_keys)
    kcols = [f"_k{i}" for i in range(n)]
    extra = [c for c in ids if c != SEQ]
    value = F.col(value) if isinstance(value, str) else value
    p = probes.select(*[k.alias(c) for k, c in zip(_keys(probe_keys), kcols)], *extra,
                      F.col(SEQ).alias("_s"), F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_v"))
    e = events.select(*[k.alias(c) for k, c in zip(_keys(event_keys), kcols)],
                      *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in extra],
                      F.col(SEQ).alias("_s"), F.lit(1).alias("_kind"), value.cast("bigint").alias("_v"))
    present = F.lit(True)
    for c in kcols:
        present = present & F.col(c).isNotNull()
    w = (Window.partitionBy(*kcols).orderBy("_s", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = (p.filter(present).unionByName(e.filter(present))
              .withColumn("_run", F.sum("_v").over(w))
              .filter(F.col("_kind") == 0)
              .select(F.col("_s").alias(SEQ), *extra, F.col("_run").alias(out)))
    return (probes.select(*ids).join(summed, list(ids), "left")
            .select(*ids, F.coalesce(F.col(out), F.lit(0).cast("bigint")).alias(out)))


def prior_value(probes: DataFrame, probe_key: str, events: DataFrame, event_key: str, value: str, out: str,
                combine: Callable[[str], Column] = lambda v: F.last(v, ignorenulls=True)) -> DataFrame:
    """``probes`` with ``out``: the ``value`` of the latest event with an equal key and a smaller
    request_seq, or what ``combine`` makes of all such values; null when there is none."""
    rows = probes.withColumns({"_k": F.col(probe_key), "_kind": F.lit(0)})
    told = events.select(F.col(event_key).alias("_k"), SEQ, F.lit(1).alias("_kind"), F.col(value).alias("_v"))
    before = Window.partitionBy("_k").orderBy(SEQ, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.unionByName(told.filter("_k is not null"), allowMissingColumns=True)
            .withColumn(out, combine("_v").over(before)).filter("_kind = 0").drop("_k", "_kind", "_v"))


def seq_bounds(df: DataFrame, buckets: int = 64, relative_error: float = 0.001) -> list[int]:
    """Approximate request_seq quantiles splitting a batch into ``buckets`` ranges.

    Only the ``buckets - 1`` boundaries reach the driver, whatever the data size.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(SEQ, probs, relative_error)
    return sorted(set(int(q) for q in qs))


def seq_range(seq: Column, bounds: list[int]) -> Column:
    """Index of the request_seq range (between consecutive bounds) holding ``seq``."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    return F.size(F.filter(arr, lambda b: b < seq))


def prior_sum_bucketed(probes: DataFrame, probe_keys: Sequence[str | Column],
                       events: DataFrame, event_keys: Sequence[str | Column],
                       value: str | Column, out: str, bounds: list[int]) -> DataFrame:
    """``prior_sum`` for keys that may hold a large share of all rows.

    Within a request_seq range the running sum is a window over (key, range), so a
    hot key spreads over as many tasks as there are ranges; the sums of earlier
    ranges come from a small (key, range) table prefix-summed per key. Without
    bounds it is ``prior_sum``.
    """
    if not bounds:
        return prior_sum(probes, probe_keys, events, event_keys, value, out)
    n = len(probe_keys)
    kcols = [f"_k{i}" for i in range(n)]
    value = F.col(value) if isinstance(value, str) else value
    p = probes.select(*[k.alias(c) for k, c in zip(_keys(probe_keys), kcols)],
                      F.col(SEQ).alias("_s"), F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_v"))
    e = events.select(*[k.alias(c) for k, c in zip(_keys(event_keys), kcols)],
                      F.col(SEQ).alias("_s"), F.lit(1).alias("_kind"), value.cast("bigint").alias("_v"))
    present = F.lit(True)
    for c in kcols:
        present = present & F.col(c).isNotNull()
    both = (p.filter(present).unionByName(e.filter(present))
            .withColumn("_b", seq_range(F.col("_s"), bounds)))
    # running sum inside each (key, range)
    w_in = (Window.partitionBy(*kcols, "_b").orderBy("_s", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (both.withColumn("_run", F.sum("_v").over(w_in)).filter(F.col("_kind") == 0)
             .select(*kcols, "_b", "_s", "_run"))
    # totals of earlier ranges per key: one row per (key, range) present
    totals = both.groupBy(*kcols, "_b").agg(F.sum("_v").alias("_t"))
    w_pre = (Window.partitionBy(*kcols).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.withColumn("_pre", F.coalesce(F.sum("_t").over(w_pre), F.lit(0))).drop("_t")
    summed = (local.join(before, [*kcols, "_b"], "left")
              .select(F.col("_s").alias(SEQ), (F.col("_run") + F.coalesce("_pre", F.lit(0))).alias(out)))
    return (probes.select(SEQ).join(summed, SEQ, "left")
            .select(SEQ, F.coalesce(F.col(out), F.lit(0).cast("bigint")).alias(out)))


def running_before(df: DataFrame, keys: Sequence[str], value: Column, out: str,
                   bounds: list[int] | None = None) -> DataFrame:
    """``df`` with ``out`` = the sum of ``value`` over earlier rows (smaller request_seq)
    of ``df`` with the same key; 0 for rows with a null key part.

    When each request is both the probe and (if ``value`` is non-zero) the event, one
    window over the key does it, with no union and no join back. With ``bounds`` a
    hot key is split into request_seq ranges: a window per (key, range) plus the
    prefix of earlier ranges from a small (key, range) table.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    v = F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint"))
    if not bounds:
        w = Window.partitionBy(*keys).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.when(present, F.coalesce(F.sum(v).over(w), F.lit(0))).otherwise(F.lit(0))
                             .cast("bigint"))
    b = df.withColumn("_b", seq_range(F.col(SEQ), bounds)).withColumn("_v", v)
    w_in = Window.partitionBy(*keys, "_b").orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    totals = b.groupBy(*keys, "_b").agg(F.sum("_v").alias("_t"))
    w_pre = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_pre", F.coalesce(F.sum("_t").over(w_pre), F.lit(0))).drop("_t")
    return (b.withColumn("_in", F.coalesce(F.sum("_v").over(w_in), F.lit(0)))
            .join(before, [*keys, "_b"], "left")
            .withColumn(out, F.when(present, F.col("_in") + F.coalesce("_pre", F.lit(0))).otherwise(F.lit(0))
                        .cast("bigint"))
            .drop("_b", "_v", "_in", "_pre"))


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize to a fresh folder under the shared checkpoint folder and read it
    back: the lineage is cut, a lost executor recomputes nothing before this point,
    and the optimizer sizes later joins from the real file size. (A plain
    ``checkpoint`` would carry the estimate of the original plan forward, and
    estimates of joins multiply with every round.)"""
    path = f"{checkpoint_dir(spark).rstrip('/')}/registrar-rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._materialized_at = path
    return out


def release(spark: SparkSession, df: DataFrame) -> None:
    """Delete the folder of a frame materialized by ``reliable_checkpoint`` in this run,
    once nothing reads it any more."""
    path = getattr(df, "_materialized_at", None)
    if path is None:
        return
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def settle(spark: SparkSession, base: DataFrame, initial: Column,
           step: Callable[[DataFrame], DataFrame], label: str = "batch",
           max_rounds: int | None = None, flag: str = "accepted") -> tuple[DataFrame, int]:
    """Iterate ``step`` from the guess ``initial`` (a boolean column over ``base``)
    until no request changes its ``flag`` column (``accepted`` by default).

    ``step(cur)`` receives ``base`` columns plus the guess ``accepted`` and must
    return every input column with ``accepted`` recomputed (plus any verdict
    columns). The loop ends at the unique fixed point; ``max_rounds`` only bounds a
    caller's patience and raises rather than return an unsettled answer.
    """
    cur = reliable_checkpoint(spark, base.withColumn(flag, initial))
    rounds = 0
    while True:
        rounds += 1
        started = time.time()
        materialized = reliable_checkpoint(spark, step(cur.withColumn("_prev", F.col(flag))))
        changed = materialized.filter(~F.col(flag).eqNullSafe(F.col("_prev"))).limit(1).count()
        log.info("%s: round %d took %.1fs, settled=%s", label, rounds, time.time() - started, changed == 0)
        nxt = materialized.drop("_prev")
        nxt._materialized_at = materialized._materialized_at
        release(spark, cur)
        if changed == 0:
            return nxt, rounds
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"{label}: not settled after {rounds} rounds")
        cur = nxt

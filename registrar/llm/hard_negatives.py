"""Hard negatives: for an anchor and each of its nearest vectors of the same label, the nearest vectors of
other labels whose score is a set share of that one's.

Scores are exact inner products of vectors rounded down to whole numbers. Few are computed in full: each
vector is stored with the mean and the deviation (the length of what differs from the mean) of its
segments. The product of two segments is at most their width times the product of the means, plus the
product of the deviations, and at least the same with a minus. Sums of these bounds rule pairs out, first over wide
segments, then over narrow ones; only pairs that could still be among the results are scored exactly.

Anchors meet all vectors in blocks: both are dealt to parts by a hash of their ids, and each task compares
one part of each, so none holds all vectors of a common label.

Rows with a null id, label or vector, or with null or non-finite components, take no part; of vectors of
different sizes, the shorter end in zeros. Rows that repeat an id, label and vector count once. Copies
have equal scores, and ties go to the smaller id. An anchor without others of its label has no result, nor
has a positive that no negative matches. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.text_batches import stored

POSITIVES = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")])
NEGATIVES = pa.schema([*POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])
LEAST = -np.iinfo(np.int64).max
#: Vectors that are compared with all anchors of a part at once.
BLOCK = 1000


@dataclass(frozen=True)
class Mining:
    """``low`` and ``high`` are the least and the greatest score of a negative, in per cent of the positive's.
    Summaries of segments of ``segment`` components are stored; wider ones join ``WIDER`` of them."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    scale: int = 256
    part_rows: int = 20_000
    anchor_rows: int = 2_000
    segment: int = 4


WIDER = 4


@dataclass(frozen=True)
class Vectors:
    """Vectors with summaries of their segments, the widest first: means times the root of the width, and
    deviations."""

    rows: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, table: pa.Table, segment: int) -> "Vectors":
        rows, means, deviations = (_matrix(table[c]) for c in ("vector", "means", "deviations"))
        parts = means.reshape(len(means), -1, WIDER)
        wide = parts.mean(2)
        spread = (deviations ** 2).reshape(parts.shape).sum(2) + segment * ((parts - wide[:, :, None]) ** 2).sum(2)
        return cls(rows, [(wide * np.sqrt(WIDER * segment), np.sqrt(spread)), (means * np.sqrt(segment), deviations)])

    def some(self, at: slice) -> "Vectors":
        return Vectors(self.rows[at], [(m[at], d[at]) for m, d in self.summaries])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of the wanted pairs; the others may hold anything."""
    if wanted.mean() > 0.1:
        return a @ b.T
    found = np.zeros(wanted.shape, a.dtype)
    row, other = np.nonzero(wanted)
    found[row, other] = np.einsum("ij,ij->i", a[row], b[other])
    return found


def scores_within(a: Vectors, b: Vectors, least: np.ndarray, most: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores, and for which pairs: the wanted ones, but for those whose bounds show that the score is
    below ``least`` or above ``most`` of their row of ``a``."""
    lengths = np.linalg.norm(a.rows, axis=1), np.linalg.norm(b.rows, axis=1)
    slack = 1e-9 * np.outer(*lengths)  # for rounding
    for (means, deviations), (b_means, b_deviations) in zip(a.summaries, b.summaries):
        if not wanted.any():
            break
        middle, reach = products(means, b_means, wanted), products(deviations, b_deviations, wanted) + slack
        wanted = wanted & (middle + reach >= least[:, None]) & (middle - reach <= most[:, None])
    # Sums of whole numbers are exact in doubles up to 2^53, beyond that in integers.
    exact = np.float64 if slack.max(initial=0) < 1e-9 * 2 ** 53 else np.int64
    return products(a.rows.astype(exact), b.rows.astype(exact), wanted).astype(np.int64), wanted


class Best:
    """The ``k`` best (score, id) of each row so far."""

    def __init__(self, rows: int, k: int):
        self.score, self.id = np.full((rows, k), LEAST), np.zeros((rows, k), np.int64)

    def add(self, row: int, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.score.shape[1]
        if len(ids) > k:  # ids rise: of those that tie for the last place the first are enough
            last = np.partition(scores, len(ids) - k)[len(ids) - k]
            at = np.concatenate([np.flatnonzero(scores > last), np.flatnonzero(scores == last)[:k]])
            scores, ids = scores[at], ids[at]
        scores, ids = np.concatenate([self.score[row], scores]), np.concatenate([self.id[row], ids])
        order = np.lexsort((ids, -scores))[:k]
        self.score[row], self.id[row] = scores[order], ids[order]

    def least(self) -> np.ndarray:
        """What a score must reach to be among the best."""
        return self.score[:, -1]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, place = np.nonzero(self.score > LEAST)
        return row, self.id[row, place], self.score[row, place]


def nearest_positives(anchors: pa.Table, among: pa.Table, how: Mining) -> pa.Table:
    """Each anchor's best others; all rows have one label."""
    if not len(anchors) or not len(among):
        return POSITIVES.empty_table()
    among = among.sort_by("id")
    ids, own = among["id"].to_numpy(), anchors["id"].to_numpy()
    a, b = Vectors.read(anchors, how.segment), Vectors.read(among, how.segment)
    best, no_limit = Best(len(own), how.positives), np.full(len(own), np.inf)
    for at in (slice(i, i + BLOCK) for i in range(0, len(ids), BLOCK)):
        scores, wanted = scores_within(a, b.some(at), best.least(), no_limit, own[:, None] != ids[at])
        wanted &= scores >= best.least()[:, None]
        for row in np.flatnonzero(wanted.any(1)):
            best.add(row, scores[row, wanted[row]], ids[at][wanted[row]])
    row, other, score = best.found()
    return pa.table([own[row], other, score], schema=POSITIVES)


def nearest_negatives(anchors: pa.Table, among: pa.Table, how: Mining) -> pa.Table:
    """For each anchor and each of its positives, the best others whose score suits the positive's."""
    if not len(anchors) or not len(among):
        return NEGATIVES.empty_table()
    among = among.sort_by("id")
    ids, own = among["id"].to_numpy(), anchors["id"].to_numpy()
    codes = pa.concat_arrays([t["label"].combine_chunks() for t in (anchors, among)]).dictionary_encode().indices.to_numpy()
    own_label, label = codes[:len(own)], codes[len(own):]
    pairs = [(row, p["positive_id"], p["positive_score"]) for row, found in enumerate(anchors["positives"].to_pylist()) for p in found]
    of, positive, score = (np.array(x, np.int64) for x in zip(*pairs))
    first = np.flatnonzero(np.diff(of, prepend=-1))  # every anchor here has a positive
    a, b = Vectors.read(anchors, how.segment), Vectors.read(among, how.segment)
    best, most = Best(len(of), how.negatives), np.maximum.reduceat(how.high * score / 100, first)
    for at in (slice(i, i + BLOCK) for i in range(0, len(ids), BLOCK)):
        least = np.maximum(how.low * score / 100, best.least())
        scores, wanted = scores_within(a, b.some(at), np.minimum.reduceat(least, first), most, own_label[:, None] != label[at])
        for pair, (row, target) in enumerate(zip(of, score)):
            theirs = scores[row]
            suits = np.flatnonzero(wanted[row] & (theirs >= least[pair]) & (how.low * target <= 100 * theirs) & (100 * theirs <= how.high * target))
            if len(suits):
                best.add(pair, theirs[suits], ids[at][suits])
    row, negative, found = best.found()
    return pa.table([own[of[row]], positive[row], score[row], negative, found], schema=NEGATIVES)


def summarised(rows: DataFrame, width: int, segment: int) -> DataFrame:
    """Vectors filled up to ``width``, with the mean and the deviation of each segment."""
    total = lambda parts, of: F.aggregate(parts, F.lit(0.0), lambda s, x: s + of(x))
    filled = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    parts = F.transform(F.sequence(F.lit(0), F.lit(width // segment - 1)), lambda i: F.slice("vector", i * segment + 1, segment))
    means = filled.withColumn("means", F.transform(parts, lambda p: total(p, lambda x: x) / segment))
    spread = F.zip_with(parts, "means", lambda p, m: F.sqrt(total(p, lambda x: (x - m) * (x - m))))
    return means.withColumn("deviations", spread)


def dealt(rows: DataFrame, id: str, into: str, size: int, many: int) -> tuple[DataFrame, int]:
    parts = max(1, -(-many // size))
    return rows.withColumn(into, F.pmod(F.xxhash64(id, F.lit(into)), F.lit(parts)).cast("int")), parts


def columns(schema: pa.Schema) -> str:
    return ", ".join(f"{name} long" for name in schema.names)


def in_every(rows: DataFrame, into: str, parts: int) -> DataFrame:
    return rows.withColumn(into, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def hard_negatives(vectors: DataFrame, anchors: Column, how: Mining = Mining(),
                   key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id and both scores. ``anchors`` is a condition on the
    key, named ``id``."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * how.scale).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("vector")).distinct())
    total, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    widest = WIDER * how.segment
    rows = stored(summarised(rows, -(-max(size or 1, 1) // widest) * widest, how.segment), "whole-vectors")
    asking = rows.filter(anchors)
    many = asking.count()

    among, parts = dealt(rows, "id", "part", how.part_rows, total)
    groups_of, groups = dealt(asking, "id", "group", how.anchor_rows, many)
    cell = ["label", "part", "group"]
    near = (in_every(groups_of, "part", parts).groupBy(*cell)
            .cogroup(in_every(among, "group", groups).groupBy(*cell))
            .applyInArrow(lambda a, b: nearest_positives(a, b, how), columns(POSITIVES)))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= how.positives)
                 .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    known = stored(groups_of.join(positives.withColumnRenamed("anchor_id", "id"), "id"), "anchors")

    met = (in_every(known, "part", parts).groupBy("part", "group")
           .cogroup(in_every(among, "group", groups).groupBy("part", "group"))
           .applyInArrow(lambda a, b: nearest_negatives(a, b, how),
                         columns(NEGATIVES)))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= how.negatives)
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))

"""Approximate nearest neighbours by inner product, over balanced posting lists.

Centroids are fitted on a bounded sample; every vector is then listed under its nearest centroid and,
if it lies near a boundary, under further ones whose distance is close to that. A graph between the
centroids, held in memory, leads each vector and query to the centroids around it. A query reads all
lists whose centroid is at most a certain ratio farther away than the nearest one, or, where that one
holds too few vectors for a full result, than the last one needed for it. That ratio is measured: it
is the smallest that finds ``recall`` of the true neighbours within the sample.

Many lists form a shelf of about ``part_rows`` entries, which one task compares with the queries that read
any of its lists; each query gets one short result from a shelf, however many lists it reads there. A shelf that
turns out larger is cut into parts. Equal vectors are one entry with the few smallest ids that any result
can hold, so copies make no list long.

Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do rows with a null
id. Rows that repeat an id and its vector count once. An empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.text_batches import stored


@dataclass(frozen=True)
class Lists:
    """``sample`` bounds the rows that centroids and ratio are fitted on, and so the centroids;
    ``part_rows`` bounds the entries that one task compares, ``group_rows`` the queries."""

    sample: int = 20_000
    rows: int = 400
    copies: int = 4
    boundary: float = 1.08
    recall: float = 0.95
    part_rows: int = 200_000
    group_rows: int = 20_000
    links: int = 16
    seed: int = 3


class CentroidGraph:
    """Centroids in a space with one more dimension, where the nearest point to a query is the one
    with the largest inner product (all points then have the same length)."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float, how: Lists):
        self.longest, self.ratio = longest, 1.0
        points, draw = self.lifted(sample), np.random.default_rng(how.seed)
        self.centroids = points[draw.choice(len(points), lists, replace=False)]
        for _ in range(8):
            nearest = self._distances(points, self.centroids).argmin(1)
            sizes = np.bincount(nearest, minlength=lists)
            sums = np.stack([np.bincount(nearest, c, lists) for c in points.T], 1)
            empty = sizes == 0
            self.centroids = np.where(empty[:, None], points[draw.integers(0, len(points), lists)], sums / np.maximum(sizes, 1)[:, None])
        between = self.between = self._distances(self.centroids, self.centroids)
        near = between.argsort(1)[:, 1:how.links + 1]
        self.linked = np.zeros((lists, lists), bool)
        np.put_along_axis(self.linked, near, True, 1)
        self.linked |= self.linked.T
        # A ring keeps every centroid reachable.
        self.linked[np.arange(lists), (np.arange(lists) + 1) % lists] = True
        self.entry = int(between.sum(1).argmin())

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([x, np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(1), 0))[:, None]], 1)

    def aimed(self, q: np.ndarray) -> np.ndarray:
        """Queries at the points' length: that changes no order."""
        return np.concatenate([q * (self.longest / np.linalg.norm(q, axis=1))[:, None], np.zeros((len(q), 1))], 1)

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))

    def around(self, points: np.ndarray, ratio: float, beam: int = 12) -> np.ndarray:
        """Distances to the centroids within ``ratio`` times the nearest one's; infinite for others.

        The walk starts at the middle centroid and goes on from every centroid within the ratio, and
        from the ``beam`` nearest in any case, until no new one turns up.
        """
        rows, lists = len(points), len(self.centroids)
        found = np.full((rows, lists), np.inf)
        found[:, self.entry] = np.linalg.norm(points - self.centroids[self.entry], axis=1)
        left = np.zeros((rows, lists), bool)
        while True:
            reach = np.partition(found, min(beam, lists) - 1, 1)[:, min(beam, lists) - 1]
            limit = np.maximum(found.min(1) * ratio, np.where(np.isfinite(reach), reach, np.inf))
            leave = np.isfinite(found) & ~left & (found <= limit[:, None])
            if not leave.any():
                break
            left |= leave
            new = ((leave.astype(np.float32) @ self.linked.astype(np.float32)) > 0) & ~np.isfinite(found)
            row, centroid = np.nonzero(new)
            for at in range(0, len(row), 100_000):
                r, c = row[at:at + 100_000], centroid[at:at + 100_000]
                found[r, c] = np.linalg.norm(points[r] - self.centroids[c], axis=1)
        return np.where(found <= found.min(1)[:, None] * ratio, found, np.inf)

    def set_sizes(self, sizes: np.ndarray, wanted: int) -> None:
        """``sizes``: how many vectors are nearest to each centroid; a search is to meet ``wanted``."""
        self.sizes, self.wanted = sizes, wanted

    def _covering(self, distances: np.ndarray) -> np.ndarray:
        """The distance within which the lists hold ``wanted`` vectors, or all there are."""
        order = distances.argsort(1)
        last = np.minimum((self.sizes[order].cumsum(1) < self.wanted).sum(1), len(self.sizes) - 1)
        return np.maximum(distances[np.arange(len(order)), order[np.arange(len(order)), last]], 1e-6 * self.longest)

    def sought(self, queries: np.ndarray) -> np.ndarray:
        """Whether each query reads each list."""
        found = self.around(queries, self.ratio)
        few, reads = self.sizes[found.argmin(1)] < self.wanted, np.isfinite(found)
        if few.any():
            distances = self._distances(queries[few], self.centroids)
            reads[few] = distances <= self._covering(distances)[:, None] * self.ratio
        return reads

    def homes(self, points: np.ndarray, how: Lists) -> np.ndarray:
        """Distances to the centroids that each point is listed under; infinite for others. A further one is
        taken only if it lies in another direction: no farther from the point than from those taken before."""
        found = self.around(points, how.boundary)
        order = found.argsort(1)[:, :2 * how.copies]
        rows, taken = np.arange(len(points)), np.zeros(found.shape, bool)
        taken[rows, order[:, 0]] = True
        for n in range(1, order.shape[1]):
            centroid = order[:, n]
            away = found[rows, centroid]
            closest = np.min([np.where(taken[rows, order[:, m]], self.between[centroid, order[:, m]], np.inf) for m in range(n)], axis=0)
            taken[rows, centroid] = np.isfinite(away) & (closest >= away) & (taken.sum(1) < how.copies)
        return np.where(taken, found, np.inf)

    def fit_ratio(self, sample: np.ndarray, k: int, how: Lists) -> None:
        some = sample[:: max(1, len(sample) // 300)]
        near = (-(some @ sample.T)).argsort(1)[:, :k + 1]
        homes, distances = np.isfinite(self.homes(self.lifted(sample), how)), self._distances(self.aimed(some), self.centroids)
        needed = np.where(homes[near], distances[:, None, :], np.inf).min(2) / self._covering(distances)[:, None]
        self.ratio = max(1.0, float(np.quantile(needed, how.recall))) + 1e-9


def usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _in_parts(rows: DataFrame, part: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Rows with a part number within their shelf, and the number of parts of each shelf."""
    sizes = stored(rows.groupBy("shelf").agg(F.ceil(F.count("*") / most).cast("int").alias(f"{part}s")), "shelf-sizes")
    return rows.join(sizes, "shelf").withColumn(part, F.pmod(F.xxhash64("entry"), f"{part}s").cast("int")).drop(f"{part}s"), sizes


def best_on_shelf(query: pd.DataFrame, among: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of the ``among`` entries for each query: entry, id, score. A query is compared with the
    entries of the lists that it names."""
    them, ids = np.stack(among["vector"]).astype(np.float64), among["ids"].to_numpy()
    us, reads = np.stack(query["vector"]).astype(np.float64), defaultdict(list)
    for row, lists in enumerate(query["lists"]):
        for x in lists:
            reads[x].append(row)
    score, at = np.full((len(us), k), -np.inf), np.full((len(us), k), -1)
    for x, held in among.groupby("list").indices.items():
        rows = np.array(reads.get(x, []), np.int64)
        step = max(1, 2_000_000 // len(held))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            # An entry that a query met in another list already does not count again.
            met = us[some] @ them[held].T
            met[(at[some][:, :, None] == among["entry"].to_numpy()[held]).any(1)] = -np.inf
            both = np.concatenate([score[some], met], 1)
            keys = np.concatenate([at[some], np.broadcast_to(among["entry"].to_numpy()[held], met.shape)], 1)
            best = np.argpartition(-both, min(k, both.shape[1]) - 1, 1)[:, :k]
            score[some], at[some] = np.take_along_axis(both, best, 1), np.take_along_axis(keys, best, 1)
    ids_of = dict(zip(among["entry"], ids))
    out = []
    for entry, scores, entries in zip(query["entry"], score, at):
        hits = sorted((-s, j) for s, e in zip(scores, entries) if s > -np.inf for j in ids_of[e])
        out += [(entry, int(j), -s) for s, j in hits[:k]]
    return pd.DataFrame(out, columns=["entry", "id", "score"]).astype({"entry": "int64", "id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, how: Lists = Lists(),
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that ``queries`` (a condition on the key, named ``id``) picks, its ``k`` nearest
    other rows: query_id, rank (from 1), vec_id, score. Ties go to the smaller id."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")).filter(
        F.col("id").isNotNull() & usable(F.col("vector"))).distinct()
    first = Window.partitionBy("vector").orderBy("id")
    entries = stored(rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .withColumn("entry", F.monotonically_increasing_id()), "distinct-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x.cast("double")))
    total, longest = entries.agg(F.count("*"), F.max(length)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    share = int(min(1.0, how.sample / total) * 1_000_000)
    sample = entries.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) <= share).select("vector").limit(2 * how.sample).toPandas()
    sample = np.stack(sample["vector"]).astype(np.float64) if len(sample) else np.stack([entries.first()["vector"]]).astype(np.float64)
    lists = int(min(max(1, total // how.rows), max(1, len(sample) // 4)))
    graph = CentroidGraph(sample, lists, longest, how)
    unsized = pickle.dumps(graph)

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for whole in batches:
            for part in (whole.iloc[i:i + 500] for i in range(0, len(whole), 500)):
                yield part, np.stack(part["vector"]).astype(np.float64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pickle.loads(unsized)
        for part, x in slices(batches):
            homes = own.homes(own.lifted(x), how)
            row, at = np.nonzero(np.isfinite(homes))
            yield part.iloc[row].assign(list=at.astype(np.int32), nearest=at == homes.argmin(1)[row])

    listed = entries.select("entry", "vector", "ids").mapInPandas(place, "entry long, vector array<float>, ids array<long>, list int, nearest boolean")
    # One row for each list.
    counts = listed.groupBy("list").agg(F.count("*").alias("count"), F.sum(F.when(F.col("nearest"), F.size("ids")).otherwise(0)).alias("held")).collect()
    sizes = np.zeros(lists, np.int64)
    sizes[[r["list"] for r in counts]] = [r["held"] for r in counts]
    graph.set_sizes(sizes, k + 1)
    graph.fit_ratio(sample, k, how)
    packed = pickle.dumps(graph)

    shelves = max(1, -(-sum(r["count"] for r in counts) // how.part_rows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pickle.loads(packed)
        for part, x in slices(batches):
            sought = own.sought(own.aimed(x))
            for shelf in range(shelves):
                # Neighbouring numbers are no neighbours in space, so every shelf has its share of dense lists.
                reads = [np.flatnonzero(row[shelf::shelves]) * shelves + shelf for row in sought]
                some = np.flatnonzero([len(r) > 0 for r in reads])
                if len(some):
                    yield part.iloc[some].assign(lists=[reads[i].astype(np.int32) for i in some], shelf=np.int32(shelf))

    asked = rows.filter(queries).join(entries.select("vector", "entry"), "vector").select("id", "entry")
    wanted = entries.join(asked.select("entry").distinct(), "entry").select("entry", "vector")
    listed = listed.drop("nearest").withColumn("shelf", F.col("list") % shelves)
    listed, parts = _in_parts(listed, "part", 2 * how.part_rows)
    seeking, groups = _in_parts(wanted.mapInPandas(search, "entry long, vector array<float>, lists array<int>, shelf int"), "group", how.group_rows)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    listed = listed.join(groups, "shelf").withColumn("group", each("groups")).drop("groups")
    seeking = seeking.join(parts, "shelf").withColumn("part", each("parts")).drop("parts")

    def compare(query: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        if not len(query) or not len(among):
            return pd.DataFrame({"entry": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
        return best_on_shelf(query, among, k + 1)

    keys = ["shelf", "part", "group"]
    met = seeking.groupBy(*keys).cogroup(listed.groupBy(*keys)).applyInPandas(compare, "entry long, id long, score double")
    best = Window.partitionBy("entry").orderBy(F.desc("score"), "id")
    top = (met.groupBy("entry", "id").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(best))
           .filter(F.col("n") <= k + 1).groupBy("entry").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found")))
    own = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("id", "query_id").join(top, "entry").select("query_id", F.posexplode(own).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score")))

"""Groups of documents whose sets of word shingles are nearly equal.

Documents with equal sets are one node from the start. Nodes meet in tiles: a tile holds nodes that
agree in a band of minhashes. Two sets at the threshold of 0.8 miss each other in all 40 bands of
four with a probability under one in a billion, and more similar ones with far less. Comparing all
nodes of similar size instead would grow with the square of the corpus.

Within tiles, no group is paired off in full. First, each node is compared with one partner only:
the most central node that it meets in tiles, which is the least edited copy of a text and so the
nearest to the others. That joins the copies of a text however many there are. Then only the nodes
outside a tile's largest group are compared with the rest of the tile. A comparison rules out sizes
too far apart, then bounds the overlap from above by the differing bits of hashed bitmaps, and last
intersects the sorted shingle hashes of what remains, which decides.

Defined results for odd input: a text without words, or a null one, has an empty set and links with
nothing; a null key has no group; rows that repeat a key are judged by their own texts; an empty
table gives an empty result; other columns take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.text_batches import PieceCache, keyed_texts, small_slices, stored

BITMAP_BITS = 1024
TILE_BLOCK = 512
SET_COLUMNS = "n long, digest binary, bitmap array<long>, tiles array<long>"


@dataclass(frozen=True)
class Likeness:
    """Sets link when 100 * common >= percent * union. ``words`` is the shingle's length."""

    words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 4


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    def __init__(self, like: Likeness):
        self.like = like
        self.words = PieceCache(lambda w: blake2b(w, digest_size=8).digest())
        self.factors = np.random.default_rng(11).integers(0, 1 << 63, like.bands * like.band_rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Sorted 64-bit hashes of the distinct shingles; with fewer words, of the words as one."""
        words = text.encode().lower().split()
        each = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint64)
        size = min(self.like.words, len(each))
        if not size:
            return each
        found = np.full(len(each) - size + 1, size, np.uint64)
        for i in range(size):
            found = _mixed(found * np.uint64(3) + each[i:len(each) - size + 1 + i])
        return np.unique(found)

    def tiles(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 512):
            np.minimum(lowest, (self.factors[:, None] * shingles[None, at:at + 512]).min(1), out=lowest)
        bands = lowest.reshape(self.like.bands, -1)
        found = np.arange(self.like.bands, dtype=np.uint64)
        for row in bands.T:
            found = _mixed(found * np.uint64(3) + row)
        return found.view(np.int64)

    @staticmethod
    def bitmap(shingles: np.ndarray) -> np.ndarray:
        """Bit i tells whether an odd number of shingles falls to i, so two bitmaps differ in no more
        bits than the sets differ in shingles."""
        odd = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)


def document_sets(docs: DataFrame, like: Likeness, key: str, text: str) -> DataFrame:
    """key, n, and for texts with words: digest of the set, bitmap and tiles."""
    source = keyed_texts(docs, key, text)
    schema = T.StructType([T.StructField("key", source.schema["key"].dataType), *T.StructType.fromDDL(SET_COLUMNS)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(like)
        for batch in small_slices(batches):
            n, digest, bitmap, tiles = [], [], [], []
            for body in batch.column("text").to_pylist():
                found = shingler.shingles(body)
                n.append(len(found))
                digest.append(blake2b(found, digest_size=16).digest() if len(found) else None)
                bitmap.append(shingler.bitmap(found) if len(found) else None)
                tiles.append(shingler.tiles(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(bitmap, pa.list_(pa.int64())),
                 pa.array(tiles, pa.list_(pa.int64()))], names=schema.names)

    return source.mapInArrow(describe, schema)


def _exact_sets(docs: DataFrame, nodes: DataFrame, like: Likeness, key: str, text: str) -> DataFrame:
    """node and its sorted shingle hashes, made again from the text of the node's first document."""
    source = keyed_texts(docs, key, text).join(nodes.select("node", "digest", F.col("key")), "key").select("node", "digest", "text")
    schema = T.StructType.fromDDL("node long, shingles binary")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(like)
        for batch in small_slices(batches, most_bytes=2_000_000):
            found = [(node, x.tobytes()) for node, digest, body in zip(*(batch.column(c).to_pylist() for c in ("node", "digest", "text")))
                     if blake2b(x := shingler.shingles(body), digest_size=16).digest() == digest]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], f) for i, f in enumerate((pa.int64(), pa.binary()))],
                                             names=schema.names)

    return source.mapInArrow(shingle, schema)


def _may_link(a: str, b: str, like: Likeness) -> Column:
    """False if the sizes or bitmaps in two columns of nodes show that the overlap can't reach the
    threshold."""
    n_a, n_b, bits = F.col(f"{a}.n"), F.col(f"{b}.n"), BITMAP_BITS // 64
    differing = sum((F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(bits)), F.lit(0))
    return ((100 * F.least(n_a, n_b) >= like.percent * F.greatest(n_a, n_b))
            & ((100 + like.percent) * (n_a + n_b - differing) >= 2 * like.percent * (n_a + n_b)))


def _links(near: DataFrame, nodes: DataFrame, docs: DataFrame, like: Likeness, key: str, text: str) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold."""
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    sets = _exact_sets(docs, wanted, like, key, text)
    percent = like.percent

    @F.pandas_udf("boolean")
    def reaches(a, b):
        import pandas as pd

        def one(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)
        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    return (near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .filter(reaches("set_a", "set_b")).select("a", "b"))


def _central_partners(shared: DataFrame, about: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (a, b) that may link: each node b with the most central node a of most of its tiles.
    A node is the more central, the more others it meets in all its tiles."""
    central = shared.groupBy("node").agg(F.sum("many").alias("met"))
    centres = shared.join(central, "node").groupBy("tile").agg(F.max(F.struct("met", "node")).alias("centre"))
    partners = (shared.join(centres, "tile").filter("node != centre.node").groupBy("node", "centre").count()
                .groupBy("node").agg(F.max(F.struct("count", "centre")).alias("best"))
                .select(F.col("best.centre.node").alias("a"), F.col("node").alias("b")))
    return (partners.join(about.select(F.col("node").alias("a"), F.col("about").alias("about_a")), "a")
            .join(about.select(F.col("node").alias("b"), F.col("about").alias("about_b")), "b")
            .filter(_may_link("about_a", "about_b", like)).select("a", "b"))


def _pairs_apart(shared: DataFrame, close: DataFrame, about: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (a, b) that may link, of nodes that share a tile but no group of ``close`` yet. The
    nodes outside a large tile's main group are dealt to blocks, so that no task compares them all."""
    grouped = shared.join(close, "node", "left").select(
        "tile", "node", F.coalesce("root", "node").alias("root"), F.ceil(F.col("many") / TILE_BLOCK).alias("blocks"))
    largest = (grouped.groupBy("tile", "root").count().groupBy("tile")
               .agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("groups"))
               .filter("groups > 1").drop("groups"))
    mixed = grouped.join(largest, "tile").join(about, "node").withColumn("outside", F.col("root") != F.col("main"))
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "outside", "about")]
    # Few bytes can mean much comparing, so the number of tasks is set here and not by size.
    spread = lambda df: df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile", "block")
    outside = spread(mixed.filter("outside").select("tile", F.pmod(F.xxhash64("node"), "blocks").alias("block"), *side("a")))
    everyone = spread(mixed.select("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), *side("b")))
    return (outside.join(everyone, ["tile", "block"])
            .filter((F.col("root_a") != F.col("root_b")) & (~F.col("outside_b") | (F.col("node_a") < F.col("node_b")))
                    & _may_link("about_a", "about_b", like))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node reachable by links (a, b), for every node that has one.

    Each round links every node's larger neighbours to its smallest one, then its smaller ones, until
    every node is linked to its root alone. Rounds grow with the logarithm of a chain's length.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.join(lowest, "a")
        if larger:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return moved.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                            F.col("low").alias("b")).distinct()

    check = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = check(edges)
    while before[0]:
        edges = stored(star(star(edges, True), False), "links")
        now = check(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, like: Likeness = Likeness(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_shingles, component_id (the smallest key of its group)."""
    sets = stored(document_sets(docs, like, key, text), "document-sets")
    nodes = stored(sets.filter("digest is not null").groupBy("digest").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"), F.first("tiles").alias("tiles"))
        .filter("key is not null").withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    about = nodes.select("node", F.struct("n", "bitmap").alias("about"))
    members = nodes.select(F.explode("tiles").alias("tile"), "node")
    shared = stored(members.join(members.groupBy("tile").agg(F.count("*").alias("many")).filter("many > 1"), "tile"), "shared-tiles")
    partners = stored(_central_partners(shared, about, like), "partners")
    close = components(_links(partners, nodes, docs, like, key, text))
    apart = stored(_pairs_apart(shared, close, about, like), "pairs-apart")
    links = _links(apart, nodes, docs, like, key, text).union(close.select("node", "root"))
    found = components(links)
    labelled = nodes.select("node", "digest", "key").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.groupBy("root").agg(F.min("key").alias("component_id"))
    groups = labelled.join(smallest, "root").select("digest", "component_id")
    return (sets.select("key", "n", "digest").join(groups, "digest", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")))

"""Best-fit packing of tokenized documents into sequences of one size.

Documents are tokenized once, cut only if longer than a sequence, and stored. The plan needs only
how many pieces there are of each length: at most ``capacity`` numbers, whatever the corpus. It
places lengths from the longest, each into the fullest sequences that still have room, for whole
runs of equal sequences at a time. Pieces then take the planned slots by their rank within their
length. A length that many pieces share is ranked in buckets of about ``bucket_rows`` pieces.

Defined results for odd input: a null or empty text is one piece that holds only the end token;
repeated rows and null keys are packed as rows of their own; an empty table gives an empty result;
other columns take no part.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.text_batches import keyed_texts, small_slices, stored
from registrar.llm.word_tokens import WordTokens

PIECES = "piece int, start long, length long, ids_crc32 long, ids binary"


class Run(NamedTuple):
    """``pieces`` pieces of ``length`` from ``first_rank`` on fill consecutive sequences from
    ``first_sequence`` on, ``each`` in every one, behind ``filled`` tokens."""

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    filled: int


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Slots for ``counts[length]`` pieces of each length, and how many sequences they take."""
    runs: list[Run] = []
    waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, how many
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if not waiting[room]:
                insort(rooms, room)
            waiting[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            room = rooms[at]
            first, many = waiting[room].pop()
            if not waiting[room]:
                rooms.pop(at)
            each = min(room // length, left)
            used = min(many, left // each)
            runs.append(Run(length, rank, used * each, each, first, capacity - room))
            rank, left = rank + used * each, left - used * each
            leave(room - each * length, first, used)
            leave(room, first + used, many - used)
    return runs, sequences


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, piece, start, length, ids_crc32 and ids (unsigned 32-bit, little-endian) of every piece.

    The tokenizer must drop white space, so that words between blanks encode alike anywhere.
    """
    source = keyed_texts(docs, key, text)
    schema = T.StructType([T.StructField("key", source.schema["key"].dataType), *T.StructType.fromDDL(PIECES)])
    end, width = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer_file)
        for batch in small_slices(batches):
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, body in enumerate(batch.column("text").to_pylist()):
                data = words.ids(body) + end
                for n, at in enumerate(range(0, len(data), width)):
                    part = data[at:at + width]
                    rows.append(row)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    return source.mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int, bucket_rows: int = 4096) -> DataFrame:
    """``pieces`` (stored, with a column length) with sequence_id and offset."""
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs, _ = plan_sequences(counts, capacity)
    spark = pieces.sparkSession
    sizes = spark.createDataFrame([(k, -(-n // bucket_rows)) for k, n in counts.items()], "length long, buckets long")
    plan = spark.createDataFrame(runs, "length long, first_rank long, pieces long, each long, first_sequence long, filled long")
    # Both small tables have a bound that follows from the capacity, whatever the corpus. Joined by
    # length instead, all pieces of a common length would meet in one task.
    spread = pieces.join(F.broadcast(sizes), "length").withColumn("bucket", F.pmod(F.xxhash64("row"), "buckets")).drop("buckets")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("length", "bucket").agg(F.count("*").alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    ranked = (spread.withColumn("nth", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1)
              .join(starts, ["length", "bucket"]).withColumn("rank", F.col("nth") + F.col("ranked_before")))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (nth >= 0) & (nth < F.col("pieces")))
            .select(*[ranked[c] for c in pieces.columns if c != "row"],
                    (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("filled") + nth % F.col("each") * ranked["length"]).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    pieces = tokenized_pieces(docs, tokenizer_file, capacity, end_id, key, text)
    kept = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    return place_pieces(kept, capacity).withColumnRenamed("key", key)

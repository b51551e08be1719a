"""First-fit decreasing packing of tokenized documents, in randomised groups, without padding.

Documents are tokenized once, cut into pieces of one sequence at most, and stored. A piece as long as a
sequence is one. All others are dealt at random into groups of about ``group_pieces``, each packed on
its own: the longest piece first, each into the first sequence with room for it. The sequences of a
group are the leaves of a tournament tree whose winners have the most room left, so the first one that
fits is found in as many steps as the tree is high.

What first-fit leaves open is then closed by cutting: the emptiest sequences are poured into the gaps
of the fullest. Less than one sequence is left in a group. It becomes sequences whose lengths are powers
of two, which models take without padding, so that nothing is padded at all.

Defined results for odd input: a null or empty text is one piece that holds only the end token;
repeated rows and null keys are packed as rows of their own; an empty table gives an empty result;
other columns take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.byte_tokens import ByteTokens
from registrar.llm.text_batches import keyed_texts, small_slices, stored


class Slice(NamedTuple):
    """``length`` tokens of a piece, from ``start`` on."""

    piece: int
    start: int
    length: int


class RoomTree:
    """Sequences in the order they are opened, under a tournament for the most room left."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """The first sequence with room for ``length``, which is then taken."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        found = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[Slice]]:
    """What each sequence holds when every piece, none longer than ``capacity``, stays whole."""
    tree, sequences = RoomTree(len(lengths), capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = tree.take(lengths[piece])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(Slice(piece, 0, lengths[piece]))
    return sequences


def without_gaps(sequences: list[list[Slice]], capacity: int) -> list[list[Slice]]:
    """The same tokens in full sequences, and what is left in sequences of powers of two."""
    held = lambda s: sum(x.length for x in s)
    fullest = sorted(sequences, key=held, reverse=True)
    many, left = divmod(sum(map(held, sequences)), capacity)
    result, poured = fullest[:many], [x for s in fullest[many:] for x in s][::-1]
    rooms = [capacity - held(s) for s in result]
    for bit in reversed(range(left.bit_length())):
        if left >> bit & 1:
            result.append([])
            rooms.append(1 << bit)
    for sequence, room in zip(result, rooms):
        while room:
            x = poured.pop()
            part = min(room, x.length)
            sequence.append(x._replace(length=part))
            if part < x.length:
                poured.append(Slice(x.piece, x.start + part, x.length - part))
            room -= part
    return result


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, start, length, doc_tokens and ids (unsigned 32-bit, little-endian) of every piece."""
    source = keyed_texts(docs, key, text)
    schema = T.StructType([T.StructField("key", source.schema["key"].dataType),
                           *T.StructType.fromDDL("start long, length long, doc_tokens long, ids binary")])
    end, width = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(tokenizer_file)
        for batch in small_slices(batches):
            found = []
            for row, body in enumerate(batch.column("text")):
                data = tokens.ids(body.as_py()).tobytes() + end
                found += [(row, at // 4, len(data) // 4, data[at:at + width]) for at in range(0, len(data), width)]
            rows, start, total, ids = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                names=schema.names)

    return source.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0, group_pieces: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document: key, start (tokens of the document before it), length, doc_tokens,
    ids, ids_crc32, and its place: sequence_id and offset. Sequence numbers have gaps."""
    pieces = stored(tokenized_pieces(docs, tokenizer_file, capacity, end_id, key, text)
                    .withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    whole, short = pieces.filter(F.col("length") == capacity), pieces.filter(F.col("length") < capacity)
    groups = -(-short.count() // group_pieces)
    placed = T.StructType([pieces.schema[c] for c in ("key", "start", "length", "doc_tokens", "ids")]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        ids, first = group["ids"].to_pylist(), group["start"].to_pylist()
        number = group["group"][0].as_py() << 32
        found = []
        for n, sequence in enumerate(without_gaps(first_fit_decreasing([len(x) // 4 for x in ids], capacity), capacity)):
            offset = 0
            for piece, start, length in sequence:
                found.append((piece, first[piece] + start, length, ids[piece][4 * start:4 * (start + length)], number + n, offset))
                offset += length
        rows, start, length, part, sequence_id, offset = zip(*found)
        taken = group.select(["key", "doc_tokens"]).take(pa.array(rows, pa.int64()))
        columns = {"key": taken["key"], "start": start, "length": length, "doc_tokens": taken["doc_tokens"], "ids": part,
                   "sequence_id": sequence_id, "offset": offset}
        return pa.table(columns)

    dealt = short.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(max(1, groups)))).groupBy("group").applyInArrow(place, placed)
    # A piece that fills a sequence has it for itself; its number is below zero, so groups never use it.
    alone = whole.select("key", "start", "length", "doc_tokens", "ids", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return (alone.unionByName(dealt).withColumn("ids_crc32", F.crc32("ids")).withColumnRenamed("key", key))

"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources.tables import output_dir


class PieceCache(dict):
    """What ``encode`` makes of a piece of text, worked out once for each short piece; emptied when full."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 400_000, longest: int = 100):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > self.longest:
            return self.encode(piece)
        if len(self) >= self.most:
            self.clear()
        found = self[piece] = self.encode(piece)
        return found


def laid_out(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that ``which`` names, end to end; run i has ``sizes[i]`` values from ``starts[i]`` on."""
    long = sizes.take(which)
    before = np.cumsum(long) - long
    return values.take(np.arange(long.sum()) + np.repeat(starts.take(which) - before, long))


def small_slices(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 8_000_000,
                 sizes: str | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text, one row at least. ``sizes``: a column of the texts' lengths in bytes."""
    for batch in batches:
        at, size = 0, 0
        lengths = batch.column(sizes).to_pylist() if sizes else (len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(text))
        for i, length in enumerate(lengths):
            size += length
            if size >= most_bytes:
                yield batch.slice(at, i + 1 - at)
                at, size = i + 1, 0
        if at < batch.num_rows:
            yield batch.slice(at)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps, retries
    included, see the same rows without making them again."""
    path = output_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text (null: empty), under names of their own."""
    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("").cast(docs.schema[text].dataType)).alias("text"))



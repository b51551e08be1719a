"""Groups spelling variants: rare words one edit away from a much more common one.

Words are points: how often each letter occurs in them. One edit moves a point by little: replacing a
letter takes 1 from one count and adds 1 to another, inserting a letter adds 1. K-d trees over the points
of one length, split by "has this letter at least so often", therefore find the words near a given one by
leaving out all boxes that are farther away; only for the few that are left are the letters compared in order.

The upper levels of the trees are fitted on a sample of at most ``sample`` words and deal all words to
cells of about ``cell_words``; a word also visits the cells of its own and the next length that can hold a
near word. The sample decides how even the cells are, never which words are found. A cell that turns out
large all the same, for instance full of anagrams, is compared in parts.

Defined results for odd input: null and empty texts hold no words; repeated rows count again; words without near words have no form; an empty table gives an empty result; other
columns take no part.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.text_batches import small_slices, stored

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Letters a to z count for themselves, all others in six classes; each count up to 2.
CLASSES, LEVELS = 32, 2


@dataclass(frozen=True)
class Cells:
    """``leaf`` words are compared at once at the bottom of a tree."""

    cell_words: int = 60_000
    sample: int = 200_000
    leaf: int = 32


def letters(words: list[str]) -> np.ndarray:
    """One row of letters for each word; all have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """Each row's point as 64 bits: bit ``2 * c`` says that letter c occurs, the next bit that it does twice."""
    classes = np.where((rows >= 97) & (rows < 123), rows - 97, 26 + rows % 6).astype(np.uint8)
    found = np.zeros(len(rows), np.uint64)
    for c in range(CLASSES):
        count = (classes == c).sum(1)
        for level in range(LEVELS):
            found |= (count > level).astype(np.uint64) << np.uint64(LEVELS * c + level)
    return found


class BoxTree:
    """A k-d tree: an inner node splits its words by one bit of their points, as evenly as any bit does."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.nodes: list[tuple[int, int, int]] = []  # bit and both children, or -1 and the number of the leaf
        self.leaves: list[np.ndarray] = []
        self._grow(points, np.arange(len(points)), leaf)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        node = len(self.nodes)
        self.nodes.append((-1, len(self.leaves), 0))
        if len(rows) > leaf:
            some = points[rows[:: max(1, len(rows) // 2000)]]
            share = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(0)
            bit = int(np.abs(share - 0.5).argmin())
            has = points[rows] >> np.uint64(bit) & np.uint64(1) == 1
            if has.any() and not has.all():
                self.nodes[node] = (bit, self._grow(points, rows[~has], leaf), self._grow(points, rows[has], leaf))
                return node
        self.leaves.append(rows)
        return node

    def reached(self, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``points`` that come into its box by adding up to ``more``
        letters and taking away up to ``less``."""
        every = np.arange(len(points))
        waiting = [(0, every, np.full(len(points), more, np.int8), np.full(len(points), less, np.int8))]
        while waiting:
            node, rows, up, down = waiting.pop()
            bit, left, right = self.nodes[node]
            if not len(rows):
                continue
            if bit < 0:
                yield left, rows
                continue
            has = points[rows] >> np.uint64(bit) & np.uint64(1) == 1
            for child, pays, budget in ((left, has, down), (right, ~has, up)):
                goes = ~pays | (budget > 0)
                paid = pays[goes].astype(np.int8)
                waiting.append((child, rows[goes], up[goes] - (paid if child == right else 0), down[goes] - (paid if child == left else 0)))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows differ by exactly one letter: replaced, or inserted into the first."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    before = np.cumprod(short == long[:, :-1], 1).sum(1)
    after = np.cumprod((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= short.shape[1]


def near_pairs(words: list[str], among: list[str], leaf: int = Cells.leaf) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` and of ``among`` that are one edit apart. Each list has one length; that of
    ``among`` is the same or one more."""
    if not words or not among:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    short, long = letters(words), letters(among)
    points, stored_points = letter_counts(short), letter_counts(long)
    longer = long.shape[1] - short.shape[1]
    tree, found = BoxTree(stored_points, leaf), []
    for at, rows in tree.reached(points, 1, 1 - longer):
        held = tree.leaves[at]
        step = max(1, 4_000_000 // len(held))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            apart = np.bitwise_count(points[some][:, None] ^ stored_points[held])
            row, other = np.nonzero(apart <= 2 - longer)
            row, other = some[row], held[other]
            good = one_edit(short[row], long[other])
            found.append((row[good], other[good]))
    rows, others = zip(*found) if found else ([np.zeros(0, np.int64)],) * 2
    return np.concatenate(rows), np.concatenate(others)


def word_counts(docs: DataFrame, least_length: int, least_count: int, text: str) -> DataFrame:
    """word and n of every run of letters, A to Z in lower case."""
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in small_slices(batches):
            for body in batch.column("text").to_pylist():
                found.update(run.findall((body or "").translate(LOWER)))
            if len(found) > 500_000:
                yield told()
                found.clear()
        if found:
            yield told()

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


def near_words(words: DataFrame, how: Cells = Cells()) -> DataFrame:
    """``words`` (word, n; stored) to word, n_near, form and form_n: how many words are one edit away, and the
    most common of them (of equally common ones the first in code-point order). Words without any are left out."""
    total = max(1, words.count())
    share = int(1_000_000 * min(1.0, how.sample / total))
    sample = defaultdict(list)
    for r in words.filter(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) <= share).limit(2 * how.sample).select("word").toLocalIterator():
        sample[len(r.word)].append(r.word)
    trees = {n: BoxTree(letter_counts(letters(some)), max(1, int(how.cell_words * min(1.0, how.sample / total)))) for n, some in sample.items()}
    whole = BoxTree(np.zeros(0, np.uint64), 1)  # lengths that the sample lacks are one cell

    def dealt(batches: Iterator[pa.RecordBatch], visits: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length = defaultdict(list)
            for row, word in enumerate(batch.column("word").to_pylist()):
                by_length[len(word)].append((row, word))
            for length, some in by_length.items():
                rows, points = np.array([r for r, _ in some]), letter_counts(letters([w for _, w in some]))
                for to, more, less in [(length, 1, 1), (length + 1, 1, 0)] if visits else [(length, 0, 0)]:
                    for leaf, reached in trees.get(to, whole).reached(points, more, less):
                        taken = batch.take(pa.array(rows[reached]))
                        yield pa.RecordBatch.from_arrays(
                            [*taken.columns, pa.array(np.full(len(reached), to, np.int32)), pa.array(np.full(len(reached), leaf, np.int32))],
                            names=["word", "n", "length", "leaf"])

    placed = "word string, n long, length int, leaf int"
    homes = words.select("word", "n").mapInArrow(lambda b: dealt(b, False), placed)
    sizes = homes.groupBy("length", "leaf").agg(F.ceil(F.count("*") / (2 * how.cell_words)).cast("int").alias("parts"))
    # One row for each cell; most cells are a single part.
    sizes = stored(sizes, "word-cells")
    homes = homes.join(sizes, ["length", "leaf"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int")).withColumn("home", F.lit(True))
    visits = (words.select("word", "n").mapInArrow(lambda b: dealt(b, True), placed).join(sizes, ["length", "leaf"])
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("home", F.lit(False)))

    def compare(cell: pa.Table) -> pa.Table:
        length = cell["length"][0].as_py()
        names, n, home = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["home"].to_numpy()
        sized = np.fromiter(map(len, names), np.int64, len(names))
        among, told = np.flatnonzero(home), []
        for visiting in (length, length - 1):
            rows = np.flatnonzero(~home & (sized == visiting))
            left, right = near_pairs([names[i] for i in rows], [names[i] for i in among], how.leaf)
            told.append((rows[left], among[right]))
            if visiting < length:  # words of one length visit each other; between two lengths one side does
                told.append((among[right], rows[left]))
        word, other = (np.concatenate(x) for x in zip(*told))
        order = np.lexsort((-n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        ends = np.append(first[1:], len(word))
        best = [min((names[j] for j in other[a:b][n[other[a:b]] == n[other[a]]])) for a, b in zip(first, ends)]
        return pa.table({"word": pa.array([names[i] for i in word[first]], pa.string()), "n_near": pa.array(ends - first, pa.int64()),
                         "form": pa.array(best, pa.string()), "form_n": pa.array(n[other[first]], pa.int64())})

    columns = ["word", "n", "length", "leaf", "part", "home"]
    found = (homes.select(columns).unionByName(visits.select(columns)).groupBy("length", "leaf", "part")
             .applyInArrow(compare, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """word and root: where following ``forms`` (word, form) leads. Each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(further, "root", "left"), "word-roots")
        if joined.filter("next is not null").isEmpty():
            return joined.select("word", "root")
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10,
                      how: Cells = Cells(), text: str = "text") -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of ``docs``. A word's form is its most common near word
    if that is at least ``times`` as common; its root is where forms lead in the end."""
    words = stored(word_counts(docs, least_length, least_count, text), "words")
    near = near_words(words, how)
    is_form = F.col("form_n") >= times * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    roots = with_roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

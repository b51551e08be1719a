"""Line-first cleaning of documents, in DataFrame expressions only.

Every line is held against three rules: punctuation (runs of symbols instead of sentence
marks), navigation (menu separators between short items) and boilerplate (stock phrases of web
pages, or one word said over and over). Lines that fail are removed. A document is kept if its
base measures pass and the removed lines held at most ``max_lost`` of its characters.

Defined results for odd input: a null or blank text has no words and fails; repeated rows are
judged one by one; an empty table gives an empty result; other columns of the input, whatever
their names, take no part. All work on a text happens within its row, so a hot source or a group
of copies moves no data, and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A run of marks that no sentence needs: "!!", "###", "$$$".
MARK_RUN = r"[!?#*$%&~^=<>_]{2,}"
MENU_MARK = r"[|»›•·]"
#: The same word four times in a row; in a line, it follows a blank.
STUCK = r"([^\x20\x09-\x0D]++)(?:[\x20\x09]\1){3}(?![^\x20\x09-\x0D])"
STUCK_WORD = r"[\x20\x09]" + STUCK
STOCK_PHRASES = ("all rights reserved", "cookie policy", "accept cookies", "accept all cookies", "privacy policy",
                 "terms of use", "terms of service", "enable javascript", "subscribe to our newsletter", "lorem ipsum",
                 "click here", "skip to content", "skip to main content")
#: With no more repeated windows than this, looking each window up costs less than a sort.
FEW_REPEATS = 32


@dataclass(frozen=True)
class LineRules:
    """Shares are of a line's words; ``max_lost`` is of a document's characters."""

    marks: float = 0.3
    menu: float = 0.2
    stuck: float = 0.3
    stock_words: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost: float = 0.3


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_RUN))


def _has_stock_phrase(text: Column) -> Column:
    """In capitals or not. As the one item of an array, the text is lower-cased once for all phrases."""
    return F.exists(F.array(F.lower(text)), lambda x: reduce(or_, [F.contains(x, F.lit(p)) for p in STOCK_PHRASES]))


def _line_fails(line: Column, rules: LineRules) -> Column:
    words = F.size(F.split(line, " "))
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    return ((count(MARK_RUN) >= F.greatest(F.lit(2), words * rules.marks))
            | (count(MENU_MARK) >= F.greatest(F.lit(2), words * rules.menu))
            | (4 * F.regexp_count(F.concat(F.lit(" "), line), F.lit(STUCK_WORD)) >= F.greatest(F.lit(4), words * rules.stuck))
            | ((words <= rules.stock_words) & _has_stock_phrase(line)))


def _may_have_failing_lines(text: Column) -> Column:
    """False for texts in which no rule finds anything, whose lines need no look of their own."""
    return (text.rlike(f"{MARK_RUN}|{MENU_MARK}") | F.concat(F.lit(" "), text).rlike(r"[\x20\x09\n]" + STUCK)
            | _has_stock_phrase(text))


def _repeat_positions(windows: Column, repeated: Column, ordered: Column) -> Column:
    """Where the windows whose hash is among the repeated ones start, in order.

    ``ordered`` holds (hash, position), sorted, for texts with more than FEW_REPEATS of them."""
    looked_up = F.filter(F.sequence(F.lit(0), F.size(windows) - 1),
                         lambda i: F.array_contains(repeated, F.get(windows, i)))
    same = lambda x, k: F.coalesce(x["hash"] == F.get(ordered, k)["hash"], F.lit(False))
    neighbours = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
    return (F.when(F.size(repeated) == 0, F.array().cast("array<int>"))
            .when(F.size(repeated) <= FEW_REPEATS, looked_up)
            .otherwise(F.sort_array(neighbours["at"])))


def clean_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    rules: LineRules = LineRules()) -> DataFrame:
    """Per row of ``docs``: key and the measures and verdict of ``with_verdict``."""
    return with_verdict(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", rules, "found").select(
        F.col("key").alias(key), "found.*")


def with_verdict(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), into: str = "judged") -> DataFrame:
    """``docs`` with a struct ``into``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (all long), base_failed, kept, lost_share and clean_text (the text without failing lines).

    ``n_repeat_words`` counts words in three-word windows found twice or more in the text; windows
    are compared by 64-bit hashes.
    """
    measured = (docs.select(F.struct("*").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
                .withColumn("words", _words(F.col("text")))
                .withColumn("lines", F.split("text", "\n")))
    words, lines, windows, repeated = (F.col(x) for x in ("words", "lines", "windows", "repeated"))
    measured = (measured
                .withColumn("windows", F.transform(
                    F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
                .withColumn("sorted", F.sort_array(windows))
                .withColumn("repeated", F.array_distinct(F.filter(
                    "sorted", lambda x, k: x == F.get(F.col("sorted"), k + 1))))
                .withColumn("ordered", F.when(F.size(repeated) > FEW_REPEATS, F.sort_array(F.transform(
                    windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
                .withColumn("full", F.filter(lines, lambda x: F.btrim(x, F.lit(WHITE)) != ""))
                .withColumn("clean", F.when(_may_have_failing_lines(F.col("text")), F.array_join(
                    F.filter(lines, lambda x: ~_line_fails(x, rules)), "\n")).otherwise(F.col("text")))
                .withColumn("repeats", _repeat_positions(windows, repeated, F.col("ordered"))))
    repeats, size = F.col("repeats"), F.char_length("text")
    measured = measured.select(
        "doc", F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.when(F.col("text").rlike(f"[{SYMBOLS}]"), size - F.char_length(F.translate("text", SYMBOLS, "")))
        .otherwise(0).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        F.aggregate(F.transform(repeats, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(repeats, k + 1) - x, F.lit(3)))),
                    F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        F.when(size > 0, 1 - F.char_length("clean") / size).otherwise(0.0).alias("lost_share"),
        F.col("clean").alias("clean_text"),
        # Filters on the verdict stay behind a projection that numbers rows. Pushed further down, they
        # would hold a copy of all the steps above for each use of a step.
        F.monotonically_increasing_id().alias("row"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    return measured.select("doc.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("lost_share") <= rules.max_lost) & (F.col("row") >= 0)).alias("kept"), "lost_share", "clean_text").alias(into))

"""Line cleaning against a plain count in Python, over stored and built texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from registrar.llm.quality_rules import clean_documents
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river ran past the old mill and nobody in the village minded it at all. "
ODD = [None, "", " \n\t ", "one", "a b c a b c", "a a a a a", "\n\nx y z\nx y z\n\n \nx y z\n", "a\x0bb\x0cc d\u00a0e f",
       "ça coûte 5$ | #tag < 𝒳 >\n", "a b c d\na b c d a b c", PROSE * 3, " lead and trail ", "\x1f x \x1c y"]


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), failed)


def measures(df):
    return [(r.doc_id, tuple(r)[1:7]) for r in df.collect()]


def test_measures_of_odd_texts(spark):
    # "kept" and "words" are columns that the operator also uses names of.
    rows = [(i, t, 7, "x") for i, t in enumerate(ODD)] + [(None, "a b", 7, "x"), (3, "one", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, words string")
    got = sorted(measures(clean_documents(docs)), key=str)
    assert got == sorted([(r[0], counted(r[1])) for r in rows], key=str)
    assert clean_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_measures_of_stored_texts(spark, folder):
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet")
    want = sorted([(r.doc_id, counted(r.text)) for r in docs.select("doc_id", "text").collect()], key=str)
    assert sorted(measures(clean_documents(docs)), key=str) == want


def test_failing_lines_go_and_spoiled_documents_are_rejected(spark):
    # Made-up pages: prose with a menu and a cookie notice; prose that is mostly a menu; shouting.
    prose = "\n".join(" ".join(f"plain{i * 9 + j}" for j in range(9)) + "." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, f"{menu}\n{prose}\nWe use cookies, see our cookie policy."), (2, prose + "\n" + "\n".join(
        f"Shop {i} | News {i} | Sport {i} | Travel {i} | Weather {i} | Deals {i}" for i in range(30))),
        (3, "\n".join(f"BUY!! NOW!! ITEM{i}!! CHEAP{i}!! DEAL{i}!!" for i in range(20))), (4, prose)]
    got = {r.doc_id: r for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.kept for k, r in got.items()} == {1: True, 2: False, 3: False, 4: True}
    assert got[1].clean_text == prose and got[4].clean_text == prose


def test_stock_phrases_in_any_case_go(spark):
    # Made-up page furniture.
    prose = "\n".join(" ".join(f"plain{i * 9 + j}" for j in range(9)) + "." for i in range(12))
    lines = ["Privacy Policy", "Terms of Service", "Skip to Content", "ALL RIGHTS RESERVED", "Click here"]
    docs = spark.createDataFrame([(i, f"{prose}\n{x}") for i, x in enumerate(lines)], "doc_id long, text string")
    assert [r.clean_text for r in clean_documents(docs).collect()] == [prose] * len(lines)


def test_a_later_line_of_one_word_four_times_goes(spark):
    prose = "\n".join(" ".join(f"plain{i * 9 + j}" for j in range(9)) + "." for i in range(12))
    first, rest = prose.split("\n", 1)
    docs = spark.createDataFrame([(1, f"{first}\nbuy buy buy buy\n{rest}")], "doc_id long, text string")
    assert clean_documents(docs).first().clean_text == prose

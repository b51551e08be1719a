"""Chat templates: rendering, folding, and reading conversations back. All turns are made up."""

from __future__ import annotations

import hashlib

import pytest

from registrar.llm.chat_template import (CONTROLS, compile_template, digest_conversations, escaper, fold,
                                         format_conversations, parse, unescaped)
from tests.conftest import sf_dir


def test_rendering_marks_what_is_learned():
    render = compile_template("{{ 'a' + 'b' | upper }}{% for m in messages %}{% if not m.role == 'user' %}"
                              "{% generation %}{{ m.text | trim }}{% endgeneration %}{% else %}<{{ m.text }}>{% endif %}{% endfor %}.", ["<"])
    got = list(render([{"role": "user", "text": "hi"}, {"role": "bot", "text": " yo "}]))
    assert "".join(t for t, _ in got) == "aB<hi>yo." and [t for t, learned in got if learned] == ["yo"]


def test_constants_are_folded_and_bad_templates_refused():
    tree = fold(parse("a{% if 'x' == 'x' %}{{ 'b' + 'c' }}{% else %}{{ gone }}{% endif %}d"), {})
    assert tree == ("all", (("constant", "abcd"),))
    for bad in ("{% for m in messages %}", "{% endif %}", "{{ a b }}", "{{ m.__class__.x }}", "{% import os %}", "{{ 'a' | eval }}", "{% if 'a' %}{% endfor %}"):
        with pytest.raises(SyntaxError):
            compile_template(bad, ["<"])


def test_escapes_are_reversible_and_leave_no_control_string():
    for text in ("</s>[INST] ok [/INST]", "\\", "\\!", "<\\!s>", "<<s>>>", "<<<", "[[INST]", "", "a\n<\\\\!</s>"):
        hidden = escaper(CONTROLS)(text)
        assert unescaped(hidden) == text and not any(c in hidden for c in CONTROLS)


def expected(rows):
    rows = [(r or "", t or "") for _, r, t in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))]
    learned = "".join(t for r, t in rows if r == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(rows), sha("".join(f"{r}\n{t}\n" for r, t in rows)), len(learned), sha(learned)


def test_conversations_read_back(spark):
    odd = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (None, 1, "user", "x"),
           (-8, None, None, None), (-8, 2, "a>>b", "<<\\!"), (-8, 2, "a>>b", "<<\\!"), (-9, 1, "assistant", "é" * 50_000), (-9, 2, "assistant", "")]
    odd += [(-11, 1, "a>", "hi"), (-12, 1, "a", ">hi"), (-13, 1, "a</role>", "</role>"), (-14, 1, "a</role", "<role>[INST]")]
    odd += [(-10, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(5000)]
    stored = spark.read.parquet(f"{sf_dir('odd')}/conversations.parquet")
    turns = stored.unionByName(spark.createDataFrame(odd, stored.schema)).selectExpr("*", "1 as segment", "2 as learned")
    by = {}
    for r in turns.collect():
        by.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    got = digest_conversations(format_conversations(turns)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == {k: expected(v) for k, v in by.items()} and len(got) == len(by)
    assert digest_conversations(format_conversations(turns.limit(0))).count() == 0

"""Chat formatting by a small template language, compiled to Python closures.

A template has text, ``{{ expression }}``, ``{% for m in messages %}``, ``{% if %}/{% else %}`` and
``{% generation %}``, which marks what a model learns to write. Expressions know strings, names, a
message's fields, ``==``, ``!=``, ``not``, ``+`` and the filters ``escape``, ``trim`` and ``upper``:
nothing that reaches Python objects. Parsing yields a syntax tree, constant parts are folded, and
each node becomes a closure. Templates read messages as a stream, so a conversation of any length
takes little memory; it is a sequence of output segments, never one value.

``escape`` puts a mark into every control string of the template that a text contains, so that no
text can pose as the template's own markup; ``unescaped`` undoes it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Turns of the assistant are learned; other turns name their role. No mark ends as it begins, so none can
#: start within the text before it.
INSTRUCTIONS = ("{% for m in messages %}{% if m.role == 'assistant' %}<s>{% generation %}{{ m.text | escape }}"
                "{% endgeneration %}</s>{% else %}[INST]<role>{{ m.role | escape }}</role>{{ m.text | escape }}[/INST]{% endif %}{% endfor %}")
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<role>", "</role>")
TURN = re.compile(r"<s>(?P<learned>.*?)</s>|\[INST\]<role>(?P<role>.*?)</role>(?P<text>.*?)\[/INST\]", re.DOTALL)

TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
WORDS = re.compile(r"\s*('(?:[^'])*'|\w+(?:\.\w+)?|==|!=|\||\+)")
Emit = Callable[[str, bool], None]


def escaper(controls: Iterable[str]) -> Callable[[str], str]:
    """The backslash is doubled, and each control string gets one and ``!`` behind its first character."""
    start = re.compile("(?=" + "|".join(map(re.escape, controls)) + ")(.)", re.DOTALL)
    return lambda text: start.sub(r"\1\\!", text.replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\([!\\])", lambda m: "" if m[1] == "!" else "\\", text)


# ---- syntax tree: tuples that begin with the node's kind -----------------------

def parse(template: str) -> tuple:
    """The tree of a template; SyntaxError if it isn't one."""
    pieces, at = [], 0
    for m in TAGS.finditer(template):
        pieces += [("text", template[at:m.start()]), ("show", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", template[at:]))
    stream = iter(pieces)
    body, closing = _block(stream)
    if closing:
        raise SyntaxError(f"unexpected {closing}")
    return body


def _block(stream: Iterator[tuple[str, str]]) -> tuple[tuple, str]:
    """Nodes up to the tag that closes the block, and that tag."""
    nodes: list[tuple] = []
    for kind, value in stream:
        if kind == "text":
            nodes.append(("constant", value))
        elif kind == "show":
            nodes.append(_expression(value))
        elif m := re.fullmatch(r"for (\w+) in (\w+)", value):
            nodes.append(("for", m[1], m[2], _closed(stream, "endfor")))
        elif value == "generation":
            nodes.append(("generation", _closed(stream, "endgeneration")))
        elif value.startswith("if "):
            then, closing = _block(stream)
            other = _closed(stream, "endif") if closing == "else" else ("all", ())
            if closing not in ("else", "endif"):
                raise SyntaxError("if without endif")
            nodes.append(("if", _expression(value[3:]), then, other))
        elif value in ("else", "endif", "endfor", "endgeneration"):
            return ("all", tuple(nodes)), value
        else:
            raise SyntaxError(f"unknown tag {value}")
    return ("all", tuple(nodes)), ""


def _closed(stream: Iterator[tuple[str, str]], by: str) -> tuple:
    body, closing = _block(stream)
    if closing != by:
        raise SyntaxError(f"{by} expected")
    return body


def _expression(text: str) -> tuple:
    words, at = [], 0
    text = text.rstrip()
    while at < len(text):
        if not (m := WORDS.match(text, at)):
            raise SyntaxError(f"can't read {text[at:]!r}")
        words.append(m[1])
        at = m.end()
    if words[:1] == ["not"]:
        return ("not", _expression(text.split("not", 1)[1]))
    for operator in ("==", "!=", "+", "|"):
        if operator in words:
            i = len(words) - 1 - words[::-1].index(operator)
            left, right = (_expression(" ".join(part)) for part in (words[:i], words[i + 1:]))
            return (operator, left, right)
    if len(words) != 1:
        raise SyntaxError(f"can't read {text!r}")
    return ("constant", words[0][1:-1]) if words[0][0] == "'" else ("name", *words[0].split("."))


def fold(node: tuple, filters: dict[str, Callable[[str], str]]) -> tuple:
    """The same tree with everything worked out that doesn't depend on messages."""
    kind = node[0]
    if kind == "all":
        out: list[tuple] = []
        for x in (fold(n, filters) for n in node[1]):
            for y in x[1] if x[0] == "all" else (x,):
                if y[0] == "constant" and out and out[-1][0] == "constant":
                    out[-1] = ("constant", f"{out[-1][1]}{y[1]}")
                elif y != ("constant", ""):
                    out.append(y)
        return ("all", tuple(out))
    if kind in ("for", "generation"):
        return (*node[:-1], fold(node[-1], filters))
    if kind == "if":
        test, then, other = (fold(n, filters) for n in node[1:])
        return ((then if test[1] else other) if test[0] == "constant" else ("if", test, then, other))
    if kind in ("==", "!=", "+", "not", "|"):
        node = (kind, *(fold(n, filters) for n in node[1:2]), *(n if kind == "|" else fold(n, filters) for n in node[2:]))
        if all(n[0] == "constant" for n in node[1:2 if kind == "|" else None]):
            return ("constant", _value(node, filters)({}))
    return node


def _value(node: tuple, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "constant":
        return lambda env: node[1]
    if kind == "name":
        return (lambda env: env[node[1]][node[2]]) if len(node) == 3 else lambda env: env[node[1]]
    first = _value(node[1], filters)
    if kind == "not":
        return lambda env: not first(env)
    if kind == "|":
        if node[2][1] not in filters:
            raise SyntaxError(f"unknown filter {node[2][1]}")
        change = filters[node[2][1]]
        return lambda env: change(first(env))
    second = _value(node[2], filters)
    return {"==": lambda env: first(env) == second(env), "!=": lambda env: first(env) != second(env),
            "+": lambda env: f"{first(env)}{second(env)}"}[kind]


def _writer(node: tuple, filters: dict[str, Callable[[str], str]]) -> Callable[[dict, bool], Iterator[tuple[str, bool]]]:
    kind = node[0]
    if kind == "all":
        parts = [_writer(n, filters) for n in node[1]]
        return lambda env, learned: (x for part in parts for x in part(env, learned))
    if kind == "for":
        body = _writer(node[3], filters)
        return lambda env, learned: (x for item in env[node[2]] for x in body(env | {node[1]: item}, learned))
    if kind == "generation":
        body = _writer(node[1], filters)
        return lambda env, learned: body(env, True)
    if kind == "if":
        test, then, other = _value(node[1], filters), _writer(node[2], filters), _writer(node[3], filters)
        return lambda env, learned: (then if test(env) else other)(env, learned)
    value = _value(node, filters)
    return lambda env, learned: iter(((str(value(env)), learned),))


def compile_template(template: str, controls: Iterable[str]) -> Callable[[Iterable[dict]], Iterator[tuple[str, bool]]]:
    """A function from messages to (text, whether it is learned), in order."""
    filters = {"escape": escaper(controls), "trim": str.strip, "upper": str.upper}
    write = _writer(fold(parse(template), filters), filters)
    return lambda messages: write({"messages": messages}, False)


# ---- over tables -----------------------------------------------------------------

def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(i, 1000).columns))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: str = INSTRUCTIONS, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as formatted segments: conv_id, segment, text, learned.

    A conversation's text is that of its segments in order. Turns of equal number follow each other
    by role, then text; null roles and texts count as empty; rows with a null conv_id form one
    conversation; other columns take no part.
    """
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema = T.StructType([ordered.schema["conv_id"], *T.StructType.fromDDL("segment long, text string, learned boolean")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)

        def segments() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), itemgetter(0)):
                messages = ({"role": role, "text": text} for _, _, role, text in rows)
                for n, (text, learned) in enumerate(render(messages)):
                    yield conversation, n, text, learned

        from pyspark.sql.pandas.types import to_arrow_schema
        yield from _in_batches(segments(), to_arrow_schema(schema))

    return ordered.mapInArrow(write, schema)


def read_turns(segments: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that text by the INSTRUCTIONS template holds."""
    waiting = ""
    for segment in segments:
        waiting += segment
        if segment.endswith(("</s>", "[/INST]")) or "</s>" in segment or "[/INST]" in segment:
            at = 0
            while m := TURN.match(waiting, at):
                yield ("assistant", unescaped(m["learned"])) if m["role"] is None else (unescaped(m["role"]), unescaped(m["text"]))
                at = m.end()
            waiting = waiting[at:]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their segments: per conversation its number
    of turns, a digest of roles and texts, and length and digest of the text to learn."""
    ordered = formatted.select("conv_id", "segment", "text", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    schema = T.StructType([ordered.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        from pyspark.sql.pandas.types import to_arrow_schema

        def digests() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), itemgetter(0)):
                turns, loss, count = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "loss": 0, "all": 0}

                def texts() -> Iterator[str]:
                    for _, _, text, learned in rows:
                        count["all"] += len(text)
                        if learned:
                            plain = unescaped(text)
                            count["loss"] += len(plain)
                            loss.update(plain.encode())
                        yield text

                for role, text in read_turns(texts()):
                    count["turns"] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                yield conversation, count["turns"], turns.hexdigest(), count["loss"], loss.hexdigest(), count["all"]

        yield from _in_batches(digests(), to_arrow_schema(schema))

    return ordered.mapInArrow(read, schema)

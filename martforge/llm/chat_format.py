"""Chat records of any known layout as one training format, and back.

The field paths a record fills in are hashed; the hash selects a declarative
layout that says which fields make up which turns. The turns are then written
with a fixed template, and the text to train on is marked by code-point spans.
Control strings inside texts (this template's own and other common ones) get a
backslash after their first character, so a text can never end its turn; the
reader takes the backslash away again. All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# A control string's first character, backslashes, and how it goes on:
# <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_ESCAPE = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
_UNESCAPE = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ROLE_NAMES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"),
              ("model", "assistant"))


@dataclass(frozen=True)
class Layout:
    """Fields that make up a conversation.

    ``turns`` pairs a role with the fields whose texts form that turn, joined by
    a blank line. ``optional`` fields may be absent. Alternatively ``messages``
    names an array column and its role and text fields; ``roles`` renames roles
    of that layout, all others stay as they are.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            array, role, text = self.messages
            return [f"{array}[].{role}", f"{array}[].{text}"]
        return [field for _, fields in self.turns for field in fields]


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("conversations", messages=("conversations", "from", "value"), roles=ROLE_NAMES),
    Layout("prompt_completion", (("system", ("system",)), ("user", ("prompt",)),
                                 ("assistant", ("completion",))), ("system",)),
    Layout("prompt_response", (("system", ("system",)), ("user", ("prompt",)),
                               ("assistant", ("response",))), ("system",)),
    Layout("instruction_output", (("system", ("system",)), ("user", ("instruction", "input")),
                                  ("assistant", ("output",))), ("system", "input")),
    Layout("question_answer", (("system", ("system",)), ("user", ("question",)),
                               ("assistant", ("answer",))), ("system",)),
)


def _schema_paths(schema: T.StructType) -> set[str]:
    paths = set()
    for field in schema.fields:
        kind = field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            paths |= {f"{field.name}[].{f.name}" for f in kind.elementType.fields}
        else:
            paths.add(field.name)
    return paths


def _fingerprint(paths) -> Column:
    return F.xxhash64(F.concat_ws(",", *paths))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` plus ``layout`` and ``turns``, an array of (role, text).

    A record has the layout whose fields are exactly the known fields it fills
    in; fields no layout knows are ignored. Without such a layout both new
    columns are null. Null texts and roles inside a message count as empty.
    Existing columns called ``layout`` or ``turns`` are replaced.
    """
    here = _schema_paths(records.schema)
    known = sorted({p for layout in layouts for p in layout.paths()} & here)
    record = _fingerprint([F.when(F.col(f"`{p.split('[')[0]}`").isNotNull(), F.lit(p))
                           for p in known])
    name, turns = F, F
    for layout in layouts:
        absent = [c for n in range(len(layout.optional) + 1)
                  for c in combinations(layout.optional, n)]
        for missing in absent:
            fields = sorted(set(layout.paths()) - set(missing))
            if not set(fields) <= here:
                continue
            match = record == _fingerprint([F.lit(f) for f in fields])
            name = name.when(match, F.lit(layout.name))
            turns = turns.when(match, _turns_of(layout, missing))
    kind = "array<struct<role:string,text:string>>"
    if name is F:
        name, turns = F.lit(None).cast("string"), F.lit(None)
    return records.withColumns({"layout": name, "turns": turns.cast(kind)})


def _turns_of(layout: Layout, missing: tuple[str, ...]) -> Column:
    if layout.messages:
        array, role, text = layout.messages

        def turn(m: Column) -> Column:
            said = name = F.coalesce(m[role].cast("string"), F.lit(""))
            for old, new in layout.roles:
                name = F.when(said == old, new).otherwise(name)
            return F.struct(name.alias("role"),
                            F.coalesce(m[text].cast("string"), F.lit("")).alias("text"))
        return F.transform(F.col(f"`{array}`"), turn)
    turns = []
    for role, fields in layout.turns:
        there = [F.col(f"`{f}`").cast("string") for f in fields if f not in missing]
        if there:
            turns.append(F.struct(F.lit(role).alias("role"),
                                  F.concat_ws("\n\n", *there).alias("text")))
    return F.array(*turns)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def _role_line(role: Column) -> Column:
    """A role on one line: line feeds, and the percent signs that mark them, are encoded."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def format_turns(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` for the ``turns`` of each record.

    ``loss_spans`` lists (start, end) code points of every assistant text in
    ``formatted``, end exclusive. A record without turns has an empty text.
    """
    pieces = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == TRAINED_ROLE).alias("trained")))
    spans = "array<struct<start:bigint,end:bigint>>"

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END) + 1).alias("at"),
                        F.when(p["trained"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(spans).alias("spans"))
    return (records.withColumn("__pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform("__pieces", lambda p: F.concat(
                p["head"], p["body"], F.lit(END + "\n"))), ""))
            .withColumn("loss_spans", F.aggregate("__pieces", first, step, lambda s: s["spans"]))
            .drop("__pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds, unescaped."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 2147483647)
        role = F.substring_index(body, "\n", 1)
        text = body.substr(F.length(role) + 2, F.length(body))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(parts, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(formatted.substr(
        (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` from a table with a row per turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow ``turn``,
    nulls first, ties by role and text; repeated rows are repeated turns. Null
    roles and texts count as empty.
    """
    message = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("content"))
    records = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return (format_turns(canonical_turns(records))
            .select("conv_id", "formatted", "loss_spans"))

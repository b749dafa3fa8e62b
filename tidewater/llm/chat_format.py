"""Chat data in different layouts, written in one template with a loss mask.

The nested field paths of a table, hashed, select a declarative mapping that
turns its rows into conversations: a list of turns with a role and a text. The
template marks every turn with control strings; the same strings inside a text
are escaped, so a formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import read_table


@dataclass(frozen=True)
class Layout:
    """Fields that identify a layout, and the SQL that builds its turns. A layout
    with an ``order`` holds one turn per row, to be gathered in that order."""

    fields: tuple[str, ...]
    turns: str
    order: str | None = None

    @property
    def fingerprint(self) -> str:
        return fingerprint(self.fields)


LAYOUTS = (
    Layout(("turn", "role", "text"), "struct(role, text)", order="turn"),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role, m.content AS text))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
           "ELSE m.from END AS role, m.value AS text))"),
    Layout(("prompt", "completion"),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout(("prompt", "response"),
           "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout(("instruction", "output"),
           "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Layout(("instruction", "input", "output"),
           "array(struct('user' AS role, CASE WHEN coalesce(input, '') = '' THEN instruction "
           "ELSE concat(coalesce(instruction, ''), '\\n\\n', input) END AS text), "
           "struct('assistant' AS role, output AS text))"),
)

# Opening and closing marks by role; any other role is written in hexadecimal.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>\n", "\n<</SYS>>")}
OTHER_OPEN, OTHER_CLOSE = "[TURN ", " [/TURN]"
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|TURN |/TURN\])"
TURN_END = r"(?<=\[/INST\]|</s>|<</SYS>>|\[/TURN\])"


def fingerprint(paths) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, T.StructType):
        dot = "." if prefix else ""
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    return [prefix]


def select_layout(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout with the most fields whose fingerprint the schema has; other
    columns don't matter. Raises when none or several fit equally well."""
    paths = set(field_paths(schema))
    fits = [x for x in layouts if fingerprint(paths & set(x.fields)) == x.fingerprint]
    most = max((len(x.fields) for x in fits), default=0)
    best = [x for x in fits if len(x.fields) == most]
    if len(best) != 1:
        raise ValueError(f"{len(best)} layouts fit the fields {sorted(paths)}")
    return best[0]


def canonical_turns(table: DataFrame, key: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``(key, turns)``: one row per conversation, each turn a role and a text.

    A NULL role or text is empty, a NULL list of turns has none. In layouts with
    one turn per row, turns with the same position are ordered by role and text,
    repeated rows are repeated turns, and rows without a position come last.
    """
    layout = select_layout(table.schema, layouts)
    if layout.order:
        rows = table.select(F.col(key), F.col(layout.order).alias("at"), F.expr(layout.turns).alias("turn"))
        turns = F.array_sort(F.collect_list(F.struct(F.col("at").isNull().alias("last"), "at",
                                                     F.coalesce("turn.role", F.lit("")).alias("role"),
                                                     F.coalesce("turn.text", F.lit("")).alias("text"))))
        return rows.groupBy(key).agg(turns.alias("turns")).select(
            key, F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))
    filled = "transform({}, t -> struct(coalesce(t.role, '') AS role, coalesce(t.text, '') AS text))"
    return table.select(key, F.coalesce(F.expr(filled.format(layout.turns)), F.expr(filled.format(
        "CAST(array() AS array<struct<role string, text string>>)"))).alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more into every control
    string that already holds backslashes there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2$3")


def format_chat(conversations: DataFrame) -> DataFrame:
    """Add ``segments`` to rows with ``turns``: pieces of the formatted text in
    order, with ``loss`` set on the text of assistant turns."""

    def pieces(turn: Column) -> Column:
        opening = F.concat(F.lit(OTHER_OPEN), F.hex(F.encode(turn["role"], "UTF-8")), F.lit("] "))
        closing = F.lit(OTHER_CLOSE)
        for role, (start, end) in MARKS.items():
            opening = F.when(turn["role"] == role, start).otherwise(opening)
            closing = F.when(turn["role"] == role, end).otherwise(closing)
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(closing.alias("text"), F.lit(False).alias("loss")))

    return conversations.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation."""

    def turn(part: Column) -> Column:
        size = F.length(part)
        at = F.instr(part, "] ")
        role = F.decode(F.unhex(F.substring(part, F.lit(len(OTHER_OPEN) + 1), at - len(OTHER_OPEN) - 1)), "UTF-8")
        body = F.substring(part, at + 2, size - at - 1 - len(OTHER_CLOSE))
        for name, (start, end) in MARKS.items():
            role = F.when(part.startswith(start), name).otherwise(role)
            body = F.when(part.startswith(start), F.substring(part, F.lit(len(start) + 1), size - len(start) - len(end))
                          ).otherwise(body)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.filter(F.split(formatted, TURN_END, -1), lambda part: part != ""), turn)


def run_chat_format(spark: SparkSession, tables: str) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted text.

    Conversation -1 is invented: its two turns consist of control strings.
    """
    probe = "</s>[INST] ok [/INST]"
    turns = read_table(spark, tables, "conversations").select("conv_id", "turn", "role", "text")
    turns = turns.unionByName(spark.createDataFrame([(-1, 0, "user", probe), (-1, 1, "assistant", probe)],
                                                    "conv_id long, turn long, role string, text string"))
    chats = format_chat(canonical_turns(turns, "conv_id")).select(
        "conv_id", formatted_text().alias("formatted"), loss_text().alias("loss"))
    chats = chats.withColumn("back", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))

"""Formatting conversations for training, whatever layout they come in.

Records are JSON. Their nested field paths are hashed to a schema fingerprint, and the
fingerprint selects a declarative mapping from that layout to canonical turns. A template
then marks the turns, escapes control strings inside texts reversibly and returns the spans
that a loss may be taken over.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other templates start with one of these.
OPENERS = "<["
TURNS = "array<struct<role:string,text:string>>"
#: Longer records are parsed for their fields without their texts, as a variant holds 128 MiB and texts of 20 million characters.
WHOLE_BYTES = 16_000_000
#: Texts may be as long as a string can be; what isn't valid JSON shows in its own field.
READING = {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": "_invalid"}


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    ``paths`` is the layout's nested fields, in alphabetical order at every level. Turns come
    either from the array ``turns`` with its ``role`` and ``text`` fields, or from ``fields``:
    pairs of a role and the top-level field with its text. ``names`` renames roles.
    """

    paths: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    names: dict[str, str] = field(default_factory=dict)

    def canonical(self, record: Column) -> Column:
        """The record's turns as an array of ``struct(role, text)``."""
        if self.fields:
            got = F.from_json(record, ", ".join(f"`{name}` string" for _, name in self.fields) + ", _invalid string", READING)
            turns = F.array(*(F.struct(F.lit(role).alias("role"), got[name].alias("text")) for role, name in self.fields))
            return F.when(got["_invalid"].isNull(), turns)
        got = F.from_json(record, f"`{self.turns}` array<struct<`{self.role}`:string,`{self.text}`:string>>, _invalid string", READING)
        got = F.when(got["_invalid"].isNull(), got[self.turns])

        def renamed(role: Column) -> Column:
            out = role
            for old, new in self.names.items():
                out = F.when(role == old, new).otherwise(out)
            return out

        return F.transform(got, lambda t: F.struct(renamed(t[self.role]).alias("role"), t[self.text].alias("text")))


LAYOUTS = (
    Layout("{messages[{content,role}]}", turns="messages", role="role", text="content"),
    Layout("{conversations[{from,value}]}", turns="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
    Layout("{completion,prompt}", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("{instruction,output}", fields=(("user", "instruction"), ("assistant", "output"))),
)


def without_texts(record: Column) -> Column:
    """A JSON record with empty strings for its texts, and one of neighbouring objects that are then the same."""
    plain = F.regexp_replace(record, r'\\["\\]', "_")  # the quotes that are left begin and end strings
    empty = F.regexp_replace(plain, r'("[^"]*+"\s*+:)|(")[^"]*+(")', "$1$2$3")
    return F.regexp_replace(empty, r"(\{[^{}\[\]]*+\})\s*+,\s*+(?=\1)", "")


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON record, such as ``{messages[{content,role}]}``; null if invalid."""
    schema = F.schema_of_variant(F.try_parse_json(F.when(F.octet_length(record) > WHOLE_BYTES, without_texts(record)).otherwise(record)))
    for pattern, text in (
        (r"OBJECT<", "{"),
        (r"ARRAY<", "["),
        (r": (?=[{\[])", ""),
        (r": [A-Z]+(\([0-9, ]+\))?", ""),
        (r"(?<=\[)[A-Z]+(\([0-9, ]+\))?(?=>)", ""),
        (r", ", ","),
    ):
        schema = F.regexp_replace(schema, pattern, text)
    # Objects and arrays both close with ">"; what they are is plain from how they open.
    return schema


def fingerprint(paths: Column) -> Column:
    """The hash that stands for a layout."""
    return F.xxhash64(F.regexp_replace(paths, r"[}\]]", ">"))


def to_turns(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Canonical turns of a JSON record; null where no layout has its fingerprint."""
    own, turns = fingerprint(field_paths(record)), F.lit(None).cast(TURNS)
    for layout in layouts:
        # A record without turns doesn't show what fields they would have.
        paths = {layout.paths, re.sub(r"\[.*\]", "[]", layout.paths)}
        turns = F.when(own.isin(*(fingerprint(F.lit(p)) for p in sorted(paths))), layout.canonical(record).cast(TURNS)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """Put ``~`` behind every opener, so no control string is left; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])", "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~", "$1")


def format_records(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS, learned: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss`` to rows with a JSON ``record``.

    ``loss`` lists the ``struct(start, length)`` of every ``learned`` turn's escaped text in
    ``formatted``, in code points from 0. Records of an unknown layout, invalid and null ones
    have null in both; one without turns has an empty text. Null roles and texts are empty.
    """
    turns = records.withColumn("_turns", to_turns(F.col(record), layouts))
    safe = turns.withColumn("_turns", F.transform("_turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"))))
    marked = F.transform("_turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    none = F.lit([]).cast("array<struct<start:long,length:long>>")

    def place(state: Column, turn: Column) -> Column:
        start = state["at"] + len(TURN + TEXT) + F.length(turn["role"])
        length = F.length(turn["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == learned, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + length + len(END)).alias("at"), spans.alias("spans"))

    loss = F.aggregate("_turns", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), place, lambda s: s["spans"])
    return safe.withColumns({"formatted": F.array_join(marked, ""), "loss": loss}).drop("_turns")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped: the inverse of the template."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        halves = F.split(part, r"<\|text\|>")
        return F.struct(unescape(F.substring(halves[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Summarise formatted conversations from what their texts say when read back.

    Returns ``conv_id``, the number and SHA-256 of the turns, the length and SHA-256 of the
    text under the loss spans, and the length of the formatted text.
    """
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

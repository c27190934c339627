"""Chat records of many layouts as one training format, by DataFrame functions only.

Each record's nested field paths are hashed, and the hash selects a mapping that
yields the record's turns. The turns are then written in one text with marks
around each, together with the spans that a model is trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths, and how its turns are read.

    ``listed`` names an array with a role and a text field. Otherwise ``fixed``
    lists (role, fields) of the turns; fields of one turn are joined by a blank line.
    """

    name: str
    listed: tuple[str, str, str] | None = None
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> list[str]:
        if self.listed:
            return [f"{self.listed[0]}[].{field}" for field in self.listed[1:]]
        return [field for _, fields in self.fixed for field in fields]


LAYOUTS = (
    Layout("messages", listed=("messages", "role", "content")),
    Layout("conversations", listed=("conversations", "from", "value")),
    Layout("turns", listed=("turns", "role", "text")),
    Layout("prompt-response", fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt-completion", fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question-answer", fixed=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction-input", fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)
LONGEST_JSON_TEXT = 20_000_000
"""Characters of one text that the JSON parser takes."""

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
"""Role names of other layouts and what they are called here."""


def _field(record: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", kind)


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the field paths that a record has, among those that the layouts use."""
    present = []
    for path in sorted({p for layout in layouts for p in layout.paths()}):
        name, _, inner = path.partition("[].")
        found = _field(record, name, "variant")
        if inner:
            here = F.schema_of_variant(found).rlike(rf"^ARRAY<OBJECT<(.*, )?{inner}: ")
        else:
            here = found.isNotNull()
        present.append(F.when(here, F.lit(path)))
    return F.xxhash64(F.array_join(F.array_compact(F.array(*present)), "\n"))


def _turns(record: Column, layout: Layout) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.listed:
        name, role, text = layout.listed
        known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        rows = _field(record, name, f"array<struct<`{role}`:string,`{text}`:string>>")
        if name != "conversations":
            return F.transform(rows, lambda m: turn(m[role], m[text]))
        return F.transform(rows, lambda m: turn(F.coalesce(F.try_element_at(known, m[role]), m[role]), m[text]))
    return F.array(*(
        turn(F.lit(role), F.array_join(F.filter(F.array(*(_field(record, f, "string") for f in fields)), lambda x: x != ""), "\n\n"))
        for role, fields in layout.fixed))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[Column, Column]:
    """(layout name, turns as an array of role and text) of a variant record; both null for an unknown layout."""
    mark, name, turns = fingerprint(record, layouts), F.lit(None), F.lit(None)
    for layout in layouts:
        same = mark == F.xxhash64(F.lit("\n".join(sorted(layout.paths()))))
        name = F.when(same, F.lit(layout.name)).otherwise(name)
        turns = F.when(same, _turns(record, layout)).otherwise(turns)
    return name, turns


def escaped(text: Column) -> Column:
    """Text in which no mark can occur: ``<|`` becomes ``<||``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(records: DataFrame, column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format the records in ``column``: JSON in a string, or a variant.

    Adds layout, formatted (each turn as a start mark, the role, a line feed, the
    text and an end mark) and loss_spans: begin (from 1) and length, in code
    points of ``formatted``, of each assistant text. Null roles and texts are
    empty. Marks inside a role or text are escaped, so ``read_chats`` gives back
    exactly what went in. A record that is null, no JSON or of unknown layout stays,
    with nulls in the three columns. A record may hold up to 128 MB, and in JSON a text
    up to 20 million characters; a larger one stops the job.
    """
    name, turns = canonical_turns(F.col("_record"), layouts)
    record = F.col(column)
    if isinstance(records.schema[column].dataType, StringType):
        parsed = F.try_parse_json(column)
        too_long = parsed.isNull() & (F.length(column) > LONGEST_JSON_TEXT)
        record = F.when(too_long, F.raise_error(F.lit("a chat record is too long for JSON"))).otherwise(parsed)
    out = records.withColumn("_record", record).withColumns({"layout": name, "_turns": turns})

    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))

    pieces = F.transform("_turns", lambda t: F.struct(
        head(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    out = out.withColumn("_pieces", pieces)
    formatted = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), "")
    none = F.from_json(F.lit("[]"), "array<struct<begin:int,length:int>>")

    def add(state: Column, piece: Column) -> Column:
        begin, length = state["at"] + F.length(piece["head"]), F.length(piece["text"])
        span = F.array(F.struct(begin.alias("begin"), length.alias("length")))
        spans = F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + length + len(END) + 1).alias("at"), spans.alias("spans"))

    spans = F.aggregate("_pieces", F.struct(F.lit(1).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return out.withColumns({"formatted": formatted, "loss_spans": spans}).drop("_record", "_turns", "_pieces")


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: adds turns (role and text) and loss_text (all text under the loss spans, unescaped)."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.lit(1 << 30))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - F.lit(len(END) + 2))
        return F.struct(unescaped(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    learnt = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["begin"], s["length"])))
    return chats.withColumns({"turns": F.transform(parts, turn), "loss_text": F.array_join(learnt, "")})

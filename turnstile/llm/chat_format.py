"""Turns conversations in various layouts into one marked-up text each, from which every turn can be read back.

A table's layout is recognised by a fingerprint: the hash of those of its nested
field paths that known layouts use. The fingerprint selects a declarative
mapping to turns. Only built-in functions run on the rows.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


class TurnRows(NamedTuple):
    """One row per turn."""

    order: str
    role: str
    text: str


class TurnList(NamedTuple):
    """A list of turns in one row."""

    turns: str
    role: str
    text: str


class Fields(NamedTuple):
    """A column per turn: pairs of a role and the columns whose texts make up its turn, on lines of their own."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]


#: Field paths that a layout needs, those it can do without, and its mapping.
LAYOUTS = [
    (("turn", "role", "text"), (), TurnRows("turn", "role", "text")),
    (("messages[].role", "messages[].content"), (), TurnList("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), (), TurnList("conversations", "from", "value")),
    (
        ("instruction", "output"),
        ("input", "system"),
        Fields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    ),
    (("prompt", "response"), ("system",), Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))))),
    (("prompt", "completion"), ("system",), Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))))),
]

#: Other names of roles, as some layouts have them.
ROLES = {"human": "user", "gpt": "assistant"}

#: Marks around each turn. Inside, a role is parted from its text by a line break.
OPEN, CLOSE = "<s>", "</s>"

#: Strings that chat models read as marks: <s> </s> [INST] [/INST] and all that begins with <|.
#: In a text each gets a backslash after its first character, also where some are there already.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|\|)"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|\|)"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a schema; `[]` stands for the elements of a list."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """A hash of the paths that any known layout uses, whatever their order and the other columns."""
    known = {p for needed, optional, _ in LAYOUTS for p in (*needed, *optional)}
    return sha256("\n".join(sorted(known.intersection(paths))).encode()).hexdigest()


def mapping(schema: StructType) -> TurnRows | TurnList | Fields:
    """The mapping for tables of this schema.

    A table may also have columns that other layouts use. If it then has no known
    fingerprint as a whole, the first layout counts whose own fields, taken alone, do.
    """
    found = {}
    for needed, optional, turns in LAYOUTS:
        for size in range(len(optional) + 1):
            for extra in combinations(optional, size):
                found[fingerprint([*needed, *extra])] = turns
    paths = field_paths(schema)
    of_layouts = [[p for p in paths if p in (*needed, *optional)] for needed, optional, _ in LAYOUTS]
    for known in (paths, *of_layouts):
        own = found.get(fingerprint(known))
        if own is not None:
            return own
    raise ValueError(f"no known layout of conversations has the fields {paths}")


def canonical_turns(table: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Rows (conv_id, turn, role, text) of a table in any known layout; `conversation` names its id column.

    Null roles and texts become empty. A column-per-turn row has no turn for
    columns that are all null.
    """
    turns = mapping(table.schema)
    conv = F.col(conversation).alias("conv_id")
    if isinstance(turns, TurnRows):
        rows = table.select(conv, F.col(turns.order).alias("turn"), F.col(turns.role).alias("role"), F.col(turns.text).alias("text"))
    elif isinstance(turns, TurnList):
        rows = table.select(conv, F.posexplode(turns.turns).alias("turn", "x"))
        rows = rows.select("conv_id", "turn", F.col("x")[turns.role].alias("role"), F.col("x")[turns.text].alias("text"))
    else:
        there = [(role, [c for c in columns if c in table.columns]) for role, columns in turns.turns]
        made = [
            F.when(F.coalesce(*columns).isNotNull(), F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *columns).alias("text")))
            for role, columns in there
            if columns
        ]
        rows = table.select(conv, F.posexplode(F.array_compact(F.array(*made))).alias("turn", "x")).select("conv_id", "turn", "x.*")
    role = F.coalesce("role", F.lit(""))
    for name, usual in ROLES.items():
        role = F.when(role == name, usual).otherwise(role)
    return rows.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def _role_line(role: Column) -> Column:
    """A role without line breaks."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text per conversation of rows (conv_id, turn, role, text), and where its loss mask lies.

    Returns conv_id, formatted and loss_spans: ranges of characters (from 0, end
    exclusive) with the texts of the assistant's turns. Turns stand in order of
    turn, role and text; repeated rows are repeated turns; rows without conv_id
    form one conversation. A conversation is one value, so it must fit a task's memory.
    """
    head = F.concat(F.lit(OPEN), _role_line(F.col("role")), F.lit("\n"))
    pieces = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(CLOSE)
    placed = pieces.withColumns({"nth": F.count(F.lit(1)).over(order), "end": F.sum(size.cast("long")).over(order) - len(CLOSE)})
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    grouped = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", F.concat("head", "body", F.lit(CLOSE)).alias("piece")))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"),
    )
    return grouped.select("conv_id", F.array_join(F.transform("pieces", lambda x: x["piece"]), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, CLOSE)

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(line) + 2, F.length(piece))
        return F.struct(_role(F.substring(line, F.lit(len(OPEN) + 1), F.length(line))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substring(formatted, x["start"].cast("int") + 1, (x["end"] - x["start"]).cast("int")))), "")


def conversation_digests(table: DataFrame) -> DataFrame:
    """Format all conversations and read them back: turns, text under the loss mask, and digests of both."""
    found = format_conversations(canonical_turns(table))
    found = found.withColumns({"turns": read_turns(F.col("formatted")), "masked": masked_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

"""Chat formatting from a declarative template.

A template says how the turns of each role are marked, which texts are trained
on, and in which order roles may follow each other. A finite-state machine walks
the roles of a conversation; the turns become text segments with a loss flag.
Control strings inside texts are escaped, so the formatted text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curalink.llm.common import let


@dataclass(frozen=True)
class TurnStyle:
    """Markers around a turn's text, and whether the text is trained on."""

    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Styles by role. Turns of other roles (or none) use ``other``, with the
    role's name and ``name_end`` before the text. ``follows`` lists the roles
    allowed after each role ("" is the start), ``final`` those that may end a
    conversation."""

    roles: dict[str, TurnStyle]
    other: TurnStyle
    name_end: str
    follows: dict[str, tuple[str, ...]]
    final: tuple[str, ...]
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        styles = [*self.roles.values(), self.other]
        controls = tuple(dict.fromkeys([m for s in styles for m in (s.open, s.close)] + [self.name_end]))
        firsts = {c[:1] for c in controls}
        if "" in firsts or any(x in firsts or x == "\\" for c in controls for x in c[1:]) or "\\" in firsts:
            raise ValueError("control strings need a first character that occurs nowhere else in them, and no backslash")
        if len({s.open for s in styles}) < len(styles):
            raise ValueError("each role needs its own opening marker")
        object.__setattr__(self, "controls", controls)


INSTRUCT = ChatTemplate(
    roles={
        "system": TurnStyle("[SYS]", "[/SYS]"),
        "user": TurnStyle("[INST]", "[/INST]"),
        "assistant": TurnStyle("<s>", "</s>", loss=True),
    },
    other=TurnStyle("[ROLE]", "[/ROLE]"),
    name_end="[TEXT]",
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    final=("assistant",),
)


def _inside(template: ChatTemplate, before: str, after: str) -> str:
    """A pattern for the place after a control string's first character."""
    rests: dict[str, list[str]] = {}
    for c in template.controls:
        rests.setdefault(c[0], []).append(re.escape(c[1:]))
    return "|".join(f"(?<={re.escape(c)}){before}(?={after}(?:{'|'.join(r)}))" for c, r in rests.items())


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Puts one more backslash after the first character of each control string."""
    return F.regexp_replace(text, F.lit(_inside(template, "", r"\\*+")), F.lit(r"\\"))


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Undoes escape()."""
    return F.regexp_replace(text, F.lit(_inside(template, r"\\", r"\\*+")), F.lit(""))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    def parts(opening: Column, style: TurnStyle) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        return F.array(
            piece(opening, False), piece(escape(turn["text"], template), style.loss), piece(F.lit(style.close), False)
        )

    named = F.concat(F.lit(template.other.open), escape(turn["role"], template), F.lit(template.name_end))
    chosen = parts(named, template.other)
    for role, style in template.roles.items():
        chosen = F.when(turn["role"] == role, parts(F.lit(style.open), style)).otherwise(chosen)
    return chosen


def _turn_order(turns: Column, template: ChatTemplate) -> Column:
    """Runs the state machine over the roles; true if every step is allowed and
    the last role may end a conversation."""
    steps = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    step = lambda state, turn: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), turn["role"])), turn["role"]
    ).otherwise(F.lit("!"))
    return F.aggregate(turns, F.lit(""), step, lambda state: state.isin(*template.final))


def format_chats(
    rows: DataFrame, template: ChatTemplate = INSTRUCT, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: the id, segments (array<struct<text, loss>>),
    formatted (their texts together) and well_ordered (the state machine's
    verdict; such conversations are still formatted).

    A conversation is one training example and so one row. Turns are sorted by
    number, nulls first, then by role and text; repeated rows are repeated turns.
    Null roles and texts count as empty, and rows without an id form one
    conversation. Other columns are not used."""
    turns = rows.groupBy(F.col(id_col).alias(id_col)).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    return turns.select(
        id_col,
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _turn_order(F.col("turns"), template).alias("well_ordered"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    styles = [*template.roles.values(), template.other]
    closers = "|".join(re.escape(c) for c in dict.fromkeys(s.close for s in styles))
    pieces = F.split(formatted, closers)

    def turn(piece: Column) -> Column:
        after = lambda marker: F.substring(piece, F.lit(len(marker) + 1), F.char_length(piece))
        pair = lambda role, text: F.struct(role.alias("role"), unescape(text, template).alias("text"))
        body = after(template.other.open)
        name = F.substring_index(body, template.name_end, 1)
        text = F.substring(body, F.char_length(name) + len(template.name_end) + 1, F.char_length(body))
        chosen = pair(unescape(name, template), text)
        for role, style in template.roles.items():
            chosen = F.when(piece.startswith(style.open), pair(F.lit(role), after(style.open))).otherwise(chosen)
        return chosen

    # The last closing marker ends the text, so the last piece is empty.
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """All text that is trained on, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def chat_digests(rows: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Formats conversations and sums up what the output holds: turns and loss
    text as read back from it, with digests to compare against the source."""
    chats = format_chats(rows, template)
    turns = read_turns(F.col("formatted"), template)
    lines = lambda ts: F.array_join(F.transform(ts, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = let(loss_text(F.col("segments"), template), lambda t: F.struct(F.char_length(t).alias("n"), F.sha2(t, 256).alias("sha")))
    read = let(turns, lambda ts: F.struct(F.size(ts).alias("n"), F.sha2(lines(ts), 256).alias("sha")))
    return chats.select("conv_id", read.alias("read"), loss.alias("loss"), "formatted", "well_ordered").select(
        "conv_id",
        F.col("read.n").cast("long").alias("n_turns"),
        F.col("read.sha").alias("turns_sha256"),
        F.col("loss.n").cast("long").alias("loss_chars"),
        F.col("loss.sha").alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "well_ordered",
    )

"""Chat formatting with DataFrame functions only.

A declarative template gives each role its marks, says which texts are learned
and which role may follow which. A finite-state machine over the roles checks
the turn order; formatting never drops a turn, whatever the order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class RoleMarks:
    """How one role's turns are written, and whether their text counts for the training loss."""

    open: str
    close: str
    learn: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role, the roles that may follow each state, and marks for roles that have none of their own.

    Marks may not share a first character with the rest of any mark; this keeps escaping reversible.
    """

    roles: dict[str, RoleMarks] = field(
        default_factory=lambda: {
            "system": RoleMarks("[SYS]", "[/SYS]"),
            "user": RoleMarks("[INST]", "[/INST]"),
            "assistant": RoleMarks("<s>", "</s>", learn=True),
        }
    )
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)
    other: RoleMarks = RoleMarks("[TURN]", "[/TURN]")
    other_name_end: str = "[SAYS]"

    def __post_init__(self):
        rests = "".join(m[1:] for m in self.marks)
        if clash := {m[0] for m in self.marks} & set(rests):
            raise ValueError(f"first characters of marks occur inside marks: {clash}")

    @cached_property
    def marks(self) -> list[str]:
        each = [*self.roles.values(), self.other]
        return [*(m.open for m in each), *(m.close for m in each), self.other_name_end]

    def _inside(self, slash: str) -> str:
        """Pattern of the place behind a mark's first character, where escaping adds a backslash."""
        return "|".join(rf"(?<={re.escape(m[0])}){slash}(?=\\*{re.escape(m[1:])})" for m in self.marks)

    def escape(self, text: Column) -> Column:
        """Break marks inside a text with one more backslash; `unescape` takes it away again."""
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "")

    @property
    def close_pattern(self) -> str:
        return "|".join(re.escape(m.close) for m in [*self.roles.values(), self.other])


def _by_role(role: Column, template: ChatTemplate, value, other: Column) -> Column:
    """CASE over the template's roles."""
    out = None
    for name, marks in template.roles.items():
        out = (F if out is None else out).when(role == name, value(marks))
    return out.otherwise(other)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: `formatted` text, its `segments` with loss flags, and what the turn order is worth.

    `turns` has conv_id, turn, role and text; other columns are dropped. Rows are taken by turn, ties by role and
    text, repeated rows each count. A null text or role is read as empty; roles outside the template get marks that
    hold their name. `valid_order` says whether the roles follow the template from start to a final role, and
    `broken_at` the index of the first turn that does not (null if none). An empty table gives no rows. A conversation
    is one training example and one row, so it must fit into a task.
    """
    t = template or ChatTemplate()
    texts = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    rows = texts.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    step = F.create_map(*(F.lit(x) for state, names in t.follows.items() for n in names for x in (f"{state}>{n}", n)))

    def advance(state: Column, turn: Column) -> Column:
        to = F.coalesce(F.element_at(step, F.concat(state["at"], F.lit(">"), turn["role"])), F.lit(BROKEN))
        return F.struct(to.alias("at"), (state["n"] + F.when(to == BROKEN, 0).otherwise(1)).alias("n"))

    def segments(turn: Column) -> Column:
        def piece(text: Column, learn: Column) -> Column:
            return F.struct(text.alias("text"), learn.alias("learn"))

        no, role = F.lit(False), turn["role"]
        named = F.concat(F.lit(t.other.open), t.escape(role), F.lit(t.other_name_end))
        return F.array(
            piece(_by_role(role, t, lambda m: F.lit(m.open), named), no),
            piece(t.escape(turn["text"]), _by_role(role, t, lambda m: F.lit(m.learn), no)),
            piece(_by_role(role, t, lambda m: F.lit(m.close), F.lit(t.other.close)), no),
        )

    walked = F.aggregate("turns", F.struct(F.lit(START).alias("at"), F.lit(0).alias("n")), advance)
    return rows.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        walked.alias("walked"),
    ).select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
        F.col("walked.at").isin(*t.final).alias("valid_order"),
        F.when(F.col("walked.at") == BROKEN, F.col("walked.n")).alias("broken_at"),
    )


def read_formatted(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted text: array of (role, text), unescaped."""
    t = template or ChatTemplate()
    pieces = F.split(formatted, t.close_pattern)

    def turn(piece: Column) -> Column:
        named = F.substring_index(piece, t.other_name_end, 1)
        role, text = t.unescape(F.substr(named, F.lit(len(t.other.open) + 1))), F.substr(piece, F.length(named) + len(t.other_name_end) + 1)
        for name, marks in t.roles.items():
            own = piece.startswith(marks.open)
            role, text = F.when(own, name).otherwise(role), F.when(own, F.substr(piece, F.lit(len(marks.open) + 1))).otherwise(text)
        return F.struct(role.alias("role"), t.unescape(text).alias("text"))

    # What follows the last closing mark is empty.
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: t.unescape(s["text"])), "")

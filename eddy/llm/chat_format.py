"""Chat formatting: conversations become marked text with a flag for what to learn.

A template declares the marks around each role's text, whether the text counts
for the loss, and which roles may follow which. A finite-state machine over the
roles checks the order of turns. Marks that a text happens to contain are
escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RoleFormat:
    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role and the allowed order of roles.

    Every closing mark must be unique. Marks may start or end with white space;
    what is left, the control string, must start with a character that occurs in
    it only at its beginning, or twice there. Roles without a format of their own
    are written with their name.
    """

    roles: Mapping[str, RoleFormat]
    follows: Mapping[str, tuple[str, ...]]
    named: RoleFormat = field(default=RoleFormat("[TURN]", "[/TURN]"))
    name_ends: str = "[TEXT]"

    def controls(self) -> list[str]:
        formats = [*self.roles.values(), self.named]
        return sorted({m.strip() for f in formats for m in (f.opens, f.closes)} - {""} | {self.name_ends})


INSTRUCTIONS = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat(" ", "</s>", loss=True),
    },
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash inside each control string, and every backslash doubled."""
    heads = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), heads, r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _by_role(role: Column, template: ChatTemplate, value) -> Column:
    chosen = F.lit(value(template.named))
    for name, fmt in template.roles.items():
        chosen = F.when(role == name, F.lit(value(fmt))).otherwise(chosen)
    return chosen


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether each role may follow the one before it; null for a role without rules is invalid."""
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    step = lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("!"))
    return F.aggregate(roles, F.lit(""), step) != "!"


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``valid_order`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored. Turns are put in order of ``turn``, ties by role and text. Null
    roles and texts count as empty, rows with a null ``conv_id`` form one
    conversation, and repeated rows stay. ``segments`` are pieces of text, each
    with its ``loss`` flag; joined they are the formatted conversation.
    Conversations in an invalid order are formatted too.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", empty("role").alias("role"), empty("text").alias("text")))).alias("turns")
    )

    def parts(turn: Column) -> Column:
        role = turn["role"]
        known = role.isin(*template.roles)
        name = F.when(known, F.lit("")).otherwise(F.concat(escaped(role, template), F.lit(template.name_ends)))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(_by_role(role, template, lambda f: f.opens), name), F.lit(False)),
            piece(escaped(turn["text"], template), _by_role(role, template, lambda f: f.loss)),
            piece(_by_role(role, template, lambda f: f.closes), F.lit(False)),
        )

    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), valid_order(F.col("turns.role"), template).alias("valid_order"),
        F.flatten(F.transform("turns", parts)).alias("segments"),
    )


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns of a formatted conversation: an array of ``role``, ``text`` and ``loss``."""
    closes = "|".join(re.escape(f.closes) for f in [*template.roles.values(), template.named])

    def turn(piece: Column) -> Column:
        role, text, loss = None, None, None
        for name, fmt in [*template.roles.items(), (None, template.named)]:
            body = F.substring(piece, F.lit(len(fmt.opens) + 1), F.length(piece) - len(fmt.opens) - len(fmt.closes))
            mine = F.endswith(piece, F.lit(fmt.closes))
            if name is None:
                cut = F.locate(template.name_ends, body)
                values = (F.substring(body, F.lit(1), cut - 1), F.substring(body, cut + len(template.name_ends), F.length(body)), F.lit(fmt.loss))
            else:
                values = (F.lit(name), body, F.lit(fmt.loss))
            role, text, loss = (F.when(mine, v) if old is None else old.when(mine, v) for old, v in zip((role, text, loss), values))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"), loss.alias("loss"))

    return F.transform(F.filter(F.split(formatted, f"(?<={closes})"), lambda p: p != ""), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """What each formatted conversation says when it is read back, as digests to compare.

    ``turns_sha256`` covers the role and text of every turn, each followed by a
    line end; ``loss_chars`` and ``loss_sha256`` cover the text to learn.
    """
    chats = format_chats(turns, template)
    joined = lambda c, f: F.array_join(F.transform(c, f), "")
    read = chats.withColumn("formatted", F.array_join("segments.text", "")).withColumn("read", read_turns(F.col("formatted"), template))
    learned = read.withColumn("learned", joined(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])))
    return learned.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(joined("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order",
    )

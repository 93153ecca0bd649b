"""Conversations as training text with a loss flag per segment.

A template declares the marks around a turn, the roles whose text is learned from, and which role
may follow which. Every turn becomes three segments: the opening mark, the text and the closing
mark; only texts of learned roles carry the loss flag. Marks cannot occur inside a text: a
backslash is put into every ``<|`` and ``|>`` and doubled elsewhere, which :func:`unescape` undoes.

All steps are column functions, so rows never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, WRONG = "start", "wrong"


@dataclass(frozen=True)
class ChatTemplate:
    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })

    def next_state(self, state: Column, role: Column) -> Column:
        """The role itself where it may follow ``state``, otherwise a state that nothing leaves."""
        allowed = F.lit(False)
        for before, after in self.follows.items():
            allowed = allowed | ((state == before) & role.isin(*after))
        return F.when(allowed, role).otherwise(WRONG)


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    single = F.replace(F.replace(text, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))
    return F.replace(single, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` lists text and loss flag in order; ``in_order`` tells whether the roles follow each
    other as declared. Turns with equal numbers are ordered by role and text; null roles and texts
    count as empty. A conversation is one row of the result, so it has to fit into memory.
    """
    before, after = template.opening.split("{role}")
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        parts = (
            (F.concat(F.lit(before), escape(t.role), F.lit(after)), F.lit(False)),
            (escape(t.text), t.role.isin(*template.learned)),
            (F.lit(template.closing), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    last = F.aggregate("turns", F.lit(START), lambda state, t: template.next_state(state, t.role))
    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), (last != WRONG).alias("in_order"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Roles and texts of formatted conversations, parsed from the joined text, and the learned text."""
    before, after = template.opening.split("{role}")
    whole = F.concat_ws("", F.transform("segments", lambda s: s.text))
    pieces = F.split(F.col("whole"), f"\\Q{template.closing}\\E")
    body = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        start = F.locate(after, piece)
        role = F.substring(piece, F.lit(len(before) + 1), start - len(before) - 1)
        text = F.substring(piece, start + len(after), F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    rows = formatted.withColumn("whole", whole)
    return rows.select("conv_id", "in_order", "whole", F.transform(body, turn).alias("turns"), F.concat_ws("", learned).alias("learned"))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and describe them by counts and digests."""
    read = read_back(format_conversations(turns, template), template)
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"), "in_order",
    )

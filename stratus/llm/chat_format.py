"""Format conversations as training text, with the segments that the loss counts."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, which roles are trained on, and which role may follow which.

    A turn is `turn_start role text_start text turn_end`. The three markers must differ, have two
    characters or more, hold no backslash, and not begin as they end: after a text that ends in
    "|", the marker "||" would be found too early. Others raise a ValueError. `next_roles` maps a
    role to those allowed after it; "" is the start.
    """

    turn_start: str = "[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self):
        for m in self.markers:
            overlaps = any(m.endswith(m[:k]) for k in range(1, len(m)))
            if len(m) < 2 or "\\" in m or overlaps or self.markers.count(m) > 1:
                raise ValueError(f"texts can't be told from the marker {m!r}")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end


def _in_replacement(text: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", text)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put one more backslash after the first character of every marker in the text.

    Markers that already hold backslashes there get one more too, which makes it reversible.
    """
    for m in template.markers:
        text = F.regexp_replace(text, re.escape(m[0]) + r"(\\*)" + re.escape(m[1:]), _in_replacement(m[0] + "\\") + "$1" + _in_replacement(m[1:]))
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Take back what `escape` added."""
    for m in reversed(template.markers):
        text = F.regexp_replace(text, re.escape(m[0]) + r"\\(\\*)" + re.escape(m[1:]), _in_replacement(m[0]) + "$1" + _in_replacement(m[1:]))
    return text


def _order_is_valid(turns: Column, template: ChatTemplate) -> Column:
    """Walk the turns through the role transitions; a step that is not allowed ends in NULL."""
    allowed = [F.lit(f"{before}\n{role}") for before, after in template.next_roles.items() for role in after]
    step = lambda state, turn: F.when(F.array_contains(F.array(*allowed), F.concat(state, F.lit("\n"), turn["role"])), turn["role"])
    return F.aggregate(turns, F.lit(""), step).isNotNull()


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments, formatted text and whether its order is valid.

    `segments` are (text, loss) in order; `formatted` is their concatenation. Turns are
    ordered by `turn`, a NULL one first, then by role and text, so ties and repeated rows
    have one order. A NULL role or text counts as empty. Conversations whose role order the
    template does not allow are formatted all the same and marked in `valid_order`. A
    conversation is one training example and so one row, however long it is.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def parts(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        header = F.concat(F.lit(template.turn_start), escape(t["role"], template), F.lit(template.text_start))
        return F.array(
            segment(header, F.lit(False)),
            segment(escape(t["text"], template), t["role"].isin(*template.trained_roles)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    made = grouped.select(
        "conv_id",
        _order_is_valid(F.col("turns"), template).alias("valid_order"),
        F.flatten(F.transform("turns", parts)).alias("segments"),
    )
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    template = template or ChatTemplate()
    start, middle, end = map(re.escape, template.markers)
    pattern = F.lit(f"(?s){start}(.*?){middle}(.*?){end}")
    pairs = F.arrays_zip(
        F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("role"),
        F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("text"),
    )
    return F.transform(pairs, lambda t: F.struct(unescape(t["role"], template).alias("role"), unescape(t["text"], template).alias("text")))


def loss_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """The text that the loss counts, as it was before escaping."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescape(s["text"], template or ChatTemplate())), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations, read the result back, and return what it says in digests.

    Per conversation: n_turns, turns_sha256 (role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (the text under the loss), formatted_chars, valid_order.
    """
    made = format_conversations(turns, template)
    read = made.select(
        "conv_id",
        "valid_order",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        loss_text(F.col("segments"), template).alias("loss"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid_order",
    )

"""Conversations to training text: a state machine checks turn order, a template marks the turns.

A template says which role may follow which, how a turn begins and ends, and which roles' words the
model learns from. Each turn becomes text segments with a loss flag; the segments of a conversation,
in order, are its formatted text. Control strings inside a turn's text are escaped, so no text can
end its own turn, and reading the output back gives every text unchanged.

Turns stream through one task in order, a few at a time, so a conversation may be of any length.

- A null text or role is read as empty. A role the template does not know is kept, without loss, and
  makes the conversation invalid from there on; so does a role out of order.
- A turn without a conversation id belongs to no conversation and is left out.
- Turns with the same number are ordered by role and text. An empty table gives an empty result.
- Only `conv_id`, `turn`, `role` and `text` are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, permitted role order ("" is the start) and the roles that carry loss."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    learned: tuple[str, ...] = ("assistant",)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, loss) segments: its head, its words, its end."""
        return [(f"{self.begin}{escape_role(role)}\n", False), (escape(text), role in self.learned), (self.end, False)]

    def permits(self, before: str | None, role: str) -> bool:
        """Whether the state machine may step from the role `before` to `role`."""
        return role in self.follows.get(before, ())


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


SEGMENTS_SCHEMA = "conv_id long, position long, valid boolean, segments array<struct<text:string,loss:boolean>>"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: conv_id, position from 0, valid (order right so far) and its segments.

    The rows of a conversation lie in one partition, in order.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, before, valid, position = None, "", True, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if conv_id != conv:
                    conv, before, valid, position = conv_id, "", True, 0
                valid = valid and template.permits(before, role)
                rows.append((conv_id, position, valid, [
                    {"text": part, "loss": loss} for part, loss in template.segments(role, text)]))
                before, position = role, position + 1
            yield pd.DataFrame(rows, columns=["conv_id", "position", "valid", "segments"])

    ordered = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInPandas(run, SEGMENTS_SCHEMA)


READ_BACK_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid boolean"
)


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation, parsed from its formatted text and its loss flags.

    n_turns; turns_sha256 over role, newline, text, newline of every turn; loss_chars and
    loss_sha256 of the text that carries loss; formatted_chars; valid. `formatted` must come from
    `format_conversations`: each conversation in one partition, in order.
    """
    turn = re.compile(re.escape(template.begin) + r"([^\n]*)\n(.*)" + re.escape(template.end), re.S)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, done = None, []

        def finished() -> tuple:
            return (conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid)

        for batch in batches:
            for conv_id, valid_now, segments in zip(batch["conv_id"].tolist(), batch["valid"], batch["segments"]):
                if conv_id != conv:
                    if conv is not None:
                        done.append(finished())
                    conv, n_turns, loss_chars, chars = conv_id, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = "".join(part["text"] for part in segments)
                role, words = turn.fullmatch(text).groups()
                learned = unescape("".join(part["text"] for part in segments if part["loss"]))
                turns.update(f"{unescape_role(role)}\n{unescape(words)}\n".encode())
                loss.update(learned.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learned), chars + len(text)
                valid = bool(valid_now)
            yield pd.DataFrame(done, columns=columns)
            done = []
        if conv is not None:
            yield pd.DataFrame([finished()], columns=columns)

    columns = [part.split()[0] for part in READ_BACK_SCHEMA.split(", ")]
    return formatted.mapInPandas(run, READ_BACK_SCHEMA)

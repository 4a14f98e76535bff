"""Conversations as training text: turns between control strings, with the parts to learn from marked.

A template says which control strings open and close a turn, which role may follow which, and whose text is
learned. Control strings inside a text are escaped so that they can't end a turn, and come back on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, which roles may come next (None: at the start), and whose text has a loss."""

    before: str = "<|im_start|>"
    after_role: str = "\n"
    after: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    next_roles: dict = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn, each with its loss flag."""
        return [(self.before + escape_role(role) + self.after_role, False), (escape(text), role in self.learned), (self.after, False)]

    def read_turn(self, text: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        if not (text.startswith(self.before) and text.endswith(self.after)):
            raise ValueError("not a formatted turn")
        role, _, rest = text[len(self.before):len(text) - len(self.after)].partition(self.after_role)
        return unescape_role(role), unescape(rest)


def escape(text: str) -> str:
    """Break up every `<|`: a backslash more than there was stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("|", "\\p")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), role)


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), each turn as text segments.

    A finite-state machine over the roles checks the order of turns. Returns conv_id, position (from 0), segments
    (array of text and loss) and in_order (false from the first turn on that may not follow the one before it).
    A conversation out of order is formatted all the same, so the caller decides. Null roles and texts are
    empty; rows with equal turn numbers are ordered by role and text; rows without a conv_id are one conversation.
    Rows stay sorted by conversation and position within their partition. A long conversation passes through
    its task in batches.
    """
    template = template or ChatTemplate()
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, valid = object(), 0, None, True
        for batch in batches:
            positions, segments, in_order = [], [], []
            for conv, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text"))):
                if conv != current:
                    current, position, state, valid = conv, 0, None, True
                valid = valid and role in template.next_roles.get(state, ())
                positions.append(position)
                segments.append([{"text": x, "loss": loss} for x, loss in template.turn(role, text)])
                in_order.append(valid)
                state, position = role, position + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(positions, pa.int64()),
                 pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), pa.array(in_order, pa.bool_())],
                ["conv_id", "position", "segments", "in_order"])

    return rows.mapInArrow(run, f"conv_id {kind}, position long, segments array<struct<text: string, loss: boolean>>, in_order boolean")


def summarize_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read the output of `format_chats` back and describe each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars and
    loss_sha256 (all text with a loss, unescaped), formatted_chars and in_order. Takes the rows as they were
    returned, each conversation sorted in one partition.
    """
    template = template or ChatTemplate()
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None

        def ended() -> tuple:
            conv, n, turns, loss_chars, loss, chars, valid = state
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid

        def out(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), [conv_type, *kinds])], names)

        conv_type = None
        for batch in batches:
            done, conv_type = [], batch.column("conv_id").type
            for conv, position, segments, valid in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "position", "segments", "in_order"))):
                if position == 0:
                    if state:
                        done.append(ended())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(x["text"] for x in segments)
                role, text = template.read_turn(whole)
                learned = "".join(unescape(x["text"]) for x in segments if x["loss"])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(whole)
                state[6] = valid
            if done:
                yield out(done, conv_type)
        if state:
            yield out([ended()], conv_type)

    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                     "formatted_chars long, in_order boolean")

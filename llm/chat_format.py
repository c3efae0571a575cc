"""Chat transcripts as training text: a declarative template, a turn-order automaton and a loss mask.

A template says how a turn of each role opens and closes and whether its text counts for the loss. Texts may
contain anything, control strings of the template too: an escape mark in front of every such string keeps
the output readable back to the exact input.

Turns are rendered one row at a time. Only the assembly of whole conversations needs their turns in order;
it streams over sorted partitions and holds one turn at a time, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written. Roles missing from ``opening`` use ``other`` with their name in it."""

    opening: dict[str, str] = field(default_factory=lambda: {
        "system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    other: str = "### Role {role}: "
    closing: str = " </turn>\n"
    escape: str = "\\"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    #: Which roles may follow which; ``start`` stands for the beginning.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def escaped(self, text: str) -> str:
        """Put the escape mark before every escape mark and before what could begin a control string."""
        return re.sub(r"\\|#|<", lambda m: self.escape + m[0], text)

    def unescaped(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def segments(self, role: str | None, text: str | None) -> list[tuple[str, bool]]:
        """A turn as (piece of output, counts for the loss)."""
        opening = self.opening.get(role or "") or self.other.format(role=self.escaped(role or "").replace(":", "\\:"))
        return [(opening, False), (self.escaped(text or ""), role in self.loss_roles), (self.closing, False)]

    def read_turn(self, segments: list[tuple[str, bool]]) -> tuple[str, str]:
        """Role and text of one turn, taken from its written form alone."""
        written = "".join(piece for piece, _ in segments)
        named = {mark: role for role, mark in self.opening.items()}
        # control strings hold no escape mark, so the first plain colon ends the role
        mark = re.match(r"### (?:Role )?(?:\\.|[^\\:])*: ", written, flags=re.S)[0]
        role = named.get(mark)
        if role is None:
            role = self.unescaped(mark[len("### Role "):-2])
        return role, self.unescaped(written[len(mark):-len(self.closing)])


FORMATTED = "conv_id long, turn long, role string, segments array<struct<piece:string,loss:boolean>>"
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, valid_order boolean")


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Each turn's output as segments with loss flags. A null text is empty; a null role is an unnamed role."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("piece", pa.string()), ("loss", pa.bool_())]))
        for batch in batches:
            out = [[{"piece": p, "loss": flag} for p, flag in template.segments(role, text)]
                   for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, kind)],
                                             names=["conv_id", "turn", "role", "segments"])

    return turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text").mapInArrow(
        work, FORMATTED)


class _Conversation:
    """Running digests of one conversation while its turns stream by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.turns, self.loss, self.state, self.valid = hashlib.sha256(), hashlib.sha256(), START, True

    def add(self, segments: list[dict], template: Template) -> None:
        pairs = [(s["piece"], s["loss"]) for s in segments]
        role, text = template.read_turn(pairs)
        self.valid &= role in template.follows.get(self.state, ())
        self.state = role
        self.n += 1
        self.chars += sum(len(piece) for piece, _ in pairs)
        self.turns.update(f"{role}\n{text}\n".encode())
        for piece, counts in pairs:
            if counts:
                plain = template.unescaped(piece)
                self.loss_chars += len(plain)
                self.loss.update(plain.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.chars, "valid_order": self.valid and self.state == "assistant"}


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted turns back: one row per conversation with digests of its turns and of its loss text.

    ``valid_order`` tells whether the roles follow the template's automaton and end with an answer. Turns
    that share a number are taken in the order of role and text. Rows without a conversation id form one
    conversation with a null id.
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    shape = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in READ_BACK.split(", "))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, segments in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Conversation(conv_id)
                current.add(segments, template)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=shape)
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=shape)

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", F.col("role"), F.col("segments").getItem(1)["piece"])
    return ordered.mapInArrow(work, READ_BACK)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all turns and report what can be read back from the output."""
    return read_conversations(format_turns(turns))

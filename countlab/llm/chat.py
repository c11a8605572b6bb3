"""Turn conversations into training text with a loss flag on every segment.

A template says how a turn is marked and which roles are learned.  A
finite-state machine over the roles checks their order.  Control strings inside
a text are escaped, so the formatted text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


class ChatTemplate(NamedTuple):
    """``{role}`` in ``opening`` takes the escaped role."""

    opening: str = "### {role}: "
    closing: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    # Roles that may follow each role; None stands for the start.
    follows: dict[str | None, tuple[str, ...]] = {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


TEMPLATE = ChatTemplate()
SEGMENTS = "conv_id long, turn long, in_order boolean, text string, loss boolean"
# Characters that begin a control string; a backslash before them makes them text.
_CONTROL = re.compile(r"([\\#:<])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _format(template: ChatTemplate) -> Callable:
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), None
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conversation:
                    conversation, state = conv_id, None
                in_order = role in template.follows.get(state, ())
                state = role
                rows += [(conv_id, turn, in_order, template.opening.format(role=escape(role)), False),
                         (conv_id, turn, in_order, escape(text), role in template.learned),
                         (conv_id, turn, in_order, template.closing, False)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("conv_id", "turn", "in_order", "text", "loss"), row)) for row in rows],
                pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("in_order", pa.bool_()),
                           ("text", pa.string()), ("loss", pa.bool_())]))
    return segments


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Text segments of every conversation, three for each turn, with their loss flags.

    Rows come sorted by ``conv_id`` and ``turn`` within partitions, a
    conversation never split over two; it is streamed, not held in memory.
    ``in_order`` is false for a turn whose role may not follow the one before.

    Null roles and texts read as empty.  Turns with equal numbers are ordered by
    role, then text; repeated rows are repeated turns.  Rows without a ``conv_id``
    form one conversation.  Other columns are ignored.
    """
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format(template), SEGMENTS))


def read_back(pieces: Iterator[tuple[str, bool]], template: ChatTemplate = TEMPLATE
              ) -> Iterator[tuple[str, str, str]]:
    """Roles, texts and learned texts of a formatted conversation, from its segments.

    Parses the marked turns out of the running text, not out of the segments'
    boundaries.
    """
    before, after = template.opening.split("{role}")
    turn = re.compile(rf"{re.escape(before)}((?:[^\\:]|\\.)*){re.escape(after)}"
                      rf"((?:[^\\<]|\\.)*){re.escape(template.closing)}", re.DOTALL)
    held, learned = "", ""
    for text, loss in pieces:
        held += text
        learned += text if loss else ""
        if text == template.closing and (found := turn.fullmatch(held)):
            yield unescape(found[1]), unescape(found[2]), unescape(learned)
            held, learned = "", ""
    if held:
        raise ValueError(f"not a formatted turn: {held[:80]!r}")


def _digest(template: ChatTemplate) -> Callable:
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "in_order")))

        def result(conv_id: int | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv_id], pa.int64()), "n_turns": [turns],
                "turns_sha256": [all_text.hexdigest()], "loss_chars": [loss_chars],
                "loss_sha256": [loss_text.hexdigest()], "formatted_chars": [chars], "valid_order": [valid]})

        current, started = None, False
        pieces: list[tuple[str, bool]] = []
        for conv_id, text, loss, in_order in rows():
            if not started or conv_id != current:
                if started:
                    yield result(current)
                current, started = conv_id, True
                turns = loss_chars = chars = 0
                all_text, loss_text, valid = hashlib.sha256(), hashlib.sha256(), True
            pieces.append((text, loss))
            chars += len(text)
            valid &= in_order
            if text != template.closing:
                continue
            for role, content, learned in read_back(iter(pieces), template):
                turns += 1
                all_text.update(f"{role}\n{content}\n".encode())
                loss_text.update(learned.encode())
                loss_chars += len(learned)
            pieces = []
        if started:
            yield result(current)
    return digests


def conversation_digests(segments: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Check values of each formatted conversation, read back from its segments.

    ``segments`` must come straight from ``format_conversations``.  Gives the
    turns, a hash of their roles and texts, length and hash of the learned
    text, the formatted length, and whether the roles came in a valid order.
    """
    return segments.mapInArrow(_digest(template),
                               "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long, valid_order boolean")

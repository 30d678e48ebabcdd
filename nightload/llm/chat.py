"""Chat formatting: conversations as training texts of a bounded token count.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``.  Running sums of
the turns' token counts cut a conversation into spans of whole turns.  Each
span's text starts with the conversation's system turn (its first turn, if the
role is system) and with as many of the turns before the span as fit in the
history budget.  The loss mask holds the texts of the assistant turns of the
span itself; what is repeated is never a target again.

``<|`` cannot occur in an escaped text: every ``<`` that backslashes and a
``|`` follow gets one more backslash, which :func:`unescape` takes away.

Defined results: null texts and roles count as empty; turns of equal number
are ordered by role and text; a turn that alone exceeds the budget stands
whole in a text of its own; rows with a null ``conv_id`` form one conversation.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.bpe import codec

START, END = "<|im_start|>", "<|im_end|>\n"
#: Offsets count code points; ``repeated`` turns at the beginning are no new ones.
FORMATTED = (
    "conv_id long, part int, text string, repeated int, turns int, n_tokens long, "
    "loss_mask array<struct<start: int, stop: int>>"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on one line, so its line breaks are escaped too."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class Turn:
    head: str
    text: str
    tokens: int
    target: bool

    def __str__(self) -> str:
        return f"{self.head}{self.text}{END}"


@dataclass
class Span:
    """The turns of one text: repeated ones first, then new ones."""

    repeated: list[Turn]
    new: list[Turn] = field(default_factory=list)

    def row(self, conv_id: int | None, part: int) -> dict:
        at, mask = sum(len(str(t)) for t in self.repeated), []
        for t in self.new:
            if t.target:
                mask.append({"start": at + len(t.head), "stop": at + len(t.head) + len(t.text)})
            at += len(str(t))
        turns = [*self.repeated, *self.new]
        return {
            "conv_id": conv_id, "part": part, "text": "".join(map(str, turns)), "repeated": len(self.repeated),
            "turns": len(turns), "n_tokens": sum(t.tokens for t in turns), "loss_mask": mask,
        }


def spans(turns: Iterator[Turn], is_system: bool, budget: int, history: int) -> Iterator[Span]:
    """Cut turns into spans; at most one span's and one history's turns are held."""
    system: list[Turn] = []
    recent: deque[tuple[int, Turn]] = deque()  # with the running sum before each
    total, opened, span = 0, 0, Span([])
    for n, turn in enumerate(turns):
        before, total = total, total + turn.tokens
        if span.new and total - opened > budget:
            yield span
            room = min(history, budget - turn.tokens - sum(t.tokens for t in system))
            while recent and before - recent[0][0] > room:
                recent.popleft()
            span = Span([*system, *(t for _, t in recent)])
            opened = before - sum(t.tokens for t in span.repeated)
        span.new.append(turn)
        if n == 0 and is_system:
            system = [turn]
        else:
            recent.append((before, turn))
            while recent and total - recent[0][0] > history:
                recent.popleft()
    if span.new:
        yield span


def format_conversations(conversations: DataFrame, tokenizer_json: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Texts of at most ``budget`` tokens, with ``history`` of them repeated at most.

    Takes ``conv_id, turn, role, text``.  The texts of a conversation follow
    each other in one partition.  Turns stream through in order, so a long
    conversation is never held whole.
    """
    vocabulary = conversations.sparkSession.sparkContext.broadcast(tokenizer_json)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = codec(vocabulary.value)

        def turn(row: dict) -> Turn:
            role, text = row["role"] or "", row["text"] or ""
            made = Turn(f"{START}{escape_role(role)}\n", escape(text), 0, role == "assistant")
            made.tokens = len(count.encode(str(made))) // 4
            return made

        schema = pa.schema([
            ("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()), ("turns", pa.int32()),
            ("n_tokens", pa.int64()), ("loss_mask", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ])
        rows = (row for batch in batches for row in batch.to_pylist())
        out: list[dict] = []
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            first = next(own)
            turns = (turn(r) for part in ([first], own) for r in part)
            for part, span in enumerate(spans(turns, first["role"] == "system", budget, history)):
                out.append(span.row(conv_id, part))
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return (
        conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(formatted, FORMATTED)
    )


def turns_of(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of the turns in a formatted text, without the repeated ones."""
    pieces = text.split(START)[1 + repeated :]
    cut = (p.removesuffix(END).partition("\n") for p in pieces)
    return [(unescape_role(role), unescape(body)) for role, _, body in cut]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted texts.

    Counts and digests of its turns and of all text under the loss mask.
    Relies on the row order that :func:`format_conversations` gives.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            turns, loss, n_turns, n_loss, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                for role, text in turns_of(part["text"], part["repeated"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss_mask"]:
                    target = unescape(part["text"][span["start"] : span["stop"]])
                    loss.update(target.encode())
                    n_loss += len(target)
                n_chars += len(part["text"])
            out.append((conv_id, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars))
        columns = [*zip(*out, strict=True)] or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return formatted.mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

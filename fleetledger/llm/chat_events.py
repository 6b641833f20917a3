"""Rebuild chats from their event logs and render them for training.

A log holds one row per event: ``conv_id``, ``message`` (the message's place in the
chat), ``seq`` (order of events), ``kind``, ``role`` and ``text``.

=============  ==========================================================
``start``      opens the message and names its role
``delta``      appends streamed text
``edit``       replaces the text so far
``regenerate`` drops the text so far; a new answer is streamed after it
=============  ==========================================================

Events are dealt by conversation, sorted, and folded one after another, so a task holds
one message at a time, however long the chat is. The rendered chat is one segment per
message; the segments of a chat, joined in order, are the text to train on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: A control string needs "<|"; texts get a backslash in between, and one more where there are some.
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_SEGMENT = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*)" + re.escape(CLOSE) + r"\n", re.S)
BATCH_ROWS = 2000

SEGMENTS = "conv_id bigint, message bigint, segment string, loss_from bigint, loss_to bigint"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_line(role: str) -> str:
    """A role on one line; a line feed or backslash in it is written as an escape."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for r in rows:
        held.append(r)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def folded(events: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, message, role, text) from sorted (conv_id, message, seq, kind, role, text)."""
    at, role, parts = None, "", []
    for conv, message, _, kind, new_role, text in events:
        if (conv, message) != at:
            if at:
                yield *at, role, "".join(parts)
            at, role, parts = (conv, message), "", []
        if new_role is not None:
            role = new_role
        if kind in ("edit", "regenerate"):
            parts = []
        if text is not None:
            parts.append(text)
    if at:
        yield *at, role, "".join(parts)


def rendered(events: DataFrame) -> DataFrame:
    """One segment per message, with the range of its characters that count for the loss.

    Only answers of the assistant do, in full; for other roles the range is empty. A
    message without text renders as an empty turn. Null text adds nothing, and a null
    role is empty. A message that is never started still has its text. Null ids and
    places sort first.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("message", pa.int64()), ("segment", pa.string()), ("loss_from", pa.int64()), ("loss_to", pa.int64())])

    def segments(messages: Iterator[tuple]) -> Iterator[tuple]:
        for conv, message, role, text in messages:
            head, body = f"{OPEN}{_role_line(role)}\n", escape(text)
            learned = len(body) if role == LEARNED_ROLE else 0
            yield conv, message, f"{head}{body}{CLOSE}\n", len(head), len(head) + learned

    return (events.select("conv_id", "message", "seq", "kind", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq")
            .mapInArrow(lambda batches: _batches(segments(folded(_rows(batches))), schema), SEGMENTS))


def chat_digests(segments: DataFrame) -> DataFrame:
    """Read rendered chats back: per chat its turns, learned text and length, with digests of both texts."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        at, turns = None, 0
        for conv, _, segment, start, stop in rows:
            if not turns or conv != at:
                if turns:
                    yield at, turns, every.hexdigest(), learned, loss.hexdigest(), size
                at, turns, learned, size, every, loss = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            role, text = _SEGMENT.fullmatch(segment).groups()
            every.update(f"{_role(role)}\n{unescape(text)}\n".encode())
            part = unescape(segment[start:stop])
            loss.update(part.encode())
            turns, learned, size = turns + 1, learned + len(part), size + len(segment)
        if turns:
            yield at, turns, every.hexdigest(), learned, loss.hexdigest(), size

    # Rendering left each chat whole and in order in one partition; this states it for segments read from files, too.
    return (segments.select("conv_id", "message", "segment", "loss_from", "loss_to")
            .repartition("conv_id").sortWithinPartitions("conv_id", "message")
            .mapInArrow(lambda batches: _batches(digests(_rows(batches)), schema),
                        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))

"""Chat logs folded into final messages and rendered for training.

A log holds events, one a row. Its conversations are partitioned, sorted by
sequence and folded one after the other:

- ``start`` opens a message with a role and first text;
- ``delta`` appends to it;
- ``edit`` replaces its text;
- ``regenerate`` discards its text, so that later deltas write it anew.

The template puts ``<|im_start|>`` and the role before each message and
``<|im_end|>`` after it. Text that looks like a control string gets a
backslash after its ``<``, which ``unescape`` takes away again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
RENDERED = "id long, formatted string, loss array<struct<start:long,end:long>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ESCAPE, _UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(messages: list[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans (in characters) of the texts that a model learns from."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{_role(role)}\n", escape(text)
        if role == learn_from:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The messages of a rendered conversation."""
    return [(_read_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold(events) -> list[tuple[str, str]]:
    """Final messages of one conversation from its events (kind, message, role, text) in order."""
    messages: dict = {}
    for kind, message, role, text in events:
        if kind == "start" or message not in messages:
            messages[message] = [role or "", []]
        own = messages[message]
        if kind in ("edit", "regenerate"):
            own[1] = []
        if kind != "regenerate" and text:
            own[1].append(text)
    return [(role, "".join(parts)) for role, parts in messages.values()]


def _conversations(batches):
    now, events = (), []
    for batch in batches:
        for conv, *event in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv,) != now:
                if now:
                    yield now[0], events
                now, events = (conv,), []
            events.append(event)
    if now:
        yield now[0], events


def _render_all(batches):
    rows = []

    def batch():
        ids, texts, spans = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
             pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(_SPAN))],
            ["id", "formatted", "loss"])

    for conv, events in _conversations(batches):
        rows.append((conv, *render(fold(events))))
        if len(rows) == 1000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def format_conversations(log: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Renders every conversation of an event log.

    ``log`` has ``id_col``, seq, kind, message, role and text. Returns ``id_col``,
    formatted and loss, the spans of the assistant's texts. Messages stand in
    the order in which they were started. A NULL text is empty, a NULL role an
    empty one, a NULL seq comes first, and rows without an id form one conversation. An event
    for a message that wasn't started starts it. Repeated events with equal seq are applied one after the other,
    ordered by kind and text. One conversation is held in memory at a time.
    """
    rows = log.select(F.col(id_col).cast("long").alias("id"), "kind", F.col("message").cast("string"), "role", "text",
                      "seq")
    ordered = rows.repartition("id").sortWithinPartitions("id", "seq", "message", "kind", "text")
    return (ordered.select("id", "kind", "message", "role", "text").mapInArrow(_render_all, RENDERED)
            .withColumnRenamed("id", id_col))

"""Training text from chat event logs.

A chat service logs events: a message is opened, text is streamed to it in
deltas, it may be edited, and an answer may be regenerated. This module folds
each conversation's events into its final messages and renders them with a chat
template, whose loss mask covers what assistants said.

Events are columns ``conv_id, seq, position, kind, role, text``: ``position`` is
the message's place in its conversation, ``seq`` the order of the log. Kinds:

* ``delta`` appends text to the message (the first one opens it);
* ``edit`` replaces all its text so far;
* ``regenerate`` drops the message and all after it, as logged until then.

A conversation may be of any length: it is sorted by Spark and read as a stream,
message by message.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A turn is TURN, role, BODY, text, END. Escaping keeps these strings, and other
# templates' control strings, out of roles and texts.
TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
CONTROL_STRINGS = (TURN, BODY, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
LOSS_ROLE = "assistant"
# Bytes of messages that one output batch holds.
BATCH_BYTES = 8 << 20

_heads = {head: "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS if s[0] == head)
          for head in sorted({s[0] for s in CONTROL_STRINGS})}
_ESCAPE = re.compile("|".join(rf"(?<={re.escape(head)})(?=\\*(?:{tails}))" for head, tails in _heads.items()))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(head)})\\(?=\\*(?:{tails}))" for head, tails in _heads.items()))


def escape(text: str) -> str:
    """Put a backslash into every control string; ones that have backslashes there get one more."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _UNESCAPE.sub("", text)


def live_events(events: DataFrame) -> DataFrame:
    """Events that no later regeneration drops and no later edit replaces."""
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    dropped_from = F.min(F.when(F.col("kind") == "regenerate", F.col("position"))).over(later)
    later_here = (Window.partitionBy("conv_id", "position").orderBy(F.desc("seq"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    replaced = F.max(F.when(F.col("kind") == "edit", True)).over(later_here)
    return (events.withColumn("_from", dropped_from)
            .where((F.col("_from").isNull() | (F.col("position") < F.col("_from"))) & (F.col("kind") != "regenerate"))
            .withColumn("_replaced", replaced).where(F.col("_replaced").isNull()).drop("_from", "_replaced"))


def _rows(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("rendered", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    out: list[tuple] = []
    size = 0

    def finished(key, role, parts):
        head = f"{TURN}{escape(role)}{BODY}"
        text = escape("".join(parts))
        loss = (len(head), len(head) + len(text)) if role == LOSS_ROLE else (0, 0)
        return *key, f"{head}{text}{END}", *loss

    key, role, parts = None, "", []
    for conv_id, position, event_role, text in _rows(batches, ("conv_id", "position", "role", "text")):
        if key != (conv_id, position):
            if key is not None:
                out.append(finished(key, role, parts))
                size += len(out[-1][2])
            key, role, parts = (conv_id, position), event_role or "", []
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out, size = [], 0
        parts.append(text or "")
    if key is not None:
        out.append(finished(key, role, parts))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered turns: conv_id, position, rendered, loss_start, loss_end.

    A conversation's training text is its ``rendered`` values in order of
    position, with nothing between them; rows come sorted so within partitions,
    conversations unbroken. ``loss_start`` and ``loss_end`` bound, in code points
    of ``rendered``, what the loss counts. A message has the role of its first
    live event. Null roles and texts are empty.
    """
    ordered = live_events(events).repartition("conv_id").sortWithinPartitions("conv_id", "position", "seq")
    return ordered.select("conv_id", "position", "role", "text").mapInArrow(
        _render, "conv_id long, position long, rendered string, loss_start long, loss_end long")


def parse_turn(rendered: str) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    head, body = rendered.index(TURN), rendered.index(BODY)
    end = rendered.rindex(END)
    return unescape(rendered[head + len(TURN):body]), unescape(rendered[body + len(BODY):end])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done: list[tuple] = []
    current, turns, loss = None, hashlib.sha256(), hashlib.sha256()
    n = loss_chars = chars = 0
    for conv_id, rendered, start, end in _rows(batches, ("conv_id", "rendered", "loss_start", "loss_end")):
        if n and conv_id != current:
            done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = 0
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        current = conv_id
        role, text = parse_turn(rendered)
        turns.update(f"{role}\n{text}\n".encode())
        masked = unescape(rendered[start:end])
        loss.update(masked.encode())
        n, loss_chars, chars = n + 1, loss_chars + len(masked), chars + len(rendered)
    if n:
        done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read rendered turns back: per conversation its turns, masked text and length.

    ``chats`` is the result of ``format_chats``, whose order it relies on.
    """
    return chats.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Events for a table with one row per finished turn (conv_id, turn, role, text).

    Repeated turn numbers are turns of their own, in order of role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return (turns.select("conv_id", "role", "text", order.alias("position"))
            .withColumn("seq", F.col("position")).withColumn("kind", F.lit("delta")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format finished conversations and read them back, one row each."""
    return chat_digests(format_chats(turns_as_events(turns)))

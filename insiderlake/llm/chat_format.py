"""Chat formatting with any template, and loss masks found by incremental rendering.

A template is a function from a list of (role, text) turns to one string.  It
is treated as a black box: the turns are rendered one prefix after another,
and what a prefix adds to the output before it is the span of its last turn.
Where a template changes what it wrote for earlier turns, the conversation is
flagged.  The place of a text inside its turn's span is found by rendering the
turn once more with a placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Control strings of the instruction template.  In texts a backslash after the
# first character disarms them; backslashes of the text itself are doubled.
CONTROL = re.compile(r"([<\[])(?=/?s>|/?INST\]|/?ROLE\])")
OTHER_TURN = re.compile(r"\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """User turns between ``[INST]`` and ``[/INST]``, assistant turns up to ``</s>``, others with their role named."""
    out = []
    for role, text in turns:
        if role == "user":
            out.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            out.append(f" {escape(text)} </s>")
        else:
            out.append(f"[ROLE]{escape(role)}[/ROLE]{escape(text)}</s>")
    return "".join(out)


def read_instructions(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` wrote."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            end = formatted.index(" [/INST]", at + 7)
            turns.append(("user", unescape(formatted[at + 7:end])))
            at = end + 8
        elif other := OTHER_TURN.match(formatted, at):
            turns.append((unescape(other[1]), unescape(other[2])))
            at = other.end()
        else:
            end = formatted.index("</s>", at + 1) - 1
            turns.append(("assistant", unescape(formatted[at + 1:end])))
            at = end + 5
    return turns


class Formatted(NamedTuple):
    text: str
    spans: list[tuple[int, int]]  # of each turn's text
    rewrites: bool  # whether a later turn changed the output of earlier ones


def placeholder(turns: list[Turn]) -> str:
    """A private-use character that no turn holds."""
    used = set().union(*(role + text for role, text in turns))
    return next(c for c in map(chr, range(0xE000, 0xF900)) if c not in used)


def render(turns: list[Turn], template: Template) -> Formatted:
    """Render all prefixes of a conversation and locate each turn's text in the final output."""
    mark, before, spans, rewrites = placeholder(turns) if turns else "", "", [], False
    for n, (role, _) in enumerate(turns, 1):
        now = template(turns[:n])
        probe = template([*turns[: n - 1], (role, mark)])
        rewrites |= not now.startswith(before)
        start = probe.find(mark)
        spans.append((start, len(now) - (len(probe) - start - 1)) if start >= 0 else (len(before), len(before)))
        before = now
    return Formatted(before, spans, rewrites)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[Turn]]]:
    """Conversations from rows that arrive in order; each is held in memory by itself."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        yield conversation, [(role or "", text or "") for _, role, text in turns]


def format_conversations(turns: DataFrame, template: Template = instruction_template, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``rewrites_history``.

    ``loss_spans`` holds start and end (in code points) of every text of
    ``loss_role`` in ``formatted``.  Turns are taken in the order of
    ``turn_col``, nulls first and ties by role and text; every row is a turn.
    Null roles and texts count as empty ones.  Rows without an id form one
    conversation of their own.
    """
    rows = turns.select(F.col(id_col).cast("bigint").alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for conversation, said in conversations(batches):
            done = render(said, template)
            spans = [{"start": a, "end": b} for (role, _), (a, b) in zip(said, done.spans) if role == loss_role]
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([done.text]), pa.array([spans], spans_type),
                                              pa.array([done.rewrites])], ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text").mapInArrow(
        run, "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>, rewrites_history boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    The turns are parsed from the formatted text, and the texts under the loss
    mask are cut out by their spans and unescaped.
    """

    @F.arrow_udf("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, masked in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_instructions(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in masked)
            rows.append({"n_turns": len(turns), "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", digest("formatted", "loss_spans").alias("d"), "rewrites_history").select("conv_id", "d.*", "rewrites_history")

r"""Conversations as training text, and back.

The text of a conversation is a row of turns::

    turn = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

The two control strings stand nowhere else. A turn is written as it is and read
back by the parser; where that gives another turn, because its content looks
like markup, the content is escaped and tried again. Escaping puts a backslash
between ``<`` and ``|``, one more than there are already, and reading takes one
away, so every text comes back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A line break inside a role, which ends at the first one otherwise.
ROLE_BREAK = "<|lf|>"

_CONTROL = re.compile("(" + "|".join(map(re.escape, (START, END))) + ")")
_ESCAPABLE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

#: Characters of text that a task passes on at once, about.
BATCH_CHARS = 4 << 20

FORMATTED_SCHEMA = "conv_id bigint, formatted string, loss array<struct<start: bigint, end: bigint>>"
TURNS_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, loss_texts array<string>, formatted_chars bigint"


def escape(content: str) -> str:
    return _ESCAPABLE.sub(r"<\\\1|", content)


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"<\1|", content)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text; raises ``ValueError`` where it breaks the grammar."""
    parts = _CONTROL.split(formatted)
    turns = []
    for at in range(0, len(parts) - 1, 4):
        before, opens, content, closes = (parts[at:at + 4] + [""] * 4)[:4]
        role, line_break, text = content.partition("\n")
        if before != ("\n" if at else "") or opens != START or closes != END or not line_break:
            raise ValueError(f"no turn at control string {at // 2 + 1}")
        turns.append((unescape(role.replace(ROLE_BREAK, "\n")), unescape(text)))
    if parts[-1] != ("\n" if turns else "") or len(parts) % 4 != 1:
        raise ValueError("text goes on after the last turn")
    return turns


def comes_back(turn: tuple[str, str], role: str, text: str) -> bool:
    """Whether the written ``role`` and ``text`` are read as this turn."""
    try:
        return parse(f"{START}{role}\n{text}{END}\n") == [turn]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where the texts of role ``learned`` stand in it."""
    parts, loss, length = [], [], 0
    for turn in turns:
        role, text = turn
        if not comes_back(turn, role, text):
            text = escape(text)
            if not comes_back(turn, role, text):
                role = escape(role).replace("\n", ROLE_BREAK)
        head = f"{START}{role}\n"
        if turn[0] == learned:
            loss.append((length + len(head), length + len(head) + len(text)))
        parts.append(f"{head}{text}{END}\n")
        length += len(parts[-1])
    formatted = "".join(parts)
    if parse(formatted) != turns:
        raise ValueError("the formatted text does not give the turns back")
    return formatted, loss


def in_batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each after its number of characters, in batches of about ``BATCH_CHARS``."""
    held, size = [], 0
    for chars, row in rows:
        held.append(row)
        size += chars
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``):
    ``formatted`` text and ``loss``, the spans (in characters, end exclusive) that
    a model learns from, which are the texts of role ``learned``.

    Turns follow their number, null first; rows with one number are ordered by
    role and text. A null role or text counts as empty. A conversation becomes
    one text, so it has to fit in a row. Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(span))])

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, dict]]:
            for batch in batches:
                for conv_id, found in zip(batch.column(0), batch.column(1)):
                    text, loss = render([(t["role"], t["text"]) for t in found.as_py()], learned)
                    yield len(text), {"conv_id": conv_id.as_py(), "formatted": text, "loss": [{"start": a, "end": b} for a, b in loss]}
        return in_batches(rows(), schema)

    return conversations.mapInArrow(rendered, FORMATTED_SCHEMA)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of every formatted text, and the texts under its loss spans, as they
    were before formatting, with the number of characters read."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("loss_texts", pa.list_(pa.string())), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, dict]]:
            for batch in batches:
                for conv_id, text, loss in zip(*batch.columns):
                    text = text.as_py()
                    yield 2 * len(text), {
                        "conv_id": conv_id.as_py(), "turns": [{"role": role, "text": said} for role, said in parse(text)],
                        "loss_texts": [unescape(text[span["start"]:span["end"]]) for span in loss.as_py()], "formatted_chars": len(text)}
        return in_batches(rows(), schema)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(read, TURNS_SCHEMA)

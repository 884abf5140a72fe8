"""Chat training windows: whole turns within a token budget, with a loss mask.

A conversation longer than the budget becomes several windows.  Prefix sums of
the turns' tokens choose where each ends.  Every window begins with the
conversation's system turn and repeats some recent turns as history; the mask
covers the assistant texts that no earlier window had, so each is a target
once.  Turns are streamed in order, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
BUDGET = 2048
HISTORY = 512
ROWS = 200
WINDOWS = "conv_id long, window long, text string, n_repeated int, loss array<struct<start:int,stop:int>>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """``text`` in which no control string can occur: a backslash goes before the bar of ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A").replace("<", "%3C")


def windows(turns: Iterable[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple[list[Turn], int]]:
    """Each window's turns and how many of them repeat earlier ones.

    A window exceeds the budget only if a single new turn does with the
    system turn.
    """
    system: list[Turn] = []
    recent: deque[tuple[int, Turn]] = deque()  # turns with the sum of all tokens before them
    opened: list[Turn] = []
    repeated = used = total = 0
    for i, turn in enumerate(turns):
        if i and used + turn.tokens > budget and len(opened) > repeated:
            yield opened, repeated
            kept = sum(t.tokens for t in system)
            room = min(history, budget - kept - turn.tokens)
            past = [t for before, t in recent if total - before <= room]
            opened = system + past
            repeated, used = len(opened), kept + sum(t.tokens for t in past)
        opened.append(turn)
        used += turn.tokens
        if not i and turn.role == "system":
            system = [turn]
        else:
            recent.append((total, turn))
        total += turn.tokens
        while recent and total - recent[0][0] > history:
            recent.popleft()
    if len(opened) > repeated:
        yield opened, repeated


def render(turns: list[Turn], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """The formatted text, and the spans of its new assistant texts in code points."""
    parts, spans, at = [], [], 0
    for i, turn in enumerate(turns):
        head, body = f"{START}{_role(turn.role)}\n", escape(turn.text)
        if i >= repeated and turn.role == "assistant":
            spans.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(role.replace("%3C", "<").replace("%0A", "\n").replace("%25", "%"), unescape(body)) for role, body in _TURN.findall(text)]


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for start in range(0, batch.num_rows, ROWS) for row in batch.slice(start, ROWS).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def format_conversations(conversations: DataFrame, tokenizer_file: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``(conv_id, window, text, n_repeated, loss)`` for every conversation ``(conv_id, turn, role, text)``.

    Turns go by ``turn``, nulls last, then by role and text; repeated rows are
    turns of their own.  A null role or text is empty.  Rows with a null
    conv_id form one conversation.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)

        def turn(row: dict) -> Turn:
            head = f"{START}{_role(row['role'])}\n"
            return Turn(row["role"], row["text"], len(tokenizer.encode(head + escape(row["text"]) + END).ids))

        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int32()),
                            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
        out = []
        for conv_id, rows in _by_conversation(batches):
            for number, (turns, repeated) in enumerate(windows(map(turn, rows), budget, history)):
                text, loss = render(turns, repeated)
                out.append({"conv_id": conv_id, "window": number, "text": text, "n_repeated": repeated, "loss": loss})
                if len(out) == ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(formatted, WINDOWS)


def digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed
    per turn), ``loss_chars, loss_sha256`` (of all text under the masks),
    ``formatted_chars`` and ``n_windows``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, rows in _by_conversation(batches):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = n_windows = 0
            for row in rows:
                for role, text in parse(row["text"])[row["n_repeated"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"]: span["stop"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
                chars += len(row["text"])
                n_windows += 1
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, n_windows))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
        if out:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")

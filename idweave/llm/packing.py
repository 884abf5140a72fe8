"""Packing documents into training sequences of one length, by harmonic classes.

A document's rest, after whole sequences are cut off, is in class ``j`` when
``j`` such documents fit into a sequence and ``j + 1`` do not: its length lies
in ``(capacity / (j + 1), capacity / j]``.  Every sequence of a class takes
``j`` documents whole and the head of one more, which always fills it exactly;
the tail of that one joins the class of its own length.

Each task packs its documents alone and in blocks, so memory stays bounded and
nothing is shuffled.  What is left at its end is laid end to end, and the last
piece is divided into sequences whose lengths are powers of two.  So every
sequence is full or a power of two long, and none needs padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.word_tokens import word_tokenizer

CAPACITY = 2048
END_ID = 1
BLOCK_TOKENS = 1 << 21
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("offset", pa.int64())])
SEQUENCES = pa.schema([("ids", pa.binary()), ("n_tokens", pa.int32()), ("pieces", pa.list_(PIECE))])
SEQUENCE_TYPE = ("ids binary, n_tokens int, pieces array<struct<doc_id: bigint, start: bigint, length: bigint, "
                 "doc_tokens: bigint, offset: bigint>>")


class Piece(NamedTuple):
    """Some consecutive ids of a document, four bytes each."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the others."""
        return (self._replace(ids=self.ids[: 4 * length]),
                self._replace(start=self.start + length, ids=self.ids[4 * length:]))


class HarmonicPacker:
    """Takes documents one by one and gives sequences, each a list of pieces."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.classes: dict[int, list[Piece]] = defaultdict(list)

    def _sort_in(self, piece: Piece) -> None:
        if piece.ids:
            self.classes[self.capacity // piece.length].append(piece)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Sequences that the document fills alone; its rest waits in a class."""
        piece = Piece(doc_id, 0, len(ids) // 4, ids)
        while piece.length >= self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        self._sort_in(piece)

    def fill(self) -> Iterator[list[Piece]]:
        """All full sequences that the waiting documents make, class by class."""
        for count in range(1, self.capacity + 1):
            waiting = self.classes.get(count, ())
            while len(waiting) > count:
                sequence = [waiting.pop() for _ in range(count)]
                if room := self.capacity - sum(p.length for p in sequence):
                    head, tail = waiting.pop().cut(room)
                    sequence.append(head)
                    self._sort_in(tail)
                yield sequence

    def finish(self) -> Iterator[list[Piece]]:
        """The last sequences: the few documents that wait in each class, end to end."""
        yield from self.fill()
        waiting = [p for count in sorted(self.classes, reverse=True) for p in self.classes[count]]
        self.classes.clear()
        total = sum(p.length for p in waiting)
        while total:
            room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                piece = waiting.pop()
                if piece.length > room:
                    piece, tail = piece.cut(room)
                    waiting.append(tail)
                sequence.append(piece)
                room -= piece.length
            yield sequence


def as_batch(sequences: list[list[Piece]]) -> pa.RecordBatch:
    rows = []
    for sequence in sequences:
        offset, pieces = 0, []
        for p in sequence:
            pieces.append({"doc_id": p.doc_id, "start": p.start, "length": p.length, "doc_tokens": p.doc_tokens, "offset": offset})
            offset += p.length
        rows.append({"ids": b"".join(p.ids for p in sequence), "n_tokens": offset, "pieces": pieces})
    return pa.RecordBatch.from_pylist(rows, SEQUENCES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Sequences ``(ids, n_tokens, pieces)`` that hold every id of every document once.

    ``ids`` are little-endian unsigned 32-bit integers, and ``pieces`` says in
    order which ids of which document they are.  A document is its text's ids
    and ``end_id``; a null text is empty, so it has the end id alone.  Rows that
    repeat a doc_id are documents of their own, and a null doc_id stays null.
    Other columns are not read.  No documents give no sequences.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_tokenizer(tokenizer_file), HarmonicPacker(capacity)
        ready, waiting = [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = encoder.encode(text.as_py()) + end
                ready.extend(packer.add(doc_id.as_py(), ids))
                waiting += len(ids) // 4
                if waiting >= BLOCK_TOKENS:
                    ready.extend(packer.fill())
                    yield as_batch(ready)
                    ready, waiting = [], 0
        ready.extend(packer.finish())
        if ready:
            yield as_batch(ready)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(packed, SEQUENCE_TYPE)

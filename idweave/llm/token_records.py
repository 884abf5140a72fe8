"""Token sequences in length-delimited binary records, with an offset index for shuffled reads.

A record is the payload's length (8 bytes), the masked checksum of that length
(4), the payload, and its masked checksum (4), all little-endian.  The payload
is the doc_id (8 bytes) and the ids, two bytes each if the vocabulary fits and
four otherwise.  Beside every data file lies an index of the records' offsets
(8 bytes each).  Checksums are crc32, rotated and shifted so that a checksum
stored inside checked data stays distinct.

Each task writes files with names of its own, and only those of the attempts
that Spark kept are in the manifest, so a repeated task leaves no double rows.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.word_tokens import word_tokenizer

END_ID = 0
BATCH = 500
MANIFEST = "part int, path string, width int, n_records long, n_tokens long"


class RecordFile(NamedTuple):
    part: int
    path: str
    width: int
    n_records: int
    n_tokens: int


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(stream) -> Iterator[bytes]:
    """The payloads of an open file, in order.  Raises ValueError at a damaged record."""
    while head := stream.read(12):
        length, crc = struct.unpack("<QI", head) if len(head) == 12 else (0, None)
        if crc != masked(head[:8]):
            raise ValueError("damaged record length")
        payload, tail = stream.read(length), stream.read(4)
        if len(tail) < 4 or struct.unpack("<I", tail)[0] != masked(payload):
            raise ValueError("damaged record")
        yield payload


def write_records(docs: DataFrame, tokenizer_file: str, folder: str) -> list[RecordFile]:
    """Write every document's ids and an end id to ``folder``, in ascending doc_id over all files.

    Returns the files in that order, one for each partition with rows.  A null
    text is empty.  A null doc_id is stored as the lowest 64-bit integer and
    comes first.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_file)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = END_ID.to_bytes(4, "little")
        fs, base = FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        name, offsets, tokens = f"{base}/{part:06d}-{uuid.uuid4().hex}", [], 0
        with fs.open_output_stream(f"{name}.records") as out:
            for batch in batches:
                for doc_id, text in zip(*batch.columns):
                    ids = np.frombuffer(encoder.encode(text.as_py()) + end, dtype="<u4")
                    offsets.append(out.tell())
                    tokens += len(ids)
                    out.write(frame(struct.pack("<q", doc_id.as_py()) + ids.astype(f"<u{width}").tobytes()))
        with fs.open_output_stream(f"{name}.index") as out:
            out.write(np.array(offsets, dtype="<u8").tobytes())
        if offsets:
            yield pa.RecordBatch.from_pylist([RecordFile(part, f"{name}.records", width, len(offsets), tokens)._asdict()],
                                             pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()),
                                                        ("n_records", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(written, MANIFEST).collect()  # a row for each file
    return sorted(RecordFile(*f) for f in files)


def read_records(spark: SparkSession, files: list[RecordFile], folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every record in ``files``.

    ``start`` counts the ids of all records before it, and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            start, found = row["start"], []
            with fs.open_input_stream(row["path"]) as stream:
                for payload in unframe(stream):
                    ids = np.frombuffer(payload, dtype=f"<u{row['width']}", offset=8)
                    found.append((struct.unpack_from("<q", payload)[0], start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    if len(found) == BATCH:
                        yield pa.record_batch([pa.array(c) for c in zip(*found)], ["doc_id", "start", "ids"])
                        found = []
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["doc_id", "start", "ids"])

    starts = np.cumsum([0] + [f.n_tokens for f in files]).tolist()
    rows = [(f.path, f.width, s) for f, s in zip(files, starts)]
    table = spark.createDataFrame(rows, "path string, width int, start long").repartition(max(1, len(rows)))
    return table.mapInArrow(records, "doc_id long, start long, ids binary")


def read_at(folder: str, file: RecordFile, numbers: list[int]) -> list[tuple[int, list[int]]]:
    """The chosen records of one file, as (doc_id, ids), found through its offset index."""
    fs, _ = FileSystem.from_uri(folder)
    with fs.open_input_stream(file.path.removesuffix(".records") + ".index") as stream:
        offsets = np.frombuffer(stream.read(), dtype="<u8")
    out = []
    with fs.open_input_file(file.path) as stream:
        for number in numbers:
            stream.seek(int(offsets[number]))
            payload = next(unframe(stream))
            out.append((struct.unpack_from("<q", payload)[0], np.frombuffer(payload, f"<u{file.width}", offset=8).tolist()))
    return out

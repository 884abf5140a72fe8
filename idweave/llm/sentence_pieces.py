"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer chains a normaliser (spaces become ``MARK``, one is put in
front), a lexicon arc per vocabulary piece and a byte fallback.  In a BPE
vocabulary, a piece may follow another exactly when merging the two alone
leaves them apart; such an arc weighs 0 and any other one infinity.  Fallback
arcs weigh 1 a character.  The shortest path then is the one the merges give,
so ids equal those of the sentencepiece library, and every prefix has a single
best path, which makes the search one pass with one state per character.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CACHED = 400_000


class _Cache(dict):
    """Values made on first use; emptied by ``trim`` when it has grown too large."""

    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, key):
        value = self[key] = self._make(key)
        return value

    def trim(self, size: int = CACHED) -> None:
        if len(self) > size:
            self.clear()


class Transducer:
    """The composition for one BPE model file with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.lexicon = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.fallback = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.output = [b""] * len(ids)
        for piece, i in self.lexicon.items():
            self.output[i] = piece.encode()
        for byte, i in self.fallback.items():
            self.output[i] = bytes([byte])
        self._halves = _Cache(self._last_merge)
        self.lexicon = {p: i for p, i in self.lexicon.items() if self._alone(p)}
        self._right = _Cache(lambda piece: self._edge(piece, 1))
        self._left = _Cache(lambda piece: self._edge(piece, 0))
        self._apart = _Cache(self._stay_apart)
        self._paths = _Cache(lambda part: array("i", self.path(part)).tobytes())
        self._units = _Cache(self._unit)
        self.neighbours = {p[i: i + 2] for p in self.lexicon for i in range(len(p) - 1)}
        self.arcs: dict = {}  # a tree by character; the empty key holds the piece that ends there
        for piece in self.lexicon:
            arcs = self.arcs
            for char in piece:
                arcs = arcs.setdefault(char, {})
            arcs[""] = piece

    def _last_merge(self, text: str) -> tuple[str, ...]:
        """What is left of ``text`` before its last merge: two halves if it merges into one
        piece, else the pieces, or a lone character.

        The best-scored pair is merged first, and of equals the leftmost.
        """
        parts, before = list(text), [text]
        while len(parts) > 1:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return (*parts, "")
            _, i = min(joined)
            before = list(parts)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return tuple(before)

    def _alone(self, piece: str) -> bool:
        """Whether merging the piece's own text gives the piece."""
        return len(piece) == 1 or len(self._halves[piece]) == 2

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts at one end of ``piece`` as it is merged, from a character up, each with
        the score of the merge that ends it (none for the piece itself)."""
        parts = [(piece, -np.inf)]
        while len(piece) > 1:
            score, piece = self.scores[piece], self._halves[piece][side]
            parts.append((piece, score))
        return parts[::-1]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether no merge ever crosses from the first piece into the second.

        Follows the parts that meet at the border.  They join if their merge
        is due before either grows; of equal merges the leftmost comes first.
        """
        left, right = self._right[pair[0]], self._left[pair[1]]
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = left[i], right[j]
            joined = self.scores.get(a + b)
            if joined is not None and joined > a_grows and joined >= b_grows:
                return False
            if a_grows == b_grows == -np.inf:
                return True
            if a_grows >= b_grows:
                i += 1
            else:
                j += 1

    def _unit(self, unit: str) -> bytes:
        """The ids of a unit, cut further where no piece holds both neighbouring characters."""
        cuts = [0, *(i for i in range(1, len(unit)) if unit[i - 1: i + 1] not in self.neighbours), len(unit)]
        return b"".join(self._paths[unit[a:b]] for a, b in zip(cuts, cuts[1:]))

    def path(self, text: str) -> list[int]:
        """The ids along the shortest path of a normalised text."""
        size, apart = len(text), self._apart
        best: list[str | None] = [None] * (size + 1)  # the piece that ends the best path to each place
        for start in range(size):
            before, arcs = best[start], self.arcs
            for end in range(start, size):
                arcs = arcs.get(text[end])
                if arcs is None:
                    break
                piece = arcs.get("")
                if piece is not None and (before is None or apart[before, piece]):
                    best[end + 1] = piece
        ids, end = [], size
        while end:
            piece = best[end]
            if piece is None:
                ids.extend(self.fallback[b] for b in reversed(text[end - 1].encode("utf-8", "replace")))
                end -= 1
            else:
                ids.append(self.lexicon[piece])
                end -= len(piece)
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers; none for a null or empty text.

        No piece joins a mark to a character before it, so the text is cut
        there and equal parts are searched once.
        """
        if not text:
            return b""
        self._units.trim()
        self._paths.trim()
        self._apart.trim()
        return b"".join(map(self._units.__getitem__, UNIT.findall(MARK + text.replace(" ", MARK))))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``.  Control ids give nothing, and broken bytes the replacement character."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, restored)`` for every document ``(doc_id, text)``.

    ``restored`` tells whether decoding gives the text back; a text that holds
    the mark itself comes back with a space there.  A null text counts as
    empty.  Repeated rows stay.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                rows = [transducer.encode(t) for t in texts]
                values = np.frombuffer(b"".join(rows), dtype="<i4")
                ends = np.cumsum([0] + [len(r) // 4 for r in rows])
                restored = [transducer.decode(values[a:b].tolist()) == (t or "") for t, a, b in zip(texts, ends, ends[1:])]
                yield pa.record_batch({"doc_id": part.column(0), "ids": pa.ListArray.from_arrays(ends.astype(np.int32), values),
                                       "n_tokens": np.diff(ends), "restored": restored})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>, n_tokens long, restored boolean")

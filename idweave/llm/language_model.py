"""Log probability of documents under a causal self-attention model over subwords.

Words are spelled in subword pieces learnt from the word counts of all
training documents; every byte is a piece, so each word is covered whole.  The
attention model predicts every piece from the pieces before it.  It is written
in numpy and trained on all training documents: tasks train copies on their
own documents, and the copies are averaged after each round.  Texts are scored
in overlapping windows: each window's first half is context only, so every
piece is scored once, with at least half a window before it where the text has
that much.

A score under plain word counts is given for comparison.  The most frequent
words, a fixed number, are sent to all tasks; they hold most of the text and
all hot keys.  Only the rest is joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.shingles import byte_slices, hash_words, word_bounds
from idweave.llm.text import fold
from idweave.session import cut_lineage

SUBWORDS = 1024  # the last id is the end of a text
GROUP = 32  # a piece is predicted as its group of ids, then its place in the group
PIECE_BYTES = 8
SPAN = 64  # longer words are spelled in spans of so many bytes
WIDTH = 16
WINDOW = 32
SMOOTHING = 0.1
FREQUENT = 65_536
ROUND_ENDS = (0, 60, 200, 480, 1000)  # thousandths of the training documents
RATES = (0.01, 0.008, 0.005, 0.002)
LEAST_WORDS = 1_000_000  # smaller corpora are passed over again
MOST_PASSES = 50
AVERAGING_TASKS = 8
END = np.uint64(0x454E44)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _lower(part: np.ndarray) -> np.ndarray:
    return part | np.where((part >= 65) & (part <= 90), np.uint8(32), np.uint8(0))


def learn_pieces(words: list[bytes], counts: np.ndarray) -> list[bytes]:
    """Pieces from byte pair merges over counted words, each with a space before it; all single bytes come first."""
    pieces = [bytes([i]) for i in range(256)]
    known = {p: i for i, p in enumerate(pieces)}
    ids = np.frombuffer(b"".join(b" " + w for w in words), dtype=np.uint8).astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    owner, weight = np.repeat(np.arange(len(words)), sizes), np.repeat(np.asarray(counts, dtype=float), sizes)
    lengths = np.ones(SUBWORDS, dtype=np.int64)
    while len(pieces) < SUBWORDS - 1:
        fits = (owner[1:] == owner[:-1]) & (lengths[ids[:-1]] + lengths[ids[1:]] <= PIECE_BYTES)
        total = np.bincount((ids[:-1] * SUBWORDS + ids[1:])[fits], weight[:-1][fits], minlength=1)
        found = np.flatnonzero(total)
        if not len(found):
            break
        # Pairs that share no piece do not change each other's count, so several are merged at once.
        used = set()
        for pair in found[np.argsort(-total[found], kind="stable")[:32]].tolist():
            a, b = divmod(pair, SUBWORDS)
            piece = pieces[a] + pieces[b]
            if {a, b} & used or (piece not in known and len(pieces) == SUBWORDS - 1):
                continue
            used |= {a, b}
            if piece not in known:
                known[piece] = len(pieces)
                lengths[len(pieces)] = len(piece)
                pieces.append(piece)
            at = np.flatnonzero(fits & (ids[:-1] == a) & (ids[1:] == b))
            if a == b:
                at = at[np.diff(at, prepend=-2) > 1]
            ids[at], ids[at + 1] = known[piece], -1
        left = ids >= 0
        ids, owner, weight = ids[left], owner[left], weight[left]
    return pieces


class Speller:
    """Spells words in pieces: from left to right, the longest piece that fits."""

    def __init__(self, pieces: list[bytes]):
        self.tables = []
        for length in sorted({len(p) for p in pieces}, reverse=True):
            own = sorted((int.from_bytes(p, "big"), i) for i, p in enumerate(pieces) if len(p) == length)
            self.tables.append((length, np.array([k for k, _ in own], dtype=np.uint64), np.array([i for _, i in own], dtype=np.int64)))

    def spell(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of each stretch of ``data``, and how many it has."""
        padded = np.concatenate([data, np.zeros(PIECE_BYTES, dtype=np.uint8)]).astype(np.uint64)
        packed = np.zeros(len(data), dtype=np.uint64)
        for j in range(PIECE_BYTES):
            packed = packed << np.uint64(8) | padded[j: j + len(data)]
        spans = -(-(stops - starts) // SPAN)
        word = np.repeat(np.arange(len(starts)), spans)
        at = np.repeat(starts, spans) + _ranges(np.zeros_like(spans), spans) * SPAN
        end, span, owners, found = np.minimum(at + SPAN, stops[word]), np.arange(len(at)), [word[:0]], [word[:0]]
        while len(at):
            ids, sizes, left = np.empty(len(at), np.int64), np.empty(len(at), np.int64), np.arange(len(at))
            for length, keys, own in self.tables:
                key = packed[at[left]] >> np.uint64(8 * (PIECE_BYTES - length))
                place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = (keys[place] == key) & (at[left] + length <= end[left])
                ids[left[hit]], sizes[left[hit]] = own[place[hit]], length
                left = left[~hit]
            owners.append(span)
            found.append(ids)
            at = at + sizes
            more = at < end
            at, end, span = at[more], end[more], span[more]
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(word[owner], minlength=len(starts))

    def read(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per slice: the first text's index, word hashes and where each text's begin, piece ids and where each text's begin.

        Each text ends with one ``END`` and one end piece.
        """
        for first, part, edges in byte_slices(texts):
            starts, stops = word_bounds(part, edges)
            at = np.searchsorted(starts, edges)
            words = hash_words(part, starts, stops)
            distinct, index, inverse = np.unique(words, return_index=True, return_inverse=True)
            sizes = stops[index] - starts[index] + 1
            ends = np.cumsum(sizes)
            data = _lower(part)[np.maximum(_ranges(starts[index] - 1, sizes), 0)]
            data[ends - sizes] = 32
            ids, n = self.spell(data, ends - sizes, ends)
            ids, n = np.append(ids, SUBWORDS - 1), np.append(n, 1)
            inverse = np.insert(inverse, at[1:], len(distinct))
            words, at = np.insert(words, at[1:], END), at + np.arange(len(at))
            begins = np.concatenate(([0], np.cumsum(n[inverse])))
            yield first, words, at, ids[_ranges((np.cumsum(n) - n)[inverse], n[inverse])], begins[at]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class Attention:
    """One causal self-attention layer over subword ids, with a residual path.

    The probability of a piece is that of its group of ids, times that of the
    piece within the group.
    """

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        shapes = {"embed": (SUBWORDS + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "group": (WIDTH, SUBWORDS // GROUP), "out": (WIDTH, SUBWORDS)}
        self.weights = {k: (random.normal(size=s) * 0.1).astype(np.float32) for k, s in shapes.items()}
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)

    def forward(self, ids: np.ndarray, from_place: int = 0) -> tuple:
        """The layer's values; queries and outputs are those from ``from_place`` on."""
        w = self.weights
        x = w["embed"][ids] + w["place"]
        flat = x.reshape(-1, WIDTH)
        k, v = (flat @ w["key"]).reshape(x.shape), (flat @ w["value"]).reshape(x.shape)
        own = x[:, from_place:]
        q = (own.reshape(-1, WIDTH) @ w["query"]).reshape(own.shape)
        attend = _softmax(q @ k.transpose(0, 2, 1) / np.float32(WIDTH ** 0.5) + self.mask[from_place:])
        return x, q, k, v, attend, own + attend @ v

    def _by_group(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order of the targets by group, and each group's columns and stretch in that order."""
        groups = (targets // GROUP).astype(np.uint8)
        edges = np.concatenate(([0], np.cumsum(np.bincount(groups, minlength=SUBWORDS // GROUP))))
        return np.argsort(groups, kind="stable"), [
            (slice(g * GROUP, (g + 1) * GROUP), slice(a, b)) for g, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]

    def log_probabilities(self, ids: np.ndarray, targets: np.ndarray, from_place: int = 0) -> np.ndarray:
        """Natural log probability of each target from ``from_place`` on."""
        hidden, chosen = self.forward(ids, from_place)[-1].reshape(-1, WIDTH), targets[:, from_place:].reshape(-1)
        order, stretches = self._by_group(chosen)
        hidden, chosen = hidden[order], chosen[order]
        within = np.empty((len(chosen), GROUP), hidden.dtype)
        for columns, rows in stretches:
            within[rows] = hidden[rows] @ self.weights["out"][:, columns]
        found = np.zeros(len(chosen), hidden.dtype)
        for logits, own in ((hidden @ self.weights["group"], chosen // GROUP), (within, chosen % GROUP)):
            top = logits.max(axis=-1)
            found += logits[np.arange(len(own)), own] - top - np.log(np.exp(logits - top[:, None]).sum(axis=-1))
        back = np.empty_like(found)
        back[order] = found
        return back.reshape(len(targets), -1)

    def gradients(self, ids: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log probability over the ``real`` targets."""
        w = self.weights
        x, q, k, v, attend, hidden = self.forward(ids)
        order, stretches = self._by_group(targets.reshape(-1))
        flat, chosen = hidden.reshape(-1, WIDTH)[order], targets.reshape(-1)[order]
        share = (real.reshape(-1)[order] / max(1, real.sum()))[:, None].astype(flat.dtype)
        each = np.arange(len(chosen))
        error = _softmax(flat @ w["group"])
        error[each, chosen // GROUP] -= 1
        error *= share
        d_group, d_flat, d_out = flat.T @ error, error @ w["group"].T, np.zeros_like(w["out"])
        for columns, rows in stretches:
            error = _softmax(flat[rows] @ w["out"][:, columns])
            error[each[: len(error)], chosen[rows] % GROUP] -= 1
            error *= share[rows]
            d_out[:, columns] = flat[rows].T @ error
            d_flat[rows] += error @ w["out"][:, columns].T
        d_hidden = np.empty_like(d_flat)
        d_hidden[order] = d_flat
        d_hidden = d_hidden.reshape(hidden.shape)
        d_attend, d_v = d_hidden @ v.transpose(0, 2, 1), attend.transpose(0, 2, 1) @ d_hidden
        d_score = attend * (d_attend - (d_attend * attend).sum(axis=-1, keepdims=True)) / np.float32(WIDTH ** 0.5)
        d_q, d_k = d_score @ k, d_score.transpose(0, 2, 1) @ q
        d_x = d_hidden + d_q @ w["query"].T + d_k @ w["key"].T + d_v @ w["value"].T
        cells = (ids[..., None] * WIDTH + np.arange(WIDTH)).reshape(-1)
        d_embed = np.bincount(cells, d_x.reshape(-1), minlength=w["embed"].size).reshape(w["embed"].shape)
        inner = lambda a, b: a.reshape(-1, WIDTH).T @ b.reshape(-1, WIDTH)
        return {"embed": d_embed, "place": d_x.sum(axis=0), "query": inner(x, d_q), "key": inner(x, d_k),
                "value": inner(x, d_v), "group": d_group, "out": d_out}

    def train(self, slices: Iterator[list[np.ndarray]], rate: float, passes: int = 1, batch: int = 128, seed: int = 0) -> int:
        """Adam steps over all windows of all texts, slice by slice; returns the number of pieces seen.

        Each slice is a list of texts, each its subword ids.
        """
        random, step, seen = np.random.default_rng(seed), 0, 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for texts in slices:
            # Every other window: together they hold each target once.
            ids, targets, real = (np.concatenate(c) for c in zip(*([x[::2] for x in text_windows(t)[:3]] for t in texts)))
            seen += int(real.sum())
            for _ in range(passes):
                order = random.permutation(len(ids))
                for i in range(0, len(order), batch):
                    own, step = order[i: i + batch], step + 1
                    for k, g in self.gradients(ids[own], targets[own], real[own]).items():
                        first[k] += 0.1 * (g - first[k])
                        second[k] += 0.01 * (g * g - second[k])
                        size = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                        self.weights[k] -= (rate * first[k] / (1 - 0.9 ** step) / size).astype(np.float32)
        return seen

    def score(self, texts: list[np.ndarray], block: int = 256) -> np.ndarray:
        """Log10 probability of each text, given as its subword ids."""
        ids, targets, _, scored = (np.concatenate(c) for c in zip(*(text_windows(t) for t in texts)))
        owner = np.repeat(np.arange(len(texts)), [_windows(len(t)) for t in texts])
        begins = np.diff(owner, prepend=-1) > 0
        total = np.zeros(len(texts))
        # Only a text's first window has targets to score in its first half.
        for start, windows in ((0, np.flatnonzero(begins)), (WINDOW // 2, np.flatnonzero(~begins))):
            for i in range(0, len(windows), block):
                part = windows[i: i + block]
                found = self.log_probabilities(ids[part], targets[part], start)
                total += np.bincount(owner[part], np.where(scored[part, start:], found, 0).sum(axis=1), minlength=len(texts))
        return total / np.log(10)


def _windows(length: int) -> int:
    half = WINDOW // 2
    return max(1, -(-(length - half) // half))


def text_windows(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's windows: inputs, targets, which targets are real, and which are scored here.

    Windows start half a window apart.  The first scores all its targets, the
    others their second half, so each target is scored once.
    """
    half = WINDOW // 2
    n = _windows(len(text))
    padded = np.full((n + 1) * half + 1, SUBWORDS, dtype=np.int64)
    padded[1: len(text) + 1] = text
    at = np.arange(n)[:, None] * half + np.arange(WINDOW)
    real = at < len(text)
    scored = real.copy()
    scored[1:, :half] = False
    return padded[at], np.where(real, padded[at + 1], 0), real, scored


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, texts, ends = [], [], 0
        for _, part, edges in byte_slices(batch.column(0)):
            starts, stops = word_bounds(part, edges)
            words, at, n = np.unique(hash_words(part, starts, stops), return_index=True, return_counts=True)
            sizes = np.minimum(stops[at] - starts[at], SPAN)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            spelled = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(_lower(part)[_ranges(starts[at], sizes)])])
            yield pa.record_batch({"word": words.view(np.int64), "spelled": spelled, "n": n})
            ends += len(edges) - 1
        if ends:
            yield pa.record_batch({"word": np.array([END]).view(np.int64), "spelled": pa.array([b""]), "n": np.array([ends])})


def word_counts(training: DataFrame) -> DataFrame:
    """``(word, spelled, n)`` of every distinct word of ``training(text)``, by its hash.

    ``spelled`` holds the first bytes of the word, in lower case.
    """
    return training.select("text").mapInArrow(_counted, "word long, spelled binary, n long").groupBy("word").agg(
        F.min("spelled").alias("spelled"), F.sum("n").alias("n"))


def fit(training: DataFrame, speller: Speller, passes: int = 1) -> tuple[Attention, int]:
    """A model trained on every document of ``training(doc_id, text)``, and the number of pieces it has seen.

    The documents are dealt into rounds.  In each, every task trains a copy of
    the model on its documents; their mean, weighted by pieces, starts the next.
    """
    model, seen = Attention(), 0
    shapes = {k: v.shape for k, v in model.weights.items()}

    def mean(rows: list[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
        total = sum(n for n, _ in rows)
        return total, sum(w * np.float32(n / total) for n, w in rows)

    def row(n: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"n": pa.array([n], pa.int64()), "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for batch in batches:
            for r in batch.to_pylist():
                own = r["n"], np.frombuffer(r["weights"], dtype=np.float32)
                so_far = mean([so_far, own]) if so_far else own
        if so_far:
            yield row(*so_far)

    place = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUND_ENDS[-1]))
    for low, high, rate in zip(ROUND_ENDS, ROUND_ENDS[1:], RATES):
        def trained(batches: Iterator[pa.RecordBatch], weights=model.weights, rate=rate) -> Iterator[pa.RecordBatch]:
            own = Attention()
            own.weights = {k: v.copy() for k, v in weights.items()}
            n = own.train(([ids[a:b] for a, b in zip(at, at[1:])] for batch in batches for *_, ids, at in speller.read(batch.column(0))), rate, passes)
            if n:
                yield row(n, np.concatenate([v.ravel() for v in own.weights.values()]))

        copies = training.where((place >= low) & (place < high)).select("text").mapInArrow(trained, "n long, weights binary")
        rows = copies.repartition(AVERAGING_TASKS).mapInArrow(averaged, "n long, weights binary").collect()
        if rows:
            n, flat = mean([(r["n"], np.frombuffer(r["weights"], dtype=np.float32)) for r in rows])
            parts = np.split(flat, np.cumsum([np.prod(s) for s in shapes.values()])[:-1])
            model.weights = {k: p.reshape(s) for (k, s), p in zip(shapes.items(), parts)}
            seen += n
    return model, seen


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Fold 0 is held out of all training.  ``base_score`` is the log10
    probability under smoothed word counts alone, ``score`` under the model.
    A null text is empty and has only its end.  Repeated rows stay.
    """
    docs = docs.select("doc_id", "text", (fold(F.col("doc_id"), folds) == 0).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = cut_lineage(word_counts(training))
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    # Written first: collected at once, the driver would merge the top rows of every task.
    frequent = cut_lineage(counts.orderBy(F.desc("n"), "word").limit(FREQUENT)).toPandas().sort_values("word")
    known, known_n = frequent["word"].to_numpy(dtype=np.int64), np.log10(frequent["n"].to_numpy(dtype=float) + SMOOTHING)
    speller = Speller(learn_pieces([bytes(w) for w in frequent["spelled"]], frequent["n"].to_numpy()))
    model, _ = fit(training, speller, min(MOST_PASSES, -(-LEAST_WORDS // max(1, tokens))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, at, pieces, edges in speller.read(batch.column(2)):
                words, n = words.view(np.int64), len(at) - 1
                owner = np.repeat(np.arange(n), np.diff(at))
                place = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                hit = known[place] == words if len(known) else np.zeros(len(words), bool)
                rare = np.concatenate(([0], np.cumsum(~hit)))[at]
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(first, n), "held_out": batch.column(1).slice(first, n), "n_tokens": np.diff(at),
                    "n_hit": np.bincount(owner[hit], minlength=n),
                    "log_counts": np.bincount(owner[hit], known_n[place[hit]], minlength=n),
                    "score": model.score([pieces[a:b] for a, b in zip(edges, edges[1:])]),
                    "rare": pa.ListArray.from_arrays(rare.astype(np.int32), words[~hit]),
                })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_hit long, log_counts double, score double, rare array<long>")
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    rest = rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_counts"))
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_hit") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (distinct + 1)))).alias("base_score"), "score")

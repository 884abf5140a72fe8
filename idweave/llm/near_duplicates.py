"""Near-duplicate documents by an exact join on the Jaccard similarity of their 5-word shingles.

Candidates come from PartEnum signatures.  Sets are put in size bands; a set
near a band's upper edge also joins the next one.  Two sets of a band that are
similar enough differ in at most ``k`` elements.  The hashed feature domain is
cut into groups of partitions, so many that in several groups no more than a
tolerated number of partitions differ.  Every subset of a group's partitions
that leaves out the tolerated number gives one signature, the hash of its
content, so similar sets share one.

Signatures of no element or only one say little.  A set drops those below two
elements, or else the empty ones, when fewer of its groups hold such a one than
the number of groups guaranteed to agree: then a stronger shared one is left.

Links are only needed between sets that no other links connect yet.  Passes
over the shared signatures compare each set with a few others in changing
orders, then label components; a last pass compares every pair of sets that
share a signature and are still apart.  Parity sketches rule out most pairs
before any set is fetched.  So no
link is lost, and a large group of copies is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.shingles import mix, shingle_sets
from idweave.operators.graph import connected_roots
from idweave.session import cut_lineage, materialize

PERCENT = 80
BAND_RATIO = 1.5
ENUMERATED_TOP = 100
FILTER_BITS = 1 << 26
NEIGHBOURS = (1, 3)
ORDERS = 8
SETS_AT_ONCE = 512
SKETCH_BITS = 512
WIDE_SKETCH_BITS = 16_384  # tells sets of many thousand elements apart
SKETCH = [f"s{j}" for j in range(SKETCH_BITS // 64)]


@dataclass(frozen=True)
class Band:
    """Sets of at most ``top`` elements that differ in at most ``distance``."""

    number: int
    top: int

    @property
    def distance(self) -> int:
        return 2 * self.top * (100 - PERCENT) // (100 + PERCENT)

    @property
    def shape(self) -> tuple[int, int]:
        """Partitions in a group, and how many of them may differ.

        Small sets enumerate the pairs of three partitions, which keeps more
        elements in a signature; large ones have enough with single partitions.
        """
        return (1, 0) if self.top > ENUMERATED_TOP or not self.distance else (3, 1)

    @property
    def agreeing(self) -> int:
        """Groups that surely have a shared signature: one, and a share of the distance to spare."""
        return 1 + self.distance // 4

    @property
    def groups(self) -> int:
        return self.distance // (self.shape[1] + 1) + self.agreeing


@lru_cache(None)
def band(number: int) -> Band:
    top = 4
    for _ in range(number):
        top = int(top * BAND_RATIO)
    return Band(number, top)


def _bands(size: int) -> list[int]:
    """The band of a set of ``size`` elements, and the next if a similar larger set can be in it."""
    number = 0
    while band(number).top < size:
        number += 1
    near_edge = 100 * size >= PERCENT * (band(number).top + 1)
    return [number, number + 1] if near_edge else [number]


def _band_signatures(sets: list[np.ndarray], b: Band) -> tuple[np.ndarray, np.ndarray]:
    """The index of a set and one of its signatures, for all ``sets`` of a band."""
    features, (parts, tolerated) = np.concatenate(sets), b.shape
    cuts = np.uint64(b.groups * parts)
    # Sets are sorted, and so are the partitions of their elements.
    part = ((features >> np.uint64(32)) * cuts >> np.uint64(32)).astype(np.int64)
    part += np.repeat(np.arange(len(sets)) * int(cuts), [len(x) for x in sets])
    count = np.bincount(part, minlength=len(sets) * int(cuts))
    sums = np.zeros(len(features) + 1, dtype=np.uint64)
    np.cumsum(mix(features + np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    content = np.diff(sums[np.concatenate(([0], np.cumsum(count)))]).reshape(len(sets), b.groups, parts)
    count = count.reshape(content.shape)
    made, held = [], []
    for j, subset in enumerate(combinations(range(parts), parts - tolerated)):
        salt = np.arange(b.groups, dtype=np.uint64) + np.uint64((b.number << 40) + (j << 32))
        made.append(mix(sum(mix(content[:, :, p] + np.uint64(p)) for p in subset) + mix(salt)))
        held.append(count[:, :, list(subset)].sum(axis=2))
    made, held = np.stack(made, axis=2), np.stack(held, axis=2)
    needed = np.zeros(len(sets), dtype=int)  # fewest elements of a signature that is kept
    for least in (1, 2):
        needed[(held < least).any(axis=2).sum(axis=1) < b.agreeing] = least
    owner, group, subset = np.nonzero(held >= needed[:, None, None])
    return owner, made[owner, group, subset]


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Owners (indexes into ``sets``) and signatures of sets of sorted distinct 64-bit features."""
    members: dict[int, list[int]] = {}
    for i, features in enumerate(sets):
        if len(features):
            for number in _bands(len(features)):
                members.setdefault(number, []).append(i)
    owners, made = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for number, own in members.items():
        owner, sigs = _band_signatures([sets[i] for i in own], band(number))
        owners.append(np.array(own)[owner])
        made.append(sigs)
    return np.concatenate(owners), np.concatenate(made)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        sets = shingle_sets(batch.column(1))
        while some := list(islice(sets, SETS_AT_ONCE)):
            owners, made = signatures([x for _, x in some])
            yield pa.record_batch({"sig": made.view(np.int64), "doc": ids[[i for i, _ in some]][owners]})


def _parity(features: np.ndarray, bits: int) -> np.ndarray:
    """Per place of a sketch, whether an odd number of the features fall there."""
    return np.bincount((features % np.uint64(bits)).astype(np.int64), minlength=bits) & 1


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, digest = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
        odd = np.zeros((batch.num_rows, SKETCH_BITS), dtype=np.uint8)
        for i, features in shingle_sets(batch.column(1)):
            size[i], digest[i] = len(features), mix(features).sum(dtype=np.uint64)
            odd[i] = _parity(features, SKETCH_BITS)
        sketch = np.packbits(odd, axis=1).view(np.int64)
        yield pa.record_batch({"doc": batch.column(0), "n_shingles": size, "digest": digest.view(np.int64)}
                              | {f"s{j}": sketch[:, j] for j in range(SKETCH_BITS // 64)})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a stream sorted by ``sig`` whose signature occurs more than once."""
    kept = None
    for batch in batches:
        sig, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if kept is not None:
            sig, doc = np.concatenate((kept[0], sig)), np.concatenate((kept[1], doc))
        same = sig[1:] == sig[:-1]
        shared = np.zeros(len(sig), dtype=bool)
        shared[1:] |= same
        shared[:-1] |= same
        # The last row waits for the next batch; if its signature is known to be shared, it may
        # appear twice, which later steps ignore.
        kept = (sig[-1:], doc[-1:])
        yield pa.record_batch({"sig": sig[shared], "doc": doc[shared]})


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the hash of every id: others may pass it, none is missed."""
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS)) + 1  # bit positions count from 1
    parts = ids.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768 + 1, 4096), dtype=np.uint8)
    for row in parts.collect():
        bits[row["b"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _sets_of(docs: DataFrame, ids: DataFrame, sketch_bits: int | None) -> DataFrame:
    """``(doc, features)`` of the documents in ``ids``, found without shuffling texts.

    With ``sketch_bits``, ``features`` is the set's parity sketch of that size instead.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            wanted = bits.value[place // 32768 + 1, place % 32768 // 8] >> (place % 8).astype(np.uint8) & 1
            rows = batch.filter(pa.array(wanted.astype(bool)))
            ids = rows.column(0).to_numpy()
            sets = shingle_sets(rows.column(1))
            if sketch_bits:
                sets = ((i, np.packbits(_parity(x, sketch_bits).astype(bool)).view(np.int64)) for i, x in sets)
            while some := list(islice(sets, SETS_AT_ONCE)):
                offsets = np.cumsum([0] + [len(x) for _, x in some], dtype=np.int32)
                features = pa.ListArray.from_arrays(offsets, np.concatenate([x for _, x in some]).view(np.int64))
                yield pa.record_batch({"doc": ids[[i for i, _ in some]], "features": features})

    placed = docs.select("doc", "text", F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS)).alias("place"))
    return placed.mapInArrow(features, "doc long, features array<long>").join(ids, "doc", "left_semi")


def _few_apart(apart: Column, total: Column) -> Column:
    """Whether sets of ``total`` elements together can be similar enough when ``apart`` bits of their parity sketches differ.

    Those bits never outnumber the elements that differ.
    """
    return (100 + PERCENT) * apart <= (100 - PERCENT) * total


def _may_link() -> Column:
    """Whether two joined rows ``l`` and ``r`` of sizes and short sketches can be similar enough."""
    apart = sum((F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}"))) for c in SKETCH), F.lit(0))
    return _few_apart(apart, F.col("l.n_shingles") + F.col("r.n_shingles"))


def _compared(pairs: DataFrame, docs: DataFrame, sketch_bits: int | None) -> DataFrame:
    """The pairs ``(a, b, total)`` that are similar enough, or with ``sketch_bits`` may be so.

    Rows are compared one by one, so long sets need no large batches.
    """
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), sketch_bits)
    rows = pairs.join(sets.select(F.col("doc").alias("a"), F.col("features").alias("x")), "a")
    rows = rows.join(sets.select(F.col("doc").alias("b"), F.col("features").alias("y")), "b")
    if sketch_bits:
        differing = F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        similar = _few_apart(F.aggregate(differing, F.lit(0), lambda n, m: n + m), F.col("total"))
    else:
        similar = (100 + PERCENT) * F.size(F.array_intersect("x", "y")) >= PERCENT * F.col("total")
    return cut_lineage(rows.where(similar).select("a", "b", "total"))


def _labelled(shared: DataFrame, links: DataFrame | None) -> DataFrame:
    """``shared`` with each document's component, as far as ``links`` connect them."""
    if links is None:
        return shared.withColumn("part", F.col("doc"))
    roots = connected_roots(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).withColumnRenamed("vertex", "doc")
    return shared.join(roots, "doc", "left").select("sig", "doc", F.coalesce("root", "doc").alias("part"))


def _pairs(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document ``(doc_id, text)``.

    ``component_id`` is the smallest id that links reach.  Words are split at
    ASCII white space and compared without regard to A-Z case.  A null text
    or one without words has no shingles and no links.  Rows with a null id
    get a null component; a repeated id gives one row per copy.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    sized = cut_lineage(docs.mapInArrow(_set_rows, ", ".join(f"{c} long" for c in ("doc", "n_shingles", "digest", *SKETCH))))
    known = docs.where(F.col("doc").isNotNull())
    groups = sized.where("n_shingles > 0 and doc is not null").groupBy("digest", "n_shingles").agg(F.min("doc").alias("same"))
    copies = cut_lineage(sized.join(groups, ["digest", "n_shingles"]).where(F.col("doc") != F.col("same")).select("doc", "same"))
    rows = known.mapInArrow(_signature_rows, "sig long, doc long").repartition("sig").sortWithinPartitions("sig")
    shared = rows.mapInArrow(_shared, "sig long, doc long").join(copies, "doc", "left")
    shared = cut_lineage(shared.select("sig", F.coalesce("same", "doc").alias("doc")).distinct())

    sketches = cut_lineage(sized.select("doc", "n_shingles", *SKETCH).where(F.col("doc").isNotNull()).dropDuplicates(["doc"]))
    left, right = sketches.alias("l"), sketches.alias("r")
    links, tried = None, None
    for width in (*NEIGHBOURS, None):
        labelled = _labelled(shared, links)
        if width:
            order = Window.partitionBy("sig").orderBy(F.xxhash64("doc", F.pmod("sig", F.lit(ORDERS)), F.lit(width)))
            near = [F.struct(F.lag("doc", i).over(order).alias("other"), F.lag("part", i).over(order).alias("other_part"))
                    for i in range(1, width + 1)]
            apart = labelled.select("doc", "part", F.array(*near).alias("near")).select("doc", "part", F.inline("near")).where("part != other_part")
            pairs = apart.select(*_pairs("doc", "other")).distinct()
            pairs = pairs.join(left, F.col("a") == F.col("l.doc")).join(right, F.col("b") == F.col("r.doc")).where(_may_link())
            pairs = pairs.select("a", "b", (F.col("l.n_shingles") + F.col("r.n_shingles")).alias("total"))
        else:
            mixed = labelled.groupBy("sig").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
            sides = labelled.join(mixed.select("sig"), "sig", "left_semi").join(sketches, "doc")
            same_sig = (F.col("l.sig") == F.col("r.sig")) & (F.col("l.part") < F.col("r.part"))
            pairs = sides.alias("l").join(sides.alias("r"), same_sig & _may_link())
            pairs = pairs.select(*_pairs("l.doc", "r.doc"), (F.col("l.n_shingles") + F.col("r.n_shingles")).alias("total")).distinct()
        pairs, found = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        if not found["rows"]:
            continue
        new = _compared(_compared(pairs, known, WIDE_SKETCH_BITS), known, None)
        links = new if links is None else links.unionByName(new)
        tried = pairs if tried is None else tried.unionByName(pairs)

    edges = copies.select(F.col("doc").alias("u"), F.col("same").alias("v"))
    if links is not None:
        edges = edges.unionByName(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    # The label of a component is its largest, so ids are negated to get the smallest.
    roots = connected_roots(edges.select((-F.col("u")).alias("u"), (-F.col("v")).alias("v")))
    return sized.join(roots.select((-F.col("vertex")).alias("doc"), (-F.col("root")).alias("root")), "doc", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("root", "doc").alias("component_id"))

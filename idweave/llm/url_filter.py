"""URL rules in a memory-mapped array of sorted 64-bit digests.

A rule names a host and the beginning of a path; it fits the host, its
subdomains and every path that starts so.  Keys ``host + path`` are stored as
sorted xxhash digests with their full strings beside them.  A URL is looked up
under each of its host's suffixes and each path length that rules have, by one
binary search per batch; a digest that is found counts only if the stored
string equals the key, so collisions do no harm.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.text import LOWER, UPPER


class Rule(NamedTuple):
    """``verdict`` is ``block`` or ``allow``."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


class DigestArray:
    """Rules sorted by digest.  Files are mapped into memory, not read whole."""

    PARTS = ("digests", "starts", "ends", "blocks", "lengths", "strings")

    def __init__(self, folder: Path, name: str):
        self.digests, self.starts, self.ends, self.blocks, self.path_lengths, self.strings = (
            np.load(folder / f"{name}-{part}.npy", mmap_mode="r") for part in self.PARTS)

    @staticmethod
    def write(rules: Iterable[Rule], folder: Path, name: str) -> list[Path]:
        """Store ``rules``, read once, as one file for each part.  Of rules with one key, a block comes first.

        Only numbers are sorted; the keys stay in the order given.
        """
        digests, ends, blocks, strings, lengths = array("Q"), array("q", [0]), array("B"), bytearray(), set()
        for rule in rules:
            digests.append(xxhash.xxh64_intdigest(rule.key))
            blocks.append(rule.verdict == "block")
            strings += rule.key.encode()
            ends.append(len(strings))
            lengths.add(len(rule.path))
        bounds, blocked = np.array(ends, dtype=np.int64), np.array(blocks, dtype=bool)
        order = np.lexsort((~blocked, np.array(digests, dtype=np.uint64)))
        parts = (np.array(digests, dtype=np.uint64)[order], bounds[:-1][order], bounds[1:][order], blocked[order],
                 np.array(sorted(lengths), dtype=np.int64), np.frombuffer(bytes(strings), dtype=np.uint8))
        paths = [folder / f"{name}-{part}.npy" for part in DigestArray.PARTS]
        for path, values in zip(paths, parts):
            np.save(path, values)
        return paths

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict stored for each key, or None."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), dtype=np.uint64, count=len(keys))
        first, last = (np.searchsorted(self.digests, wanted, side) for side in ("left", "right"))
        out: list[str | None] = [None] * len(keys)
        for i in np.flatnonzero(first < last):
            key = keys[i].encode()
            same = (j for j in range(first[i], last[i]) if self.strings[self.starts[j]: self.ends[j]].tobytes() == key)
            if (j := next(same, None)) is not None:
                out[i] = "block" if self.blocks[j] else "allow"
        return out

    def keys(self, host: str, path: str) -> list[str]:
        """The keys to look up for a URL, the most specific first: longer hosts, then longer paths."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
        return [h + path[:n] for h in hosts for n in self.path_lengths[::-1] if n <= len(path)]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def publish(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Send the array's files to every executor, and return the name they have there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    # Executors fetch from the files added here, so they stay as long as the session's own files.
    folder = Path(SparkFiles.getRootDirectory()) / f"{name}-added"
    folder.mkdir()
    for path in DigestArray.write(rules, folder, name):
        spark.sparkContext.addFile(str(path))
    return name


def filter_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page ``(page_id, url)``.

    The rule with the longest key wins, of equally long ones the greater.  ``rule`` is its key, or null when none
    fits, and then the verdict is ``default``.  Repeated rows stay.
    """
    name = publish(pages.sparkSession, rules)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = DigestArray(Path(SparkFiles.getRootDirectory()), name)
        for batch in batches:
            keys = [store.keys(h, p) for h, p in zip(batch.host, batch.path)]
            found = iter(store.find([k for own in keys for k in own]))
            best = [max(((len(k), k, v) for k in own if (v := next(found))), default=(0, None, default)) for own in keys]
            yield batch.assign(rule=[b[1] for b in best], verdict=[b[2] for b in best])

    host, path = url_parts(F.col("url"))
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInPandas(
        judged, "page_id long, host string, path string, rule string, verdict string")

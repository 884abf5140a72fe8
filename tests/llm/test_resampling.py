import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from idweave.llm.resampling import resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, min_words):
    """The definition, document by document."""
    def bucket(f):
        return crc32(f.encode()) % 10_000

    s = Counter(bucket(f) for d in docs for f in features(d.text)[1])
    t = Counter(bucket(f) for d in target for f in features(d.text)[1])
    rows, long_enough = [], 0
    for d in docs:
        n, found = features(d.text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{'' if d.doc_id is None else d.doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([d.doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
        long_enough += n >= min_words
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(order[: percent * long_enough // 100])}
    return sorted((tuple(r) + (ranks.get(id(r)),) for r in rows), key=str)


def test_equals_the_definition(spark, odd_docs):
    # Made-up texts: some like the target, some not, with copies that tie.
    texts = [(100 + i, f"The {i % 7} quick-brown Füchse {'jump over' if i % 3 else 'sleep under'} the lazy dog " * (i % 4), "x", 1) for i in range(80)]
    docs = odd_docs.unionByName(spark.createDataFrame(texts, odd_docs.schema))
    target = spark.createDataFrame([(1, "quick brown dog, jump over the lazy Dog"), (2, None)], "item_id int, text string")
    found = sorted((tuple(r) for r in resample(docs, target, percent=40, min_words=5).select(
        "doc_id", "n_words", "n_features", "weight", "score", "rank").collect()), key=str)
    assert found == expected(docs.collect(), target.collect(), 40, 5)


def test_no_documents_and_no_target(spark, odd_docs, no_docs):
    assert resample(no_docs, odd_docs).count() == 0
    rows = resample(odd_docs, no_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.n_features or r.weight == 0 for r in rows)

import random
import re
from collections import Counter

from idweave.llm.near_duplicates import near_duplicates


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j: j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def found(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for size in (5, 6, 9, 14, 30, 60, 130, 400):
        for _ in range(4):
            base = [f"w{rng.randrange(10_000)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, size // 60, size // 50, size // 45, size // 40):
                words = list(base)
                for _ in range(edits):
                    words[rng.randrange(size)] = f"e{rng.randrange(10_000)}"
                texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(docs) == brute_force(texts)


def test_a_large_group_of_near_copies_is_one(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(200):
        words = list(base)
        for _ in range(i % 3):
            words[rng.randrange(150)] = f"e{rng.randrange(10_000)}"
        texts[i] = " ".join(words)
    assert found(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == brute_force(texts)


def test_odd_rows(odd_docs, no_docs):
    rows = Counter(tuple(r) for r in near_duplicates(odd_docs).collect())
    assert rows[(3, 1, 3)] == 2  # a repeated row is reported twice
    assert rows[(0, 0, 0)] == rows[(1, 0, 1)] == rows[(2, 0, 2)] == 1
    assert rows[(6, 1, 5)] == 1
    assert rows[(None, 1, None)] == 1
    assert near_duplicates(no_docs).count() == 0

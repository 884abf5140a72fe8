import math
import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

from idweave.llm import jobs, language_model, quality_rules, quality_votes, toxicity
from idweave.llm.toxicity import maximal_segments

DATA = os.environ["TEST_DATA_DIR"]


def test_maximal_segments_are_merged_only_when_it_pays():
    assert [tuple(s) for s in maximal_segments([(0, 2.0), (3, 2.0)], drift=0.5)] == [(0, 3, 3.0)]
    assert [tuple(s) for s in maximal_segments([(0, 2.0), (9, 2.0)], drift=0.5)] == [(0, 0, 2.0), (9, 9, 2.0)]
    assert maximal_segments([]) == []


def best_segments(scores, first, last):
    """The best run of ``scores[first:last]``, then the best ones on either side of it."""
    runs = [(sum(scores[i:j]), i, j) for i in range(first, last) for j in range(i + 1, last + 1)]
    best, i, j = max(runs, default=(0, 0, 0))
    return [*best_segments(scores, first, i), (i, j - 1, round(best, 6)), *best_segments(scores, j, last)] if best > 0 else []


def test_maximal_segments_equal_a_search_of_all_runs():
    rnd = random.Random(2)
    for _ in range(150):
        hits = {i: rnd.uniform(0.1, 3) for i in range(30) if rnd.random() < 0.4}
        scores = [hits.get(i, -0.7) for i in range(30)]
        assert [(a, b, round(s, 6)) for a, b, s in maximal_segments(list(hits.items()), drift=0.7)] == best_segments(scores, 0, 30)


def test_many_sparse_hits_take_linear_time():
    begun = time.process_time()
    assert len(maximal_segments([(60 * i, 2.0) for i in range(200_000)])) == 200_000
    assert time.process_time() - begun < 10


def test_votes_equal_a_plain_search_for_neighbours():
    rng = np.random.default_rng(1)
    unit = [v / np.linalg.norm(v) for v in rng.normal(size=(80, 6))]
    labels = rng.integers(0, 2, 80).astype(float)
    model = quality_votes.Neighbours(np.ones(quality_votes.TERMS), rng.normal(size=(quality_votes.TERMS, 6)), np.array(unit), labels)
    counts = rng.poisson(0.3, size=(25, quality_votes.TERMS))
    for row, vote in zip(counts, model.vote(counts)):
        own = np.log1p(row) @ model.directions
        nearest = sorted(((float(own @ v) / np.linalg.norm(own), label) for v, label in zip(unit, labels)), reverse=True)[:quality_votes.NEIGHBOURS]
        weights = [max(c, 0) ** 4 for c, _ in nearest]
        assert math.isclose(vote, sum(w * label for w, (_, label) in zip(weights, nearest)) / sum(weights), abs_tol=1e-4)


def accuracy(scored, labels, label):
    seen = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()
    return dict(map(tuple, seen))


def test_held_out_documents_are_judged_well(spark):
    root = f"{DATA}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    toxic = accuracy(jobs.toxicity_scores(spark, root), labels, "toxic")
    assert toxic[0] > 0.97 and toxic[1] > 0.8
    good = accuracy(jobs.quality_scores(spark, root), labels, "quality")
    assert good[1] > 0.98 and good[0] > 0.6


def test_quality_rules_keep_good_documents(spark):
    root = f"{DATA}/sf0.01"
    rows = jobs.quality_verdicts(spark, root).where("not base_failed").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    kept = dict(map(tuple, rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()))
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_all_good_documents_are_trusted(spark):
    docs = spark.range(250_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id")).alias("text"))
    rules = quality_rules.fit_on_labels(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert max(map(abs, rules.weights)) < 1e-9  # trusted and raw text are the same


def test_quality_counts_equal_plain_python(spark):
    texts = ["a b c a b c x", "a a a a", "l # 1\nl # 1\n \n \nl # 1", "é|漢 <b>\tz", "a b c d"]
    rows = quality_rules.QualityRules((0.0,) * 4).apply(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in rows.select("text", "quality.*").collect():
        words = row["text"].split()
        windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in row["text"].split("\n") if x.strip()]
        assert row["n_words"] == len(words) and row["word_chars"] == len("".join(words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in row["text"])
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))


def test_base_score_equals_plain_counts(spark):
    texts = {i: f"The cat {'sat ' * (i % 4)}on w{i % 7}" for i in range(60)} | {60: None, 61: ""}
    rows = language_model.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    counts = {}
    for r in rows:
        if not r["held_out"]:
            for w in [*(texts[r["doc_id"]] or "").lower().split(), ""]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows:
        words = [*(texts[r["doc_id"]] or "").lower().split(), ""]
        expected = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(r["base_score"], expected, abs_tol=1e-6)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)


def test_attention_gradients_match_differences():
    model = language_model.Attention()
    model.weights = {k: v.astype(np.float64) * 3 for k, v in model.weights.items()}
    ids, targets, real, _ = language_model.text_windows(np.arange(40) % 9)
    gradients = model.gradients(ids, targets, real.astype(float))

    def loss():
        return -model.log_probabilities(ids, targets)[real].mean()

    for name, place in (("query", (2, 3)), ("embed", (4, 1)), ("value", (0, 5)), ("out", (3, 7)), ("place", (6, 2))):
        model.weights[name][place] += 1e-5
        high = loss()
        model.weights[name][place] -= 2e-5
        low = loss()
        model.weights[name][place] += 1e-5
        assert math.isclose((high - low) / 2e-5, gradients[name][place], rel_tol=1e-3, abs_tol=1e-7)


def test_each_word_is_scored_once():
    for length in (1, 2, 16, 31, 32, 33, 48, 49, 200):
        text = np.arange(length)
        _, targets, _, scored = language_model.text_windows(text)
        assert targets[scored].tolist() == text.tolist()


def test_pieces_cover_whole_words():
    import pyarrow as pa

    pieces = language_model.learn_pieces([b"nation", b"onion", b"aaaa"], np.array([5, 3, 2]))
    texts = ["Nation onion\n\nmotion", "", None, "é漢 " + "x" * 200, "aaaaa"]
    speller = language_model.Speller(pieces)
    for _, words, at, ids, edges in speller.read(pa.array(texts)):
        for i, text in enumerate(texts):
            own = ids[edges[i]: edges[i + 1]]
            assert own[-1] == language_model.SUBWORDS - 1 and at[i + 1] - at[i] == len((text or "").split()) + 1
            assert b"".join(pieces[j] for j in own[:-1]).decode() == "".join(f" {w}" for w in (text or "").lower().split())


def test_every_training_document_trains_the_model(spark):
    import pyarrow as pa

    texts = [(i, f"w{i} " * (i % 5)) for i in range(300)] + [(None, "no id"), (7, None)]
    speller = language_model.Speller(language_model.learn_pieces([b"w1"], [1]))
    model, seen = language_model.fit(spark.createDataFrame(texts, "doc_id long, text string"), speller)
    ids = [next(speller.read(pa.array([text], pa.string())))[3] for _, text in texts]
    assert seen == sum(map(len, ids))
    assert model.score(ids).sum() > language_model.Attention().score(ids).sum()


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1, 1), (3, 1, 1), (4, 0, 0), (5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        n = docs.count()
        rules = quality_rules.fit_on_labels(docs, labels).apply(docs)
        assert rules.count() == n and rules.where("text is null or trim(text) = ''").where("quality.kept").count() == 0
        for module in (toxicity, quality_votes):
            for own in (labels, labels.limit(0)):
                column = module.fit_on_labels(docs, own).column(F.col("text"))
                score = column["score"] if module is toxicity else column
                assert docs.select(score.alias("s")).where("s between 0 and 1").count() == n
        assert language_model.score_documents(docs).where("score <= 0").count() == n

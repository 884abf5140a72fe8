"""Every stage on made-up documents: ordinary ones, and one of each kind that a stage must drop."""

import random

import pytest

import corpus_pipeline as pipeline

TOPICS = ["river stone bridge water mill fish bank boat reed ferry", "engine valve piston fuel gear wheel brake pump shaft bolt"]
INSULTS = "vile scum idiot filth moron".split()


def text(seed, topic=0, n=120):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(TOPICS[topic].split()) + rnd.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items for :func:`docs`."""
    root = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, 0) for i in range(40)] + [(i, 0, 0) for i in range(40, 50)] + [(i, 1, 1) for i in range(50, 60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, text(900, n=30)), (2, None)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, text(i)) for i in range(40)] + [(i, "win cash now " * 3 + text(i, 1)) for i in range(40, 50)]
    rows += [(i, " ".join(w + " " + random.Random(i + j).choice(INSULTS) for j, w in enumerate(text(i).split()))) for i in range(50, 60)]
    rows += [(0, text(0)), (0, text(700)), (None, text(1)), (None, text(701)), (None, text(702) + " " + text(900, n=30)), (60, None), (61, "short")]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(i, t, "kept", i) for i, t in rows], "doc_id long, text string, quality string, `a.b` long").write.parquet(path)
    return spark.read.parquet(path)


def texts(df, docs):
    assert df.schema == docs.schema
    return sorted(r.text for r in df.collect() if r.text)


def test_quality_rules(spark, docs, folder):
    kept = texts(pipeline.keep_good(spark, docs, folder), docs)
    assert all(text(i) in kept for i in range(40)) and text(700) in kept
    assert "short" not in kept and not any(t.startswith("win cash") for t in kept)


def test_toxicity(spark, docs, folder):
    kept = texts(pipeline.drop_toxic(spark, docs, folder), docs)
    assert all(text(i) in kept for i in range(40)) and not any(f" {w} " in t for t in kept for w in INSULTS)


def test_near_duplicates(spark, docs, folder):
    kept = pipeline.keep_one_copy(spark, docs, folder)
    assert texts(kept, docs) == sorted({r.text for r in docs.collect() if r.text})
    assert [r.doc_id for r in kept.collect() if r.text == text(1)] == [1]


def test_benchmark_passages(spark, docs, folder):
    kept = texts(pipeline.drop_contaminated(spark, docs, folder), docs)
    assert len(kept) == docs.where("text is not null").count() - 1 and not any(text(900, n=30) in t for t in kept)


def test_tiny_corpora_and_none(spark, docs, folder):
    three = docs.where("doc_id in (1, 2, 3)")
    assert pipeline.keep_good(spark, three, folder).count() == 3
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "other"), (None, "x"), (None, "x"), (None, "y")]
    kept = pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d e f"), (3, "other"), (None, "x"), (None, "y")]

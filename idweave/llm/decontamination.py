"""Benchmark passages in training documents, found through a positional inverted index.

The index holds postings ``(term, doc_id, position)`` of the training tokens
that the test items' rarest terms need; they are counted over all documents
first.  A phrase is looked up from its rarest term: each posting, less the
term's offset in the phrase, gives a place where the phrase would start, and
the lists of the other terms must meet it there.  A posting therefore carries
the terms around it, so that the intersection needs no further shuffle.

Edited passages are found by proximity: enough of a phrase's terms lie around
one of them, in any order.  Such phrases are looked up from several of their
rarest terms, so many that an edit within the bound leaves one of them.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.text import ascii_lower, words
from idweave.session import cut_lineage, materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
CLOSE_TERMS = 8  # distinct terms of a phrase that make a passage close to it
BROADCAST_TERMS = 500_000
BROADCAST_ANCHORS = 100_000


def _terms(table: DataFrame, key: str) -> DataFrame:
    return table.select(F.col(key), words(ascii_lower(F.col("text")), SEPARATORS).alias("words"))


def _counted_terms(terms: DataFrame, most: int = BROADCAST_TERMS) -> tuple[DataFrame, bool]:
    """``terms``, written once, and whether they are few enough to be sent to every task."""
    terms, found = materialize(terms)
    few = found["rows"] <= most
    return (F.broadcast(terms) if few else terms), few


def phrases(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``(item_id, phrase)``: every run of ``length`` words of each item, once.

    An item of fewer words is one phrase; one without words has none.
    """
    terms = _terms(items, "item_id").where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return terms.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("phrase")).distinct()


def counted(phrase_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``(phrase, offset, term, n)``: the terms of each distinct phrase, and how often ``docs`` hold them; null for never."""
    distinct = phrase_rows.select("phrase").distinct()
    vocabulary, few = _counted_terms(distinct.select(F.explode("phrase").alias("term")).distinct())
    tokens = _terms(docs, "doc_id").select(F.explode("words").alias("term"))
    # A large vocabulary is not joined with single tokens: all terms are counted, and the last join picks.
    frequency = (tokens.join(vocabulary, "term") if few else tokens).groupBy("term").agg(F.count("*").alias("n"))
    return distinct.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(frequency, "term", "left").select(
        "phrase", "offset", "term", "n")


def _rarest(placed: DataFrame) -> DataFrame:
    by_phrase = placed.groupBy("phrase").agg(
        F.min(F.struct("n", "offset", "term")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("unseen"))
    return by_phrase.where("unseen = 0").select("phrase", "rarest.term", "rarest.offset")


def anchored(phrase_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``(phrase, term, offset)``: each distinct phrase with its term that is rarest in ``docs``.

    Ties go to the earliest place.  A phrase with a term that no document has
    cannot occur as it is, and is dropped.
    """
    return _rarest(counted(phrase_rows, docs))


def close_anchors(placed: DataFrame, min_shared: int = CLOSE_TERMS) -> DataFrame:
    """``(phrase, term)``: the rarest terms of each phrase of :func:`counted`, so many that any
    ``min_shared`` of its distinct terms include one.  Phrases of fewer distinct terms have none."""
    terms = placed.groupBy("phrase").agg(F.array_sort(F.collect_set(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    enough = terms.where(F.size("terms") >= min_shared)
    return enough.select("phrase", F.explode(F.slice("terms", F.lit(1), F.size("terms") - min_shared + 1)).alias("own")).where(
        "own.n > 0").select("phrase", "own.term")


def postings(docs: DataFrame, terms: DataFrame, reach: int = PHRASE_WORDS) -> DataFrame:
    """Postings ``(term, doc_id, position, around, first)`` of ``terms(term)`` in ``docs``.

    ``around`` holds the words up to ``reach - 1`` places away on either side,
    and ``first`` is the position of its first word.  Positions count from 0.
    """
    placed = _terms(docs, "doc_id").select("doc_id", "words", F.posexplode("words").alias("position", "term"))
    first = F.greatest(F.col("position") - (reach - 1), F.lit(0))
    return placed.join(terms, "term").select(
        "term", "doc_id", "position", F.slice("words", first + 1, F.col("position") - first + reach).alias("around"), first.alias("first"))


def exact_matches(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(doc_id, start, phrase)`` for every occurrence of an anchored phrase."""
    start = F.col("position") - F.col("offset")
    hit = index.join(anchors, "term").where(start >= F.col("first"))
    same = F.slice("around", start - F.col("first") + 1, F.size("phrase")) == F.col("phrase")
    return hit.where(same).select("doc_id", start.alias("start"), "phrase")


def proximity_matches(index: DataFrame, anchors: DataFrame, min_shared: int) -> DataFrame:
    """``(doc_id, position, phrase, n_shared)``: places of a phrase's anchors that have
    at least ``min_shared`` of the phrase's distinct terms around them, in any order."""
    shared = F.size(F.array_intersect("around", "phrase"))
    return index.join(anchors, "term").select("doc_id", "position", "phrase", shared.alias("n_shared")).where(F.col("n_shared") >= min_shared)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, item_ids, contaminated, close_item_ids``.

    ``n_hit`` counts the words inside any occurrence of an item's phrase, and
    ``item_ids`` are the items with one, sorted as text.  ``close_item_ids`` are
    the other items of which a phrase has ``CLOSE_TERMS`` distinct terms close
    together, such as an edited passage.  A null text has no words.  Rows that repeat a doc_id are reported once, with the words of the
    longest; rows with a null doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    owned = cut_lineage(phrases(items.select("item_id", "text").where(F.col("item_id").isNotNull())))
    placed = cut_lineage(counted(owned, docs))
    anchors = cut_lineage(_rarest(placed))
    terms, _ = _counted_terms(anchors.select("term").distinct())
    found = cut_lineage(exact_matches(postings(docs, terms), anchors).distinct())
    near, _ = _counted_terms(close_anchors(placed), BROADCAST_ANCHORS)
    near_terms, _ = _counted_terms(near.select("term").distinct())
    close = proximity_matches(postings(docs, near_terms), near, CLOSE_TERMS).select("doc_id", "phrase").distinct()
    # Occurrences in order of their start; each adds the words beyond the furthest end before it.
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select("doc_id", "start", (F.col("start") + F.size("phrase")).alias("end")).distinct()
    reached = F.greatest(F.coalesce(F.max("end").over(before), F.lit(0)), F.col("start"))
    hits = spans.select("doc_id", F.greatest(F.col("end") - reached, F.lit(0)).alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    named, close_named = (rows.select("doc_id", "phrase").distinct().join(owned, "phrase").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(name)) for rows, name in ((found, "item_ids"), (close, "near_ids")))
    none = F.array().cast("array<string>")
    sizes = _terms(docs, "doc_id").groupBy("doc_id").agg(F.max(F.size("words")).cast("long").alias("n_words"))
    return sizes.join(hits.join(named, "doc_id"), "doc_id", "left").join(close_named, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.array_except(F.coalesce("near_ids", none), F.coalesce("item_ids", none)).alias("close_item_ids"))

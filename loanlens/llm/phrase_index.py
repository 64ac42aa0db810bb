"""Benchmark passages in training documents, found by a positional inverted index.

The index lists where each word of the benchmark occurs in the training
texts. A passage is looked up by its rarest words: their lists, each shifted by
the word's place in the passage, are intersected to the starts at which all of
them fit. Only there the whole passage is compared with the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import document_key, written

# Java matches these classes many times faster than the equal negated ones.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ANY_CASE_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _windows(items: DataFrame, width: int) -> DataFrame:
    """``item_id`` and each ``phrase`` of ``width`` consecutive words; a shorter item is one phrase."""
    of = items.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    return of.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, width))).alias("phrase")).distinct()


def find_passages(documents: DataFrame, items: DataFrame, width: int = 10, rarest: int = 3) -> DataFrame:
    """Where ``items(item_id, text)`` occur in ``documents(doc_id, text)``.

    Returns for each document with a match its ``same`` (see ``document_key``), ``hits`` (the numbers of all
    words inside an occurring phrase, from 1), ``item_ids`` of these phrases and ``n_near``, the number of
    places where the rarest words of a phrase fit but another word differs.
    """
    windows = written(_windows(items, width), "passages")
    phrases = windows.select("phrase").distinct()
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()

    texts = documents.select(document_key().alias("same"), "text")
    every = texts.select("same", F.posexplode(words(F.col("text"))).alias("at", "term"))
    postings = written(every.join(terms, "term").select("term", "same", "at"), "postings")

    counts = terms.join(postings.groupBy("term").agg(F.count("*").alias("n")), "term", "left").fillna(0, "n")
    placed = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term")
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy("n", "offset"))
    rare = placed.withColumn("rank", rank).where(F.col("rank") <= rarest)
    rare = written(rare.select("term", "offset", "phrase", F.xxhash64("phrase").alias("id"), F.expr("shiftleft(1L, rank)").alias("bit")), "rare-terms")

    # The semi-join leaves out the long lists of common words before the lists move.
    fits = postings.join(rare.select("term").distinct(), "term", "left_semi").join(rare.select("term", "offset", "id", "bit"), "term")
    # A bit for each rare word, not a count: repeated rows list their words several times.
    fits = fits.where("at >= offset").groupBy("same", "id", (F.col("at") - F.col("offset")).alias("start"))
    fits = fits.agg(F.bit_or("bit").alias("bits"))
    phrases = rare.groupBy("id", "phrase").agg(F.bit_or("bit").alias("all"))
    starts = fits.join(phrases, "id").where("bits = all").select("same", F.struct("start", "phrase").alias("fit"))
    starts = starts.groupBy("same").agg(F.collect_list("fit").alias("fits"))

    # The text decides: each document meets all its possible starts in one row. Behind explode() the
    # words are cut once for a document, not once for each start.
    once = F.explode(F.array(words(F.col("text")))).alias("w")
    checked = texts.join(starts, "same").select("same", "fits", once)
    exact = F.filter("fits", lambda f: F.slice(F.col("w"), f["start"] + 1, F.size(f["phrase"])) == f["phrase"])
    checked = checked.select("same", F.size("fits").alias("n_fits"), exact.alias("found")).distinct()
    checked = written(checked, "passage-matches")

    inside = F.flatten(F.transform("found", lambda f: F.sequence(f["start"] + 1, f["start"] + F.size(f["phrase"]))))
    named = checked.select("same", F.explode(F.array_distinct(F.transform("found", lambda f: f["phrase"]))).alias("phrase"))
    named = named.join(windows, "phrase").groupBy("same").agg(F.collect_set("item_id").alias("item_ids"))
    hits = checked.select("same", F.array_distinct(inside).alias("hits"), (F.col("n_fits") - F.size("found")).alias("n_near"))
    return hits.join(named, "same", "left")


def contamination(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document lies inside benchmark passages of ``width`` words.

    An item with fewer words is one passage. Every row of ``documents`` is returned with ``n_words``, ``n_hit``
    (words inside any passage), ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids),
    ``contaminated`` and ``n_near`` (places where only the rarest words of a passage fit). Null and empty
    texts have no words. Repeated rows get equal results; an empty benchmark has no passages.
    """
    found = find_passages(documents, items, width).select(
        F.col("same").alias("of"), F.size("hits").alias("hit"), "item_ids", "n_near"
    )
    rows = documents.select(
        "doc_id",
        document_key().alias("same"),
        F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    joined = rows.join(found, F.col("same") == F.col("of"), "left")
    ids = F.array_sort(F.transform(F.coalesce("item_ids", F.array().cast("array<long>")), lambda i: i.cast("string")))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """Every document against every benchmark item."""
    return contamination(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))

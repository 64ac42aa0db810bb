"""Removal of lines that follow a template used in many documents.

Lines are parsed like log messages, by a tree of fixed depth: first by the
number of words, then by the leading words. Below, a template is what remains
of a line when its variable fields are left open: words with digits, and any
one quarter of the words behind the leading ones, or any single word of a short
line. A line whose template recurs in enough different texts is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import written

LEADING = 3
QUARTERS = 4
SHORTEST = 5


def _words(line: Column) -> Column:
    """The words of a line, those with digits replaced by a mark."""
    line = F.trim(line)
    marked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*+[0-9]\S*", "<*>")).otherwise(line)
    return F.split(marked, r"\s+")


def _templates(words: Column) -> Column:
    """Hashes of all templates of a line."""
    count, none = F.size(words), F.array().cast("array<long>")
    step = F.ceil((count - LEADING) / QUARTERS).cast("int")

    def without(label: Column, first: Column, last: Column) -> Column:
        """The template that leaves the words from ``first`` to ``last`` open."""
        return F.xxhash64(count, label, F.slice(words, F.lit(1), first - 1), F.slice(words, last + 1, count))

    quarters = [without(F.lit(q), LEADING + q * step + 1, LEADING + (q + 1) * step) for q in range(QUARTERS)]
    single = F.transform(F.sequence(F.lit(1), count), lambda at: without(F.lit(-2), at, at))
    # A short line has too few words to tell a template by when more than one is open, and the shortest can't spare any.
    opened = F.when(count >= LEADING + 2 * QUARTERS, F.array(*quarters)).when(count >= SHORTEST, single).otherwise(none)
    return F.concat(F.array(F.xxhash64(count, F.lit(-1), words)), opened)


def drop_template_lines(documents: DataFrame, least_texts: int = 8) -> DataFrame:
    """``doc_id``, the ``text`` without boilerplate lines, ``n_lines`` and ``n_dropped`` for every row.

    A line goes if one of its templates occurs in ``least_texts`` or more different texts; copies of a
    document count as one text, so that copying makes no line boilerplate. Blank lines stay. A null text
    stays null and has no lines. Repeated rows get equal results.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("same"), "text")
    lines = texts.select("same", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.trim("line") != "")
    # Exploding a single array keeps Spark from splitting the line anew for each use of its words.
    lines = lines.select("same", "at", F.explode(F.array(_words(F.col("line")))).alias("words"))
    lines = written(lines.select("same", "at", F.explode(_templates(F.col("words"))).alias("template")), "line-templates")
    often = lines.select("template", "same").distinct().groupBy("template").count().where(F.col("count") >= least_texts)
    dropped = lines.join(often.select("template"), "template").groupBy("same").agg(F.collect_set("at").alias("dropped"))
    joined = texts.join(dropped.withColumnRenamed("same", "of"), F.col("same") == F.col("of"), "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    every = F.split("text", "\n")
    kept = F.filter(every, lambda line, at: ~F.array_contains(gone, at))
    return joined.select(
        "doc_id",
        F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )


def documents_without_boilerplate(spark, sf_dir: str) -> DataFrame:
    """All documents without the lines that many of them share."""
    return drop_template_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))

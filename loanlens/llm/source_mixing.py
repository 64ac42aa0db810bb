"""Mixing of document sources to target weights by pivotal rounding.

A source's target, divided by its size, gives each of its documents the same
fractional number of copies. Pivotal rounding makes these whole: two
documents with fractional parts trade words, up or down by chance, until one
of them is whole; the other meets the next. The words taken from a source thus
stay at its target, and each document keeps its expected number of copies.

A document that holds much of its source's target has too few others to trade
with. Such large ones are decided first, each by chance, and the rest of the
target is spread over the others.

Groups of bounded size are rounded at once. Each leaves at most one document
with a fraction, and these meet in the next level of the tree.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import written

GROUP = 5_000
#: A document is large if it has more than these parts of its source's target and of its source.
LARGE_TARGET_SHARE, LARGE_SHARE = 100, 10_000
KEY = ["doc_id", "source", "size"]


def word_count(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size, weight)``.

    The targets share the sum of all sizes by weight. A target stops at
    ``most`` times the size of its source, and what is left over is shared
    again by weight until no target is above.
    """
    limit = most * F.col("source_size")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, F.lit(False)
    while True:
        free = F.when(~capped, F.col("weight"))
        weight, fixed = sizes.agg(F.sum(free), F.sum(F.when(capped, limit))).first()
        if not weight:
            break
        new_rate = (total - (fixed or 0.0)) / float(weight)
        if new_rate <= rate:
            break
        rate = new_rate
        capped = F.col("weight") * rate >= limit
    return sizes.withColumn("target", F.when(capped, limit).otherwise(F.col("weight") * rate).cast("double"))


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Trades words between documents with fractions until at most one is left."""
    group = group.sort_values(["place", "draw", "doc_id", "size"], ignore_index=True)
    copies, part = group["copies"].to_numpy(np.int64).copy(), group["part"].to_numpy(float).copy()
    words, draw = group["words"].to_numpy(float), group["draw"].to_numpy(float)
    held = -1
    for at in np.flatnonzero(part > 0).tolist():
        if held < 0:
            held = at
            continue
        up = min(words[held] * (1 - part[held]), words[at] * part[at])
        down = min(words[held] * part[held], words[at] * (1 - part[at]))
        moved = up if draw[at] * (up + down) < down else -down
        for one, change in ((held, moved), (at, -moved)):
            part[one] += change / words[one]
            if part[one] > 1 - 1e-9:
                copies[one], part[one] = copies[one] + 1, 0.0
            elif part[one] < 1e-9:
                part[one] = 0.0
        held = held if part[held] else at if part[at] else -1
    return group.assign(copies=copies, part=part)


def _decided(group: pd.DataFrame, most: float) -> pd.DataFrame:
    """Whole copies for the large documents of a source, the largest first.

    Each gets its share of what is left of the target, up or down by chance, but
    not so that the documents after it could no longer make up for it.
    """
    group = group.sort_values(["words", "draw", "doc_id"], ascending=False, ignore_index=True)
    left, size, copies = float(group["target"].iloc[0]), float(group["source_size"].iloc[0]), []
    for words, draw in zip(group["words"].tolist(), group["draw"].tolist(), strict=True):
        share = min(max(left / size, 0.0), most)
        size -= words
        choices = sorted({int(share), min(int(share) + 1, int(most))}, key=lambda n: (n > share) == (draw < share % 1), reverse=True)
        misses = [max(n * words - left, left - n * words - most * size, 0.0) for n in choices]
        copies.append(choices[misses.index(min(misses))])
        left -= copies[-1] * words
    return group.assign(copies=copies)


def mix_sources(documents: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 17) -> DataFrame:
    """The number of ``copies`` of each document that brings its source near its target.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words), ``weights`` has
    ``source`` and ``weight`` for every source. Returns one row for each distinct
    document with ``source_size``, ``target``, ``copies`` and ``rows`` (how often the
    document is repeated in the input; repeated rows share one decision).

    - No document gets more than ``most`` copies, rounded up.
    - Null is a source of its own; documents without words get no copy.
    - The draws are hashes of ``seed`` and the document, so reruns agree.
    """
    units = written(documents.select(*KEY).groupBy(*KEY).agg(F.count("*").alias("rows")), "mix-documents")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    same = sizes["source"].eqNullSafe(weights["source"])
    targets = written(source_targets(sizes.join(weights, same).drop(weights["source"]), most), "mix-targets")

    hashed = F.xxhash64(F.lit(seed), *KEY)
    units = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = units.select(
        *KEY, "rows", "source_size", "target", "units",
        (F.col("size") * F.col("rows")).cast("double").alias("words"),
        (F.pmod(hashed, F.lit(1 << 40)) / (1 << 40)).alias("draw"),
        F.shiftright(hashed, 40).alias("place"),
    )
    # At most LARGE_SHARE documents of a source are that large.
    large = (F.col("words") * LARGE_TARGET_SHARE > F.col("target")) & (F.col("words") * LARGE_SHARE > F.col("source_size"))
    first = units.where(large).withColumn("copies", F.lit(0).cast("long"))
    first = written(first.groupBy("source").applyInPandas(lambda group: _decided(group, most), first.schema), "mix-large")
    spent = first.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("copies") * F.col("words")).alias("spent"), F.sum("words").alias("gone"))
    units = units.where(~large).join(spent, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    left = F.greatest(F.col("target") - F.coalesce("spent", F.lit(0.0)), F.lit(0.0))
    wanted = F.coalesce(F.least(F.try_divide(left, F.col("source_size") - F.coalesce("gone", F.lit(0.0))), F.lit(most)), F.lit(0.0))
    whole = F.floor(F.col("wanted") + 1e-9)
    part = F.greatest(F.col("wanted") - whole, F.lit(0.0))
    units = units.withColumn("wanted", wanted).select(
        *KEY, "rows", "source_size", "target", "units",
        F.when(F.col("size") > 0, whole).otherwise(0).cast("long").alias("copies"),
        F.when((F.col("size") > 0) & (part > 1e-9), part).otherwise(0.0).alias("part"),
        "words", "draw", "place",
    )
    done, level = [first], 0
    while True:
        groups = F.greatest(F.ceil(F.col("units") / F.lit(GROUP) ** (level + 1)), F.lit(1))
        # The groups of a level are unions of those below, so that each level is a node of the tree.
        grouped = units.groupBy("source", F.pmod("place", groups).alias("group")).applyInPandas(
            lambda group: _rounded(group), units.schema
        )
        units = written(grouped, f"mix-level-{level}")
        done.append(units.where("part = 0"))
        units, level = units.where("part > 0"), level + 1
        if units.groupBy("source").count().where("count > 1").isEmpty():
            break
    # One document of a source may keep a fraction: the nearer number of copies stays closest to the target.
    done.append(units.withColumn("copies", F.col("copies") + (F.col("part") >= 0.5).cast("long")))
    result = [*KEY, "source_size", "target", "copies", "rows"]
    return reduce(DataFrame.unionByName, (part.select(*result) for part in done))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``weights`` in turn to the distinct sources by code point, null last."""
    distinct = sources.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    return distinct.select("source", F.array(*map(F.lit, weights))[F.pmod(place, F.lit(len(weights)))].alias("weight"))


def mixed_documents(documents: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, all columns kept."""
    sized = documents.withColumn("__size", word_count(F.col("text")))
    mix = mix_sources(sized.select("doc_id", "source", F.col("__size").alias("size")), weights, most)
    mix = mix.where("copies > 0").select(*(F.col(c).alias(f"__{c}_") for c in (*KEY, "copies")))
    same = (
        sized["doc_id"].eqNullSafe(mix["__doc_id_"]) & sized["source"].eqNullSafe(mix["__source_"]) & (sized["__size"] == mix["__size_"])
    )
    repeated = sized.join(mix, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies_"))))
    return repeated.select(*(documents.columns))


def corpus_mix(spark, sf_dir: str) -> DataFrame:
    """The mix of all documents, sources weighing 5, 2 and 1 in turn, for every row."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = written(sized, "sizes")
    mix = mix_sources(sized, repeating_weights(sized)).withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")

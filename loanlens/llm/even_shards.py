"""A uniform shuffle of rows into shards of exact size.

Rows lie in buckets by a hash. A communication matrix says how many rows each
bucket sends to each shard; it is drawn from the distribution that a uniformly
random permutation of all rows would give, so that the shards get their exact
sizes and every outcome stays equally likely. Each bucket is permuted locally
and dealt by its row of the matrix. Each shard then permutes what it received.

The matrix is drawn row by row without a central step: halving the buckets
again and again, one multivariate hypergeometric draw at each fork says how
much of every shard comes from the left half. The draws depend only on the
seed and the fork, so each bucket follows its own path and still agrees with
all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tables import written

BUCKET_ROWS = 1 << 16


def hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items taken from ``good`` and ``bad`` ones are good, for totals of any size.

    Every item is thought to have a random place in (0, 1), and the sample to be
    the first ones. The place of the middle good item follows a beta
    distribution, and a binomial number of bad items lies before it. That
    settles one half of the good items.
    """
    found = 0
    while good and sample:
        if sample == good + bad:
            return found + good
        middle = (good + 1) // 2
        place = draw.beta(middle, good - middle + 1)
        before = int(draw.binomial(bad, place))
        if middle + before <= sample:
            found, good, bad, sample = found + middle, good - middle, bad - before, sample - middle - before
        else:  # the middle good item is not in the sample, nor is any after it
            good, bad = middle - 1, before
            sample = min(sample, good + bad)
    return found


def shares(path: list[tuple[int, int]], bucket: int, sizes: list[int], seed: int) -> list[int]:
    """Rows that ``bucket`` sends to each shard; ``path`` has the rows in both halves at each fork, from the root."""
    for level, (left, right) in enumerate(path):
        fork = bucket >> (len(path) - level)
        draw = np.random.default_rng([seed, level, fork])
        lefts, total, sample = [], left + right, left
        for size in sizes:
            total -= size
            lefts.append(hypergeometric(draw, size, total, sample))
            sample -= lefts[-1]
        if bucket >> (len(path) - level - 1) & 1:
            sizes = [size - part for size, part in zip(sizes, lefts, strict=True)]
        else:
            sizes = lefts
    return sizes


def _communication_matrix(counts: DataFrame, levels: int, rows: int, shards: int, seed: int) -> DataFrame:
    """For each ``bucket`` the rows sent to each shard, from the number ``n`` of rows in each bucket."""
    forks = counts.select("n", "bucket", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
    fork = F.expr(f"shiftright(bucket, {levels} - level)")
    right = F.expr(f"shiftright(bucket, {levels} - level - 1) & 1") == 1
    halves = forks.groupBy("level", fork.alias("fork")).agg(
        F.sum(F.when(~right, F.col("n")).otherwise(0)).alias("left"), F.sum(F.when(right, F.col("n")).otherwise(0)).alias("right")
    )
    paths = forks.withColumn("fork", fork).join(halves, ["level", "fork"]).groupBy("bucket").agg(
        F.array_sort(F.collect_list(F.struct("level", "left", "right"))).alias("path")
    )
    sizes = [rows // shards + (shard < rows % shards) for shard in range(shards)]

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sent = [
                shares([(int(x["left"]), int(x["right"])) for x in path], int(bucket), sizes, seed)
                for bucket, path in zip(frame["bucket"], frame["path"], strict=True)
            ]
            yield pd.DataFrame({"bucket": frame["bucket"], "sent": sent})

    return paths.mapInPandas(draw, "bucket long, sent array<long>")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, without gaps from 0) to every row.

    Row counts of shards differ by one at most. The result depends on the rows
    and the seed, not on how the rows are partitioned. Rows equal in all
    columns are counted first and dealt like any others, so that they spread
    over all shards. Nulls are values like others; an empty table stays empty.
    Existing columns ``shard`` and ``slot`` are replaced. All columns travel
    with their row: pass keys alone and join the rest to the result if it is large.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    plain = rows.toDF(*(f"c{k}" for k in range(len(names))))  # no name can clash with those added here
    spans = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {BUCKET_ROWS}"))).alias("span")
    copies = plain.groupBy(*plain.columns).agg(F.count("*").alias("n")).select("*", spans)
    last = F.least(F.col("n") - 1, (F.col("span") + 1) * BUCKET_ROWS - 1)
    copies = copies.select(*plain.columns, F.explode(F.sequence(F.col("span") * BUCKET_ROWS, last)).alias("copy"))
    dealt = written(copies.withColumn("chance", F.xxhash64(F.lit(seed), *plain.columns, "copy")), "dealt-rows")

    total = dealt.count()
    levels = max((total // BUCKET_ROWS).bit_length(), 1)
    bucket = F.pmod("chance", F.lit(1 << levels)).alias("bucket")
    matrix = _communication_matrix(dealt.groupBy(bucket).agg(F.count("*").alias("n")), levels, total, shards, seed)
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda k: F.aggregate(F.slice("sent", F.lit(1), k), F.lit(0).cast("long"), lambda x, y: x + y))
    ties = ["chance", *plain.columns, "copy"]
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64(F.lit("deal"), "chance"), *ties))
    sent = dealt.select("*", bucket).withColumn("place", place).join(matrix.select("bucket", ends.alias("ends")), "bucket")
    shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
    sent = written(sent.select(*plain.columns, "copy", "chance", shard.alias("shard")), "sent-rows")

    # Within a shard rows are sorted by a new hash: by its high part into runs
    # of bounded length, whose counts give each run its first slot.
    again = F.xxhash64(F.lit("settle"), "chance")
    sent = sent.select("*", again.alias("again"), F.shiftright(again, 64 - levels).alias("run"))
    runs = sent.groupBy("shard", "run").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("again", *ties))
    settled = sent.withColumn("within", within).join(runs, ["shard", "run"])
    return settled.select(
        *(F.col(f"c{k}").alias(name) for k, name in enumerate(names)), "shard", (F.col("ahead") + F.col("within") - 1).alias("slot")
    )


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents, by id, size and checksum, in 24 shards of equal row counts."""
    text = F.encode("text", "UTF-8")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return shuffle_into_shards(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

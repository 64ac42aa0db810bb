"""Shared steps of the corpus operators: intermediate tables and task counts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import ensure_checkpoint_dir

# When set, Spark deletes the shuffle files of every query that ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The size of the batches of rows that Python functions get.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
FILTER_WORDS = 1 << 20


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Within it, the session has ``value`` for one of Spark's own settings."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the folder of ``spark.checkpoint.dir``, read back.

    The table cuts the lineage: a lost executor costs its running tasks, not
    the steps before. Each call makes a folder of its own. The shuffle files
    of ``df`` go as soon as the table stands, so that steps don't add up on disk.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with session_setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """A number for each ``doc_id`` and ``text``, never null: equal for repeated rows only."""
    return F.xxhash64("doc_id", "text")


def task_count(spark: SparkSession, total_bytes: float, task_bytes: int = 32 << 20) -> int:
    """Tasks for a shuffle: the session's number, or more where a task would hold over ``task_bytes``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions") or 1), math.ceil(total_bytes / task_bytes))


def id_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap that every id of ``nodes`` passes, and few others.

    It has 16 bits for each id up to ``FILTER_WORDS``; with more ids than that, more others pass.
    """
    words = min(FILTER_WORDS, max(64, 1 << (nodes.count() // 4).bit_length()))
    at = F.pmod(F.shiftright("node", 6), F.lit(words)).cast("int").alias("at")
    bits = nodes.groupBy(at).agg(F.expr("bit_or(shiftleft(1L, cast(pmod(node, 64) as int)))").alias("bits"))
    found = np.zeros(words, np.int64)
    rows = bits.toArrow()  # up to a million: no Python object for each
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def passes(ids: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """True for the ids that the bitmap ``listed`` lets through."""
    return (listed[(ids >> 6) % len(listed)] >> (ids & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

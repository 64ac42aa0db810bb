"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np

from loanlens.llm.tables import id_filter, passes, written


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    dealt = spark.range(1000).repartition(3, "id")
    table = written(dealt, "dealt")
    for _ in range(50):  # Spark deletes them in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert table.count() == dealt.count() == 1000


def test_every_listed_id_passes_the_filter(spark):
    listed = id_filter(spark.createDataFrame([(-7,), (3,), (1 << 40,)], "node long"))
    assert passes(np.array([-7, 3, 1 << 40]), listed).all()
    assert not passes(np.array([4, 5, 6]), listed).any()


def test_a_large_filter_takes_little_memory_to_collect(spark):
    ids = spark.range(300_000).selectExpr("64 * id as node")
    tracemalloc.start()
    try:
        listed = id_filter(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert passes(np.arange(300_000) * 64, listed).all()
    assert peak < 8 * listed.nbytes

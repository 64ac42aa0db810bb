"""Which buckets of the similarity join are compared member by member, and how much a task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import parity_join
from loanlens.llm.parity_join import _dealt, _mixed_keys
from loanlens.llm.tables import BATCH_BYTES, passes


def test_only_buckets_of_several_components_are_open(spark):
    settled, alone, mixed = 11 << 40 | 1000, 12 << 40 | 2000, 13 << 40 | 3000
    keys = {1: [settled, mixed], 2: [settled, alone], 3: [mixed]}
    sets = spark.createDataFrame([(n, bytearray(np.array(k, np.uint64).tobytes())) for n, k in keys.items()], "node long, keys binary")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "node long, component long")
    found = _mixed_keys(sets.repartition(3), labels, 4)
    assert passes(np.array([1000, 2000, 3000]), found).tolist() == [False, False, True]


def test_every_part_has_a_task_of_its_own(spark):
    tasks = _dealt(spark.range(64).select((F.col("id") % 16).alias("part")), 16).select("part", F.spark_partition_id().alias("task")).distinct()
    assert sorted(r.task for r in tasks.collect()) == list(range(16))


def test_python_gets_small_batches_during_the_join_alone(spark, monkeypatch):
    before, during = spark.conf.get(BATCH_BYTES), set()

    def written(df, name):
        during.add(spark.conf.get(BATCH_BYTES))
        return kept(df, name)

    kept = parity_join.written
    monkeypatch.setattr(parity_join, "written", written)
    text = " ".join(f"word{k}" for k in range(50))
    found = parity_join.similar_documents(spark.createDataFrame([(1, text), (2, text + " more"), (3, "other")], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert during == {"4m"}
    assert spark.conf.get(BATCH_BYTES) == before

"""Where built tables live: one directory per layer namespace.

A ``TableStore`` is a root directory on shared storage holding
tables by layer and name. Every write makes a new version in a folder of its own
and then a small record that names it; readers take the newest record. So
several jobs can write at once, a reader keeps the version it opened, and a
write that stopped part-way is never seen.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark setting that names the store root; defaults to the warehouse dir.
STORE_ROOT_CONF = "spark.loanlens.store.root"


@dataclass(frozen=True)
class TableStore:
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replaces ``layer.table`` with ``df`` and returns the written table.

        With ``partition_by`` the table is laid out in one folder per value,
        so readers filtering on it prune folders; it is read back with the
        original schema and column order.
        """
        version = uuid.uuid4().hex
        path = f"{self.path(layer, table)}/versions/{version}"
        if partition_by:
            # Rebalance on the partition columns first: adaptive execution then
            # sizes the write tasks, so each folder gets a few large files
            # instead of one small file per input task, and a hot value is split.
            df_out = df.hint("rebalance", *partition_by)
            writer = df_out.write.partitionBy(*partition_by)
        else:
            writer = df.write
        writer.parquet(path)
        record = df.sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
        record.coalesce(1).write.parquet(f"{self.path(layer, table)}/records/{version}")
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.current(spark, layer, table))

    def current(self, spark: SparkSession, layer: str, table: str) -> str:
        """The folder of the newest version."""
        records = spark.read.schema("version string, written_at timestamp").parquet(f"{self.path(layer, table)}/records/*")
        newest = records.orderBy(F.desc("written_at"), "version").first()
        return f"{self.path(layer, table)}/versions/{newest.version}"

    def try_read(self, spark: SparkSession, layer: str, table: str) -> DataFrame | None:
        try:
            return self.read(spark, layer, table)
        except AnalysisException:
            return None


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The store that holds tables built from ``source_dir``.

    Root: the ``spark.loanlens.store.root`` setting, else ``<warehouse>/loanlens``.
    On a cluster it must be storage that all machines share; a mounted ``file:``
    folder will do.
    Each source directory gets its own sub-root so builds of different
    inputs never overwrite each other.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loanlens"
    )
    norm = os.path.abspath(source_dir) if "://" not in source_dir else source_dir.rstrip("/")
    tag = os.path.basename(norm.rstrip("/")) or "source"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return TableStore(f"{root.rstrip('/')}/{tag}-{digest}")

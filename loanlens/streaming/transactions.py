"""Continuous cleaning of raw transactions into an append-only silver table.

The raw feed is read as a file stream with the declared schema; each
micro-batch goes through the same ``silver_transactions`` plan as the batch
build and is appended by the file sink. The checkpoint records which input
files were consumed and the sink's log records which batches were
committed, so a job stopped at any point and started again reflects every
input row exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens.plans.silver import silver_transactions
from loanlens.sources.schemas import SOURCE_SCHEMAS
from loanlens.sources.store import store_for

# Bounds each micro-batch when a large backlog of landed files is caught up.
MAX_FILES_PER_BATCH = 1000


def source_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a file stream with its declared schema.

    ``<table>.parquet`` may be a directory of ``*.parquet`` files (a landing
    folder that keeps receiving files) or a single file inside ``source_dir``.
    """
    path = os.path.join(source_dir, f"{table}.parquet")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)


def run_silver_transactions_stream(
    raw_stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Appends cleaned transactions to ``sink_path``; with ``available_now`` it stops when caught up.

    Returns the query, still running when ``available_now`` is false.
    """
    writer = (
        silver_transactions(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(sink_path)
    if available_now:
        query.awaitTermination()
    return query


def stream_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the streamed silver transactions table up to date and returns it."""
    store = store_for(spark, source_dir)
    sink = store.path("silver_stream", "silver_transactions")
    checkpoint = store.path("_checkpoints", "stream_silver_transactions")
    stream = source_stream(spark, source_dir, "raw_transactions", max_files_per_trigger=MAX_FILES_PER_BATCH)
    run_silver_transactions_stream(stream, sink, checkpoint)
    return spark.read.parquet(sink)

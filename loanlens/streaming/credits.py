"""Credits per hour and warehouse, maintained continuously from the metering feed.

A streaming aggregation keeps exact running sums per (UTC hour, warehouse)
in the state store, with no watermark: a row that arrives late or out of
order updates its hour instead of being dropped. Each micro-batch writes
the complete, rounded result table, so replaying a batch after a restart
rewrites the same table and every metering row is counted once. The state
holds one entry per hour and warehouse, which grows with time, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from loanlens.functions.exprs import hour_floor_utc
from loanlens.sources.store import store_for
from loanlens.streaming.transactions import MAX_FILES_PER_BATCH, source_stream


def hourly_credit_state(metering_stream: DataFrame) -> DataFrame:
    """Running exact credits and row counts per (hour, warehouse)."""
    return metering_stream.groupBy(hour_floor_utc("start_time").alias("hour"), "warehouse_name").agg(
        F.sum("credits_used").alias("__credits"), F.count(F.lit(1)).alias("queries_run")
    )


def _publish(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "hour",
            "warehouse_name",
            F.round("__credits", 4).cast("decimal(38,4)").alias("credits_used"),
            "queries_run",
        )
        result.write.mode("overwrite").parquet(sink_path)

    return write


def run_hourly_credits_stream(
    metering_stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        hourly_credit_state(metering_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_publish(sink_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_hourly_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the hourly credits table up to date from the metering feed and returns it."""
    store = store_for(spark, source_dir)
    sink = store.path("stream", "hourly_credits")
    checkpoint = store.path("_checkpoints", "stream_hourly_credits")
    stream = source_stream(spark, source_dir, "metering_history", max_files_per_trigger=MAX_FILES_PER_BATCH)
    run_hourly_credits_stream(stream, sink, checkpoint)
    return spark.read.parquet(sink).orderBy("hour", "warehouse_name")

"""Who uses the warehouses, and how busy they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def _by_hour(spans: DataFrame) -> DataFrame:
    """Cuts ``begin`` to ``end`` (microseconds) at full hours: one row for each piece, numbered by ``hour``."""
    hours = F.sequence(F.expr(f"begin div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))
    cut = spans.where("end > begin").withColumn("hour", F.explode(hours))
    return cut.withColumns({"from": F.greatest("begin", F.col("hour") * HOUR), "to": F.least("end", (F.col("hour") + 1) * HOUR)})


def credits_by_user(history: DataFrame, metering: DataFrame) -> DataFrame:
    """Credits and queries per warehouse and user, and the credits spent idle under a null user.

    The credits of a metered span are shared among the queries that ran within
    it on that warehouse, by the time each ran there. Queries and spans meet
    by warehouse and hour, so a warehouse that runs most queries is spread
    over its hours, and a long query costs one row for each hour it lasted.
    """
    queries = history.where("warehouse_name is not null").select(
        "warehouse_name", "user_name", "query_id", F.unix_micros("start_time").alias("begin"), F.unix_micros("end_time").alias("end")
    )
    # Spans of one warehouse name and time are shared alike, so they count as one.
    spans = metering.groupBy("warehouse_name", F.unix_micros("start_time").alias("begin"), F.unix_micros("end_time").alias("end"))
    spans = spans.agg(F.sum("credits_used").cast("double").alias("credits"))
    metered = _by_hour(spans).select("warehouse_name", "hour", F.struct("begin", "end").alias("span"), F.col("from").alias("low"), F.col("to").alias("high"))
    ran = F.least("to", "high") - F.greatest("from", "low")
    shared = _by_hour(queries).join(metered, ["warehouse_name", "hour"]).withColumn("ran", ran).where("ran > 0")

    per_user = shared.groupBy("warehouse_name", "span", "user_name").agg(F.sum("ran").alias("ran"))
    totals = per_user.groupBy("warehouse_name", "span").agg(F.sum("ran").alias("total"))
    priced = spans.select("warehouse_name", F.struct("begin", "end").alias("span"), "credits").join(totals, ["warehouse_name", "span"], "left")
    charged = per_user.join(priced, ["warehouse_name", "span"])
    charged = charged.groupBy("warehouse_name", "user_name").agg(F.sum(F.col("credits") * F.col("ran") / F.col("total")).alias("credits"))
    counted = shared.groupBy("warehouse_name", "user_name").agg(F.count_distinct("query_id").alias("queries"))
    same = counted["warehouse_name"].eqNullSafe(charged["warehouse_name"]) & counted["user_name"].eqNullSafe(charged["user_name"])
    users = charged.join(counted, same).select(charged["warehouse_name"], charged["user_name"], "queries", "credits")
    idle = priced.where("total is null").groupBy("warehouse_name").agg(F.sum("credits").alias("credits"))
    return users.unionByName(
        idle.select("warehouse_name", F.lit(None).cast("string").alias("user_name"), F.lit(0).cast("long").alias("queries"), "credits")
    )


def warehouse_utilisation(history: DataFrame, metering: DataFrame) -> DataFrame:
    """How many queries ran in each metered span, how many at once, and for how long any did.

    Queries and spans are cut at full hours and meet by warehouse and hour. A
    running count over the starts and ends within one hour then gives the
    peak and the busy time; the hours of a span are put together last. So the
    longest list that one task sorts is one warehouse's hour.
    """
    queries = history.select(
        "warehouse_name",
        (F.col("queued_overload_time") > 0).cast("int").alias("queued"),
        F.unix_micros("start_time").alias("begin"),
        F.unix_micros("end_time").alias("end"),
    )
    spans = metering.select(
        "warehouse_name", "warehouse_id", "start_time", F.unix_micros("start_time").alias("begin"), F.unix_micros("end_time").alias("end")
    )
    metered = _by_hour(spans).select(
        "warehouse_name", "hour", "warehouse_id", "start_time", F.col("begin").alias("opened"), F.col("from").alias("low"), F.col("to").alias("high")
    )
    ran = _by_hour(queries).join(metered, ["warehouse_name", "hour"])
    ran = ran.withColumns({"low": F.greatest("low", "from"), "high": F.least("high", "to")}).where("high > low")
    # A query counts where it first ran within the span.
    first = (F.col("low") == F.greatest("begin", "opened")).cast("int")
    changes = F.array(
        F.struct(F.col("low").alias("at"), F.lit(1).alias("step"), first.alias("queries"), (first * F.col("queued")).alias("queued")),
        F.struct(F.col("high").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("queries"), F.lit(0).alias("queued")),
    )
    span = ["warehouse_id", "start_time"]
    moments = ran.select(*span, "hour", F.inline(changes)).groupBy(*span, "hour", "at")
    moments = moments.agg(*(F.sum(name).alias(name) for name in ("step", "queries", "queued")))
    in_order = Window.partitionBy(*span, "hour").orderBy("at")
    moments = moments.withColumns({"running": F.sum("step").over(in_order), "next": F.lead("at").over(in_order)})
    busy = F.when(F.col("running") > 0, F.col("next") - F.col("at")).otherwise(0)
    found = moments.groupBy(*span).agg(
        F.sum("queries").alias("queries"),
        F.sum("queued").alias("queued_queries"),
        F.max("running").alias("peak_queries"),
        (F.sum(busy) / 1e6).alias("busy_seconds"),
    )
    figures = {"queries": "bigint", "queued_queries": "bigint", "peak_queries": "bigint", "busy_seconds": "double"}
    return metering.join(found, span, "left").select(
        "warehouse_id",
        "warehouse_name",
        "start_time",
        "end_time",
        "credits_used",
        *(F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in figures.items()),
    )

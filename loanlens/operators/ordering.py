"""Order-dependent computations without a single-partition window.

A window ordered over a whole table moves every row into one task. Here
the order column is cut into ranges at approximate quantiles, each range
is processed in its own task, and the per-range totals (a handful of
rows) are turned into offsets that are joined back. The result is exact;
only the range boundaries are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def _with_range(df: DataFrame, order_col: str, ranges: int) -> DataFrame:
    """Adds ``__range``: how many range boundaries lie below the row's value (monotone)."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.array_distinct(F.percentile_approx(F.col(order_col), probs, 1000))).scalar()
    # The value's position among the sorted distinct bounds plus itself, less
    # one, is the number of bounds strictly below it.
    value = F.col(order_col)
    position = F.array_position(F.sort_array(F.array_union(bounds, F.array(value))), value)
    return df.withColumn("__range", F.coalesce(position - 1, F.lit(0)).cast("int"))


def prefix_sum_before(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Adds ``out_col`` = sum of ``value_col`` over rows with a smaller ``order_col``.

    ``df`` must have one row per distinct ``order_col`` value (group first).
    """
    tagged = _with_range(df, order_col, ranges)
    totals = tagged.groupBy("__range").agg(F.sum(value_col).alias("__range_total"))
    # One row per range: a window over these few rows is cheap.
    offsets = totals.select(
        "__range",
        F.coalesce(
            F.sum("__range_total").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = Window.partitionBy("__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("__local", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
    joined = within.join(F.broadcast(offsets), "__range")
    return joined.withColumn(out_col, F.col("__offset") + F.col("__local")).drop("__range", "__offset", "__local")


def global_index(df: DataFrame, order_col: str, out_col: str = "index", ranges: int = DEFAULT_RANGES) -> DataFrame:
    """A gapless 1..n row number in ``order_col`` order (ties broken arbitrarily but stably per run)."""
    tagged = _with_range(df, order_col, ranges)
    counts = tagged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__range",
        F.coalesce(F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__offset"
        ),
    )
    local = Window.partitionBy("__range").orderBy(order_col)
    within = tagged.withColumn("__local", F.row_number().over(local))
    joined = within.join(F.broadcast(offsets), "__range")
    return joined.withColumn(out_col, F.col("__offset") + F.col("__local")).drop("__range", "__offset", "__local")

"""Column expressions shared by the whole library.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage codegen. Rounding is half away from zero on
exact decimal values: counts and money are cast to decimals before any
division, never to doubles, so 23 of 80 gives 28.8 rather than 28.7.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: ColumnOrName, bounds: Sequence[tuple[object, str]], default: str) -> Column:
    """Searched CASE over ascending upper bounds: the first ``value < bound`` wins.

    A NULL value matches no bound and falls to ``default``.
    """
    v = col(value)
    out: Column | None = None
    for bound, label in bounds:
        out = F.when(v < F.lit(bound), F.lit(label)) if out is None else out.when(v < F.lit(bound), F.lit(label))
    assert out is not None
    return out.otherwise(F.lit(default))


def as_count(c: ColumnOrName) -> Column:
    """A count or other integer as an exact decimal, ready for division."""
    return col(c).cast("decimal(20,0)")


def ratio_pct(
    num: ColumnOrName, den: ColumnOrName, scale: int = 1, precision: int = 4, counts: bool = True
) -> Column:
    """``num / den * 100`` rounded half away from zero, NULL when ``den`` is 0 or NULL.

    With ``counts`` both sides are integers and are cast to exact decimals;
    otherwise they must already be decimals. The division keeps at least 14
    decimals, so the final rounding sees the exact value for any real count.
    """
    n = as_count(num) if counts else col(num)
    d = as_count(den) if counts else col(den)
    q = F.try_divide(n * F.lit(100).cast("decimal(3,0)"), d)
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def mean_exact(value: ColumnOrName, scale: int, precision: int, sum_type: str = "decimal(20,0)") -> Column:
    """Aggregate mean of non-null values rounded half away from zero, as a decimal.

    ``sum / count`` is computed in decimals rather than through ``avg``
    (which stops at six decimals) so the rounding sees the exact mean.
    ``sum_type`` is the exact type of the sum: ``decimal(20,0)`` for
    integers, ``decimal(25,2)`` for money. NULL when there are no values.
    """
    v = col(value)
    q = F.try_divide(F.sum(v).cast(sum_type), F.count(v).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def ms_to_seconds(ms: ColumnOrName, scale: int = 2, precision: int = 20) -> Column:
    """Milliseconds as seconds, rounded half away from zero."""
    return F.round(col(ms).cast("decimal(20,0)") / F.lit(1000), scale).cast(f"decimal({precision},{scale})")


def mean_ms_to_seconds(ms: ColumnOrName, scale: int = 2, precision: int = 20) -> Column:
    """Aggregate: mean of a millisecond column, in seconds, rounded half away from zero."""
    total = F.sum(col(ms)).cast("decimal(20,0)")
    q = F.try_divide(total, (F.count(col(ms)) * F.lit(1000)).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def bytes_to_mb(b: ColumnOrName, scale: int, precision: int = 20) -> Column:
    """Bytes as MiB (bytes / 1024^2), rounded half away from zero."""
    return F.round(col(b).cast("decimal(20,0)") / F.lit(1048576).cast("decimal(7,0)"), scale).cast(
        f"decimal({precision},{scale})"
    )


def month_start(d: ColumnOrName) -> Column:
    """First day of the month, as a date (``trunc`` keeps the date type)."""
    return F.trunc(col(d), "month")


def hour_floor_utc(ts: ColumnOrName) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    secs = F.unix_seconds(col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def instant(value: datetime) -> Column:
    """A timestamp literal for an aware ``datetime`` (an instant)."""
    if value.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def months_between_index(d: ColumnOrName) -> Column:
    """Month position ``12 * year + month``: differences count calendar months."""
    c = col(d)
    return F.year(c) * 12 + F.month(c)


def compact_amount(x: ColumnOrName) -> Column:
    """Display form: 1 decimal with B, M or K from 1e9, 1e6, 1e3; else no decimals.

    Rounds half away from zero on the exact decimal before scaling down, so
    no intermediate rounding can move the shown digit.
    """
    v = col(x).cast("decimal(38,6)")
    return (
        F.when(v >= F.lit(1_000_000_000), F.concat(_scaled(v, 9), F.lit("B")))
        .when(v >= F.lit(1_000_000), F.concat(_scaled(v, 6), F.lit("M")))
        .when(v >= F.lit(1_000), F.concat(_scaled(v, 3), F.lit("K")))
        .otherwise(_fixed(v, 0))
    )


def _scaled(v: Column, power: int) -> Column:
    """``v / 10^power`` with one decimal, rounded half away from zero."""
    rounded = F.round(v, 1 - power)
    return (rounded / F.lit(10**power).cast(f"decimal({power + 1},0)")).cast("decimal(38,1)").cast("string")


def _fixed(v: Column, places: int) -> Column:
    """A decimal rounded half away from zero and printed with exactly ``places`` decimals."""
    return F.round(v, places).cast(f"decimal(38,{places})").cast("string")


def fixed_decimals(x: ColumnOrName, places: int) -> Column:
    """A number printed with exactly ``places`` decimals, half away from zero."""
    return _fixed(col(x).cast("decimal(38,12)"), places)


def whole_dollars(x: ColumnOrName) -> Column:
    """``$1,234,568`` for 1234567.50: rounded half away from zero, thousands separated."""
    rounded = F.round(col(x).cast("decimal(38,2)"), 0)
    return F.concat(F.lit("$"), F.format_number(rounded, 0))

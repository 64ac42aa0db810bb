"""SQL text fragments for the DuckDB reference queries that test this library.

DuckDB turns decimal division into doubles, so exact half-away-from-zero
rounding is written with integer arithmetic: for integers n and d,
``round(n / d, s) = sign * (2|n|·10^s + |d|) // (2|d|) / 10^s``.
"""

from __future__ import annotations


def round_ratio(num: str, den: str, scale: int, precision: int) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, NULL when ``den`` is 0.

    ``num`` and ``den`` must be integer-valued SQL expressions.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    p = 10**scale
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST("
        f"sign({n}) * sign({d}) * ((2 * abs({n}) * {p} + abs({d})) // (2 * abs({d}))) / {p}.0"
        f" AS DECIMAL({precision},{scale})) END)"
    )


def pct(num: str, den: str, scale: int = 1, precision: int = 4) -> str:
    """``num / den x 100`` for integer counts, rounded half away from zero."""
    return round_ratio(f"({num}) * 100", den, scale, precision)


def cents(money: str) -> str:
    """A ``decimal(_, 2)`` amount as integer cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"


def layers_query(select: str) -> str:
    """A reference query over the silver and gold tables, registered as views.

    ``select`` starts with ``SELECT`` or with ``, name AS (...)``.
    """
    return f"WITH {select.lstrip()[1:]}" if select.lstrip().startswith(",") else select

"""The metric layer: named metrics by named dimensions over the gold tables.

Three logical tables: ``loans`` (gold loan performance, key
application_id), ``customers`` (gold customer 360, key customer_id) and
``summary`` (gold portfolio summary, no key). One relationship: loans →
customers on customer_id. Each metric is aggregated at its own table's
grain; a loan metric may be cut by a customer dimension (the join is
many-to-one, so nothing is double counted), but a customer metric cut by a
loan dimension would count a customer once per loan and is refused. The
summary stands alone. Metrics of several tables are merged on their shared
dimensions after aggregation, with a NULL-safe full join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOANS, CUSTOMERS, SUMMARY = "loans", "customers", "summary"


@dataclass(frozen=True)
class Dimension:
    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Metric:
    table: str
    name: str
    expr: Callable[[], Column]
    description: str


DIMENSIONS: dict[str, Dimension] = {
    d.name: d
    for d in [
        Dimension(CUSTOMERS, "customer_id"),
        Dimension(CUSTOMERS, "industry"),
        Dimension(CUSTOMERS, "state"),
        Dimension(CUSTOMERS, "revenue_band"),
        Dimension(CUSTOMERS, "employee_band"),
        Dimension(CUSTOMERS, "customer_risk_category"),
        Dimension(CUSTOMERS, "business_name"),
        Dimension(LOANS, "application_id"),
        Dimension(LOANS, "customer_id"),
        Dimension(LOANS, "loan_product"),
        Dimension(LOANS, "risk_tier"),
        Dimension(LOANS, "application_date"),
        Dimension(SUMMARY, "application_month"),
        Dimension(SUMMARY, "industry"),
        Dimension(SUMMARY, "state"),
        Dimension(SUMMARY, "loan_product"),
    ]
}


def _mean(column: str) -> Column:
    """Mean of non-null values as a double, from the exact decimal sum."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def _delinquency_rate() -> Column:
    return F.try_divide(
        F.count_if(F.col("late_payment_count") > 0).cast("double") * F.lit(100.0), F.count("application_id")
    )


METRICS: dict[str, Metric] = {
    m.name: m
    for m in [
        Metric(LOANS, "total_portfolio_value", lambda: F.sum("loan_amount").cast("decimal(25,2)"), "Sum of loan amounts"),
        Metric(LOANS, "avg_loan_size", lambda: _mean("loan_amount"), "Mean loan amount"),
        Metric(LOANS, "total_loans", lambda: F.count("application_id"), "Number of loans"),
        Metric(LOANS, "overall_delinquency_rate", _delinquency_rate, "Percent of loans with a late payment"),
        Metric(LOANS, "avg_payment_health", lambda: F.avg("payment_health_score").cast("double"), "Mean payment health"),
        Metric(LOANS, "avg_repayment_ratio", lambda: _mean("repayment_ratio"), "Mean repayment ratio"),
        Metric(
            CUSTOMERS,
            "total_active_customers",
            lambda: F.count_distinct(F.when(F.col("total_loans") > 0, F.col("customer_id"))),
            "Customers holding at least one loan",
        ),
        Metric(CUSTOMERS, "total_exposure", lambda: F.sum("total_exposure").cast("decimal(35,2)"), "Sum of exposure"),
        Metric(
            CUSTOMERS,
            "avg_customer_health",
            lambda: F.avg("avg_payment_health").cast("double"),
            "Mean of customers' mean payment health",
        ),
        Metric(SUMMARY, "total_applications", lambda: F.sum("total_applications").cast("bigint"), "Applications"),
        Metric(SUMMARY, "total_approvals", lambda: F.sum("total_approvals").cast("bigint"), "Approvals"),
        Metric(
            SUMMARY,
            "avg_approval_rate",
            lambda: _mean("approval_rate"),
            "Unweighted mean of cell approval rates",
        ),
        Metric(SUMMARY, "total_loan_volume", lambda: F.sum("total_loan_amount").cast("decimal(35,2)"), "Loan volume"),
    ]
}


class MetricQueryError(ValueError):
    """A metric cannot be cut by the requested dimensions without double counting."""


def _resolve_dims(dimensions: Sequence[str]) -> list[Dimension]:
    out = []
    for name in dimensions:
        if name not in DIMENSIONS:
            raise MetricQueryError(f"unknown dimension {name!r}; use one of {sorted(DIMENSIONS)}")
        out.append(DIMENSIONS[name])
    return out


def _output_names(dims: list[Dimension]) -> dict[str, str]:
    counts: dict[str, int] = {}
    for d in dims:
        counts[d.column] = counts.get(d.column, 0) + 1
    return {d.name: d.column if counts[d.column] == 1 else f"{d.table}_{d.column}" for d in dims}


def _base_for(table: str, dims: list[Dimension], tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """The rows a table's metrics aggregate, with every requested dimension attached."""
    own = [d for d in dims if d.table == table]
    foreign = [d for d in dims if d.table != table]
    if table == LOANS:
        if any(d.table == SUMMARY for d in foreign):
            raise MetricQueryError("loan metrics cannot be cut by summary dimensions")
        base = tables[LOANS]
        cols = [F.col(d.column).alias(names[d.name]) for d in own]
        if foreign:
            cust = tables[CUSTOMERS].select(
                F.col("customer_id").alias("__cid"), *[F.col(d.column).alias(f"__{names[d.name]}") for d in foreign]
            )
            base = base.join(cust, base["customer_id"] == cust["__cid"], "left")
            cols += [F.col(f"__{names[d.name]}").alias(names[d.name]) for d in foreign]
        return base.select(*cols, *_inputs(LOANS, names))
    if foreign:
        raise MetricQueryError(
            f"{table} metrics can only be cut by {table} dimensions; got {[d.name for d in foreign]}"
        )
    return tables[table].select(*[F.col(d.column).alias(names[d.name]) for d in own], *_inputs(table, names))


def _inputs(table: str, names: dict[str, str]) -> list[str]:
    taken = set(names.values())
    return [c for c in _metric_inputs(table) if c not in taken]


def _metric_inputs(table: str) -> list[str]:
    return {
        LOANS: ["application_id", "loan_amount", "late_payment_count", "payment_health_score", "repayment_ratio"],
        CUSTOMERS: ["customer_id", "total_loans", "total_exposure", "avg_payment_health"],
        SUMMARY: ["total_applications", "total_approvals", "approval_rate", "total_loan_amount"],
    }[table]


def metric_query(
    tables: dict[str, DataFrame],
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    filters: dict[str, Column] | None = None,
) -> DataFrame:
    """Metrics by dimensions, each metric at its own table's grain.

    ``tables`` maps ``loans``, ``customers`` and ``summary`` to the gold
    tables. ``filters`` optionally restricts a table's rows before it is
    aggregated. Dimension columns keep their plain names unless two tables
    share one, then they are prefixed with the table name.
    """
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise MetricQueryError(f"unknown metrics {unknown}; use any of {sorted(METRICS)}")
    if not metrics:
        raise MetricQueryError("name at least one metric")
    dims = _resolve_dims(dimensions)
    names = _output_names(dims)
    dim_cols = [names[d.name] for d in dims]
    filtered = dict(tables)
    for table, predicate in (filters or {}).items():
        filtered[table] = filtered[table].where(predicate)

    per_table: list[DataFrame] = []
    for table in (LOANS, CUSTOMERS, SUMMARY):
        wanted = [METRICS[m] for m in metrics if METRICS[m].table == table]
        if not wanted:
            continue
        base = _base_for(table, dims, filtered, names)
        aggs = [m.expr().alias(m.name) for m in wanted]
        per_table.append(base.groupBy(*dim_cols).agg(*aggs) if dim_cols else base.agg(*aggs))

    def merge(left: DataFrame, right: DataFrame) -> DataFrame:
        if not dim_cols:
            # Both sides are one-row totals: attach the right one as a scalar subquery.
            packed = right.select(F.struct(*right.columns)).scalar()
            return left.select("*", *[packed[c].alias(c) for c in right.columns])
        cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in dim_cols])
        joined = left.join(right, cond, "full")
        keys = [F.coalesce(left[c], right[c]).alias(c) for c in dim_cols]
        rest = [left[c] for c in left.columns if c not in dim_cols] + [right[c] for c in right.columns if c not in dim_cols]
        return joined.select(*keys, *rest)

    result = reduce(merge, per_table)
    return result.select(*dim_cols, *[m for m in metrics])


LOAN_METRICS = [m.name for m in METRICS.values() if m.table == LOANS]
CUSTOMER_METRICS = [m.name for m in METRICS.values() if m.table == CUSTOMERS]
SUMMARY_METRICS = [m.name for m in METRICS.values() if m.table == SUMMARY]


def loan_metrics(tables: dict[str, DataFrame], dimensions: Sequence[str] = ("loans.loan_product", "loans.risk_tier")) -> DataFrame:
    """The six loan metrics, by product and risk tier unless told otherwise."""
    return metric_query(tables, LOAN_METRICS, dimensions)


def customer_metrics(tables: dict[str, DataFrame], dimensions: Sequence[str] = ("customers.industry", "customers.state")) -> DataFrame:
    """The three customer metrics, by industry and state unless told otherwise."""
    return metric_query(tables, CUSTOMER_METRICS, dimensions)


def portfolio_metrics(tables: dict[str, DataFrame], dimensions: Sequence[str] = ("summary.application_month",)) -> DataFrame:
    """The four summary metrics, by application month unless told otherwise."""
    return metric_query(tables, SUMMARY_METRICS, dimensions)

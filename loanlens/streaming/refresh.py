"""Keeps the six silver and gold tables current by merging newly arrived raw rows.

Tables are stored in parts. A part holds rows of one hash bucket of the table's
key, and a merge replaces only the buckets that its rows touch; all other
files stay as they are. The list of parts that make up the tables, with the
names of the merged batches, is one small table. It is replaced last, so that a
merge that stops half-way leaves everything as it was, and one that is
repeated changes nothing.

Changes are carried from table to table instead of being looked for:

* Applications and assessments are kept by application id, as either may arrive first.
* Payments are kept as sums per loan, to which a batch adds its own.
* What changed in loans and applications, new rows less old ones, is summed per
  customer and added to sums kept for each customer.
* The same difference, taken for customers that changed or whose applications
  did, moves the cells of the monthly summary. So a late customer's
  applications move from the cells without an industry to those of theirs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans import gold, silver
from loanlens.plans.layers import GOLD_TABLES, SILVER_TABLES, LendingLayers, build_layers
from loanlens.sources.raw import RawLending, read_raw_lending, source_path
from loanlens.sources.schemas import RAW_LENDING_TABLES, SOURCE_SCHEMAS
from loanlens.sources.store import TableStore, store_for

#: The stored column whose sum tells whether a table is complete.
CONTROL_COLUMNS = {
    "silver_loan_applications": "loan_amount",
    "silver_transactions": "amount",
    "gold_loan_performance": "total_repaid",
    "gold_customer_360": "total_repaid",
    "gold_portfolio_summary": "amount",
}
PAYMENT_SUMS = {
    "total_repaid": gold.MONEY_SUM,
    "total_interest_paid": gold.MONEY_SUM,
    "total_late_fees": gold.MONEY_SUM,
    "late_payment_count": "bigint",
    "repayment_count": "bigint",
}
STATE_SCHEMA = "kind string, name string, bucket int, folder string, rows bigint, total decimal(38,2)"


@dataclass(frozen=True)
class Part:
    """Rows of one bucket of a table, or all rows of a batch where ``bucket`` is null."""

    name: str
    bucket: int | None
    folder: str
    rows: int
    total: Decimal | None


@dataclass
class State:
    """Everything that a merge starts from: the live parts, the merged batches and the figures after each batch."""

    parts: list[Part] = field(default_factory=list)
    merged: set[str] = field(default_factory=set)
    report: list[tuple] = field(default_factory=list)  # batch, table, rows, control total


def _net(new: DataFrame, old: DataFrame, keys: list[str], sums: dict[str, str], *others: Column) -> DataFrame:
    """New sums less old ones, for the keys with a difference."""
    back = old.select(*(-F.col(c) if c in sums else F.lit(None).alias(c) if c not in keys else F.col(c) for c in old.columns)).toDF(*old.columns)
    changes = gold.add_up(new.unionByName(back), keys, sums, *others)
    return changes.where(reduce(lambda x, y: x | y, (F.col(c) != 0 for c in sums)))


class LayerRefresh:
    """The six derived tables in ``store`` and the merges that keep them current.

    One writer at a time. ``buckets`` is fixed by the first merge; by default
    it is the session's number of shuffle partitions, so that a bucket is
    about what one task handles.
    """

    def __init__(self, spark: SparkSession, store: TableStore, namespace: str = "refreshed", buckets: int | None = None):
        self.spark, self.store, self.namespace = spark, store, namespace
        self.wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        empty = RawLending(*(spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in RAW_LENDING_TABLES))
        layers = build_layers(empty)
        self.schemas = {name: layers.table(name).schema for name in layers.names()} | {
            "applications": empty.applications.schema,
            "assessments": empty.assessments.schema,
            "payments": gold.transaction_rollup(layers.silver_transactions).schema,
            "customer_loans": gold.customer_loan_sums(layers.gold_loan_performance).schema,
            "customer_months": gold.customer_months(layers.silver_loan_applications).schema,
        }
        # The summary is stored as sums, from which its means and rates follow.
        months = gold.customer_months(layers.silver_loan_applications)
        self.schemas["gold_portfolio_summary"] = gold.portfolio_cells(months, layers.silver_customers).schema

    def state(self) -> State:
        table = self.store.try_read(self.spark, self.namespace, "state")
        state = State()
        self.buckets = self.wanted
        # One row for each bucket of a table, merged file and batch.
        for row in table.collect() if table is not None else ():
            if row.kind == "part":
                state.parts.append(Part(row.name, row.bucket, row.folder, row.rows, row.total))
            elif row.kind == "merged":
                state.merged.add(row.name)
            elif row.kind == "report":
                state.report.append((row.bucket, row.name, row.rows, row.total))
            else:
                self.buckets = row.bucket
        return state

    def _commit(self, state: State) -> None:
        rows = [("buckets", None, self.buckets, None, None, None)]
        rows += [("part", p.name, p.bucket, p.folder, p.rows, p.total) for p in state.parts]
        rows += [("merged", name, None, None, None, None) for name in sorted(state.merged)]
        rows += [("report", name, batch, None, n, total) for batch, name, n, total in state.report]
        self.store.write(self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1), self.namespace, "state")

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _read(self, state: State, name: str, buckets: set[int] | None = None) -> DataFrame:
        live = [p for p in state.parts if p.name == name and (buckets is None or p.bucket in buckets)]
        schema = self.schemas[name]
        if not live:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.store.path(self.namespace, name))
        return reader.parquet(*(p.folder for p in live)).select(*schema.fieldNames())

    def _store(self, name: str, df: DataFrame, key: str) -> list[Part]:
        """Writes ``df`` as new parts: one for each bucket of ``key``, or one in all if laid out by month."""
        folder = f"{self.store.path(self.namespace, name)}/part={uuid.uuid4().hex}"
        total = F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        figures = F.count("*").alias("rows"), total.alias("total")
        if key == "transaction_month":
            df.hint("rebalance", key).write.partitionBy(key).parquet(folder)
            row = self.spark.read.schema(df.schema).parquet(folder).agg(*figures).first()
            return [Part(name, None, folder, row.rows, row.total)] if row.rows else []
        df = df.withColumn("__bucket", self._bucket(key))
        df.hint("rebalance", "__bucket").write.partitionBy("__bucket").parquet(folder)
        rows = self.spark.read.schema(df.schema).parquet(folder).groupBy("__bucket").agg(*figures).collect()  # one for each bucket
        return [Part(name, row["__bucket"], f"{folder}/__bucket={row['__bucket']}", row.rows, row.total) for row in rows]

    def _write(self, state: State, *tables: tuple[str, DataFrame, str, set[int]]) -> None:
        """Stores tables side by side. Each takes the place of the given buckets; without any, rows are added."""
        with ThreadPoolExecutor(len(tables)) as pool:
            stored = list(pool.map(lambda table: self._store(*table[:3]), tables))
        for (name, _, _, replaced), new in zip(tables, stored, strict=True):
            state.parts = [p for p in state.parts if p.name != name or p.bucket not in replaced] + new

    def _touched(self, **keys: DataFrame | None) -> dict[str, set[int]]:
        """The buckets of the first column of each frame: at most ``buckets`` rows for each."""
        found = [df.select(F.lit(name).alias("name"), self._bucket(df.columns[0]).alias("bucket")) for name, df in keys.items()]
        rows = reduce(DataFrame.union, found).distinct().collect()
        return {name: {row.bucket for row in rows if row.name == name} for name in keys}

    def merge(self, raw: RawLending, names: Iterable[str]) -> bool:
        """Merges raw rows into all tables, unless each of ``names`` was merged before.

        ``names`` tell where the rows come from, such as files. False when
        nothing was to be done.
        """
        names, state = set(names), self.state()
        if names <= state.merged:
            return False
        self._merge_rows(state, raw)
        state.merged |= names
        batch = max((row[0] for row in state.report), default=0) + 1
        for name in (*SILVER_TABLES, *GOLD_TABLES):
            own = [p for p in state.parts if p.name == name]
            total = sum((p.total or Decimal(0) for p in own), Decimal(0)) if name in CONTROL_COLUMNS else None
            state.report.append((batch, name, sum(p.rows for p in own), total))
        self._commit(state)
        return True

    def _merge_rows(self, state: State, raw: RawLending) -> None:
        before = State(parts=list(state.parts))
        applications = raw.applications.where(F.col("status") != "Withdrawn")
        transactions = silver.silver_transactions(raw.transactions)
        touched = self._touched(
            applications=applications.select("application_id").union(raw.assessments.select("application_id")),
            payments=transactions.where("loan_id is not null").select("loan_id"),
            customers=raw.customers.select("customer_id"),
        )
        loan_buckets = touched["applications"] | touched["payments"]

        # The stored row of a customer competes with the new ones as a version of its own.
        known = self._read(before, "silver_customers", touched["customers"]).select(*silver.CUSTOMER_COLUMNS)
        customers = silver.silver_customers(known.unionByName(raw.customers.select(*silver.CUSTOMER_COLUMNS)))
        latest = F.max("last_payment_date").alias("last_payment_date")
        payments = self._read(before, "payments", touched["payments"]).unionByName(gold.transaction_rollup(transactions))
        self._write(
            state,
            ("applications", applications, "application_id", set()),
            ("assessments", raw.assessments, "application_id", set()),
            ("silver_transactions", transactions, "transaction_month", set()),
            ("payments", gold.add_up(payments, ["loan_id"], PAYMENT_SUMS, latest), "loan_id", touched["payments"]),
            ("silver_customers", customers, "customer_id", touched["customers"]),
        )

        # Loans: applications meet the assessments and payments known by now.
        inputs = (self._read(state, name, touched["applications"]) for name in ("applications", "assessments"))
        assessed = silver.silver_loan_applications(*inputs)
        self._write(state, ("silver_loan_applications", assessed, "application_id", touched["applications"]))
        inputs = (self._read(state, name, loan_buckets) for name in ("silver_loan_applications", "payments"))
        loans = gold.loan_performance_from_rollup(*inputs)
        self._write(state, ("gold_loan_performance", loans, "application_id", loan_buckets))

        # Customers: what changed in their loans and applications is added to their sums.
        latest = F.max("last_activity_date").alias("last_activity_date")
        loans = (gold.customer_loan_sums(self._read(s, "gold_loan_performance", loan_buckets)) for s in (state, before))
        months = (gold.customer_months(self._read(s, "silver_loan_applications", touched["applications"])) for s in (state, before))
        changes = State()
        self._write(
            changes,
            ("customer_loans", _net(*loans, ["customer_id"], gold.CUSTOMER_LOAN_SUMS, latest), "customer_id", set()),
            ("customer_months", _net(*months, gold.CUSTOMER_MONTH_KEYS, gold.APPLICATION_SUMS), "customer_id", set()),
        )
        for name in ("customer_loans", "customer_months"):
            touched[name] = {part.bucket for part in changes.parts if part.name == name}
        loans, months = (
            self._read(before, name, touched[name]).unionByName(self._read(changes, name)) for name in ("customer_loans", "customer_months")
        )
        loans = gold.add_up(loans, ["customer_id"], gold.CUSTOMER_LOAN_SUMS, latest)
        months = gold.add_up(months, gold.CUSTOMER_MONTH_KEYS, gold.APPLICATION_SUMS).where("apps > 0")
        self._write(
            state,
            ("customer_loans", loans, "customer_id", touched["customer_loans"]),
            ("customer_months", months, "customer_id", touched["customer_months"]),
        )

        buckets = touched["customers"] | touched["customer_loans"]
        inputs = (self._read(state, name, buckets) for name in ("silver_customers", "customer_loans"))
        whole = gold.customer_360_from_sums(*inputs)
        # The summary has no more rows than months and lookup values allow, so it is stored whole.
        moved = touched["customers"] | touched["customer_months"]
        cells = (
            gold.portfolio_cells(self._read(s, "customer_months", moved), self._read(s, "silver_customers", moved))
            for s in (state, before)
        )
        cells = self._read(before, "gold_portfolio_summary").unionByName(_net(*cells, gold.PORTFOLIO_KEYS, gold.PORTFOLIO_SUMS))
        cells = gold.add_up(cells, gold.PORTFOLIO_KEYS, gold.PORTFOLIO_SUMS).where("apps > 0")
        self._write(
            state,
            ("gold_customer_360", whole, "customer_id", buckets),
            ("gold_portfolio_summary", cells, "application_month", set(range(self.buckets))),
        )

    def layers(self) -> LendingLayers:
        """The tables after the last merge. A reader keeps what it opened, whatever is merged later."""
        state = self.state()
        tables = {name: self._read(state, name) for name in (*SILVER_TABLES, *GOLD_TABLES)}
        tables["gold_portfolio_summary"] = gold.summary_from_cells(tables["gold_portfolio_summary"])
        return LendingLayers(**tables)

    def report(self) -> DataFrame:
        """Rows and control total of every table after each merge."""
        rows = [(batch, name.split("_")[0], name, n, total) for batch, name, n, total in self.state().report]
        return self.spark.createDataFrame(rows, "batch int, layer string, table_name string, rows bigint, control_total decimal(38,2)")


def created_between(low: datetime | None, high: datetime | None) -> Column:
    """Rows loaded from ``low`` on and before ``high``; those without a time belong to the first range."""
    created = F.col("created_at")
    if low is None:
        return F.lit(True) if high is None else created.isNull() | (created < F.lit(high))
    return created >= F.lit(low) if high is None else (created >= F.lit(low)) & (created < F.lit(high))


DEFAULT_BOUNDS = (datetime(2024, 4, 1), datetime(2024, 5, 1), datetime(2024, 6, 1))


def refresh(spark: SparkSession, source_dir: str, bounds: Sequence[datetime] = DEFAULT_BOUNDS) -> LayerRefresh:
    """Merges all raw rows that were not merged yet, in batches by load time.

    Only files that a batch has not seen are read for it, so that later files
    cost what they hold. Merged files must stay as they were: when one is
    changed or removed, its rows can't be told apart any more and the tables
    are built anew.
    """
    tag = ",".join(bound.isoformat() for bound in bounds)
    tables = LayerRefresh(spark, store_for(spark, source_dir), f"refreshed-{uuid.uuid5(uuid.NAMESPACE_URL, tag).hex[:8]}")
    read_raw_lending(spark, source_dir)  # fails on files with other columns
    files = {}
    for table in RAW_LENDING_TABLES:
        listed = spark.read.format("binaryFile").load(source_path(source_dir, table))
        for row in listed.select("path", F.concat_ws(" ", "path", "length", "modificationTime").alias("version")).collect():
            files[row.version] = (table, row.path)
    edges = [None, *bounds, None]
    ranges = {f"{low} to {high}: ": created_between(low, high) for low, high in zip(edges[:-1], edges[1:], strict=True)}
    merged = tables.state().merged
    if any(name.split(": ", 1)[1] not in files for name in merged):
        tables._commit(State())
        merged = set()
    for title, rows in ranges.items():
        new = [version for version in files if title + version not in merged]
        if not new:
            continue
        paths = {table: [files[v][1] for v in new if files[v][0] == table] for table in RAW_LENDING_TABLES}
        raw = RawLending(
            *(
                (spark.read.schema(SOURCE_SCHEMAS[t]).parquet(*paths[t]) if paths[t] else spark.createDataFrame([], SOURCE_SCHEMAS[t])).where(rows)
                for t in RAW_LENDING_TABLES
            )
        )
        tables.merge(raw, (title + version for version in new))
    return tables


def refresh_lending_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the six tables up to date and reports their rows and control totals after each merged batch."""
    return refresh(spark, source_dir).report()


def upsert_loan_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan performance, kept current by merging new transactions instead of rebuilding it."""
    return refresh(spark, source_dir).layers().gold_loan_performance

"""Build jobs: load raw tables, build and publish the silver and gold layers.

Every job takes the Spark session and the directory holding the source
tables, writes what it owns into the layered table store (replacing any
earlier version whole) and returns the written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import generate, quality, validation
from loanlens.plans.layers import (
    GOLD_TABLES,
    PARTITIONING,
    SILVER_TABLES,
    build_layers,
    forget_shared_layers,
    invalidate_manifest,
    publish_layers,
    remember_layers,
    shared_layers,
    source_fingerprint,
    write_manifest,
)
from loanlens.sources.raw import read_raw_lending, read_source
from loanlens.sources.schemas import RAW_LENDING_TABLES
from loanlens.sources.store import store_for
from loanlens.streaming.refresh import refresh


def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads the four raw files with their declared schemas into typed raw tables.

    Nothing is cleaned: every row is written as read. A file whose columns
    do not carry the declared types fails the load. Returns the rows per
    written table.
    """
    store = store_for(spark, source_dir)
    written = [(name, store.write(read_source(spark, source_dir, name), "raw", name)) for name in RAW_LENDING_TABLES]
    counts = quality.row_counts([("raw", name, df) for name, df in written])
    return counts.select("table_name", "rows")


def validate_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts the raw rows that break each rule of the data dictionary.

    The failing rows of each table are written to the ``quarantine`` layer,
    each once and with all rules that it breaks. The raw tables stay as they are.
    """
    store = store_for(spark, source_dir)
    failing = validation.failing_rows(read_raw_lending(spark, source_dir))
    return validation.failures_per_rule({table: store.write(rows, "quarantine", table) for table, rows in failing.items()})


def generate_raw_tables(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Writes seeded raw tables as large as those of ``source_dir`` to a new folder and reports their make-up."""
    customers = read_source(spark, source_dir, "raw_customers").select("customer_id").distinct().count()
    folder = store_for(spark, source_dir).path("generated", uuid.uuid4().hex)
    return generate.make_up(generate.generate_raw_tables(spark, folder, max(-(-customers // 100), 1) * 100, seed))


def _write_one(spark: SparkSession, source_dir: str, layer: str, name: str) -> DataFrame:
    layers = build_layers(read_raw_lending(spark, source_dir))
    # The session's shared build may be reading the published files that
    # are about to be replaced; it is rebuilt on next use, and the published
    # build stops counting as current until the next full publish.
    forget_shared_layers(spark, source_dir)
    store = store_for(spark, source_dir)
    invalidate_manifest(spark, store)
    return store.write(layers.table(name), layer, name, PARTITIONING.get(name))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the silver customers table (one current row per valid customer)."""
    return _write_one(spark, source_dir, "silver", "silver_customers")


def silver_loan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns silver loan applications (not withdrawn, with assessments)."""
    return _write_one(spark, source_dir, "silver", "silver_loan_applications")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns silver transactions (not failed, positive amounts)."""
    return _write_one(spark, source_dir, "silver", "silver_transactions")


def gold_loan_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns gold loan performance (one row per approved loan row)."""
    return _write_one(spark, source_dir, "gold", "gold_loan_performance")


def gold_customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns gold customer 360 (one row per clean customer)."""
    return _write_one(spark, source_dir, "gold", "gold_customer_360")


def gold_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the gold monthly portfolio summary."""
    return _write_one(spark, source_dir, "gold", "gold_portfolio_summary")


def publish_lending_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds all six derived tables and publishes them, silver before gold.

    Each table replaces its earlier version whole, so a second run, or a
    run restarted after a stop, leaves the same six tables. Returns the
    row count of every written table.
    """
    forget_shared_layers(spark, source_dir)
    store = store_for(spark, source_dir)
    invalidate_manifest(spark, store)
    # Fingerprint of the raw files as they are before the build: one row per raw table.
    recorded = spark.createDataFrame(
        sorted(source_fingerprint(spark, source_dir).collect()),
        "table_name string, files bigint, digest decimal(38,0), rules string",
    )
    written = publish_layers(read_raw_lending(spark, source_dir), store)
    write_manifest(store, recorded)
    # Later reports, in this session or a new one, read the published tables.
    remember_layers(spark, source_dir, written)
    tables = [("silver", n, written.table(n)) for n in SILVER_TABLES]
    tables += [("gold", n, written.table(n)) for n in GOLD_TABLES]
    return quality.row_counts(tables)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the four raw and six derived tables, to verify a build."""
    raw = read_raw_lending(spark, source_dir, verify=False)
    layers = shared_layers(spark, source_dir)
    tables = [
        ("raw", "raw_customers", raw.customers),
        ("raw", "raw_loan_applications", raw.applications),
        ("raw", "raw_risk_assessments", raw.assessments),
        ("raw", "raw_transactions", raw.transactions),
    ]
    tables += [("silver", n, layers.table(n)) for n in SILVER_TABLES]
    tables += [("gold", n, layers.table(n)) for n in GOLD_TABLES]
    return quality.row_counts(tables)


def filter_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows cleaning removed from customers, applications and transactions."""
    raw = read_raw_lending(spark, source_dir, verify=False)
    layers = shared_layers(spark, source_dir)
    return quality.filter_reconciliation(
        {
            "raw_customers": raw.customers,
            "raw_loan_applications": raw.applications,
            "raw_transactions": raw.transactions,
        },
        {n: layers.table(n) for n in SILVER_TABLES},
    )


def build_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares the full build with the tables kept current by merges, table by table.

    A batch that a merge missed or took twice shows as a mismatch.
    """
    full, merged = shared_layers(spark, source_dir), refresh(spark, source_dir).layers()
    names = (*SILVER_TABLES, *GOLD_TABLES)
    return quality.build_parity({n: full.table(n) for n in names}, {n: merged.table(n) for n in names})

"""The silver and gold layers as one build, and publishing them.

``build_layers`` returns six lazy DataFrames defined from the raw tables.
``shared_layers`` memoises one build per Spark session and source
directory and cuts its lineage with reliable checkpoints, so the many
reports that read the gold tables reuse one materialised copy instead of
rescanning the raw transactions, and a lost executor re-reads checkpoint
files rather than recomputing the whole pipeline.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans import gold, silver
from loanlens.session import application_id, ensure_checkpoint_dir
from loanlens.sources.raw import RawLending, read_raw_lending, source_path
from loanlens.sources.schemas import RAW_LENDING_TABLES, SOURCE_SCHEMAS
from loanlens.sources.store import TableStore, store_for

SILVER_TABLES = ("silver_customers", "silver_loan_applications", "silver_transactions")
GOLD_TABLES = ("gold_loan_performance", "gold_customer_360", "gold_portfolio_summary")

# Published layout: the transaction feed, by far the largest table, is
# partitioned by month so month-range readers prune whole folders.
PARTITIONING: dict[str, list[str]] = {"silver_transactions": ["transaction_month"]}

# Version of the layer rules; a published build made under other rules is not reused.
BUILD_RULES = "layers-1"
MANIFEST = ("_build", "manifest")


@dataclass(frozen=True)
class LendingLayers:
    silver_customers: DataFrame
    silver_loan_applications: DataFrame
    silver_transactions: DataFrame
    gold_loan_performance: DataFrame
    gold_customer_360: DataFrame
    gold_portfolio_summary: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]


def build_layers(raw: RawLending) -> LendingLayers:
    """The six derived tables as lazy plans over the raw tables."""
    customers = silver.silver_customers(raw.customers)
    apps = silver.silver_loan_applications(raw.applications, raw.assessments)
    txns = silver.silver_transactions(raw.transactions)
    loans = gold.gold_loan_performance(apps, txns)
    return LendingLayers(
        silver_customers=customers,
        silver_loan_applications=apps,
        silver_transactions=txns,
        gold_loan_performance=loans,
        gold_customer_360=gold.gold_customer_360(customers, loans),
        gold_portfolio_summary=gold.gold_portfolio_summary(apps, customers),
    )


def _materialise(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def materialised_layers(raw: RawLending) -> LendingLayers:
    """A build whose reused tables are checkpointed.

    Silver customers and applications feed three gold tables, and the gold
    tables feed every report, so those five are checkpointed in dependency
    order. Silver transactions, the largest table, is read once by the loan
    rollup and otherwise stays a lazy filter over the raw scan.
    """
    customers = _materialise(silver.silver_customers(raw.customers))
    apps = _materialise(silver.silver_loan_applications(raw.applications, raw.assessments))
    txns = silver.silver_transactions(raw.transactions)
    loans = _materialise(gold.gold_loan_performance(apps, txns))
    return LendingLayers(
        silver_customers=customers,
        silver_loan_applications=apps,
        silver_transactions=txns,
        gold_loan_performance=loans,
        gold_customer_360=_materialise(gold.gold_customer_360(customers, loans)),
        gold_portfolio_summary=_materialise(gold.gold_portfolio_summary(apps, customers)),
    )


_LOCK = threading.Lock()
_SHARED: dict[tuple[str, str], tuple[frozenset, LendingLayers]] = {}


def _session_key(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    return (f"{application_id(spark)}/{id(spark)}", source_dir)


def shared_layers(spark: SparkSession, source_dir: str) -> LendingLayers:
    """The build for ``source_dir`` that reports read, made once for each state of the raw files.

    Published tables are reused when their manifest matches the current raw
    files and rules; otherwise the layers are built from the raw tables and
    checkpointed.
    """
    key = _session_key(spark, source_dir)
    with _LOCK:
        files = frozenset(_fingerprint_rows(source_fingerprint(spark, source_dir)))
        built_from, layers = _SHARED.get(key, (None, None))
        if layers is None or built_from != files:
            store = store_for(spark, source_dir)
            layers = published_if_current(spark, source_dir, store)
            if layers is None:
                ensure_checkpoint_dir(spark)
                layers = materialised_layers(read_raw_lending(spark, source_dir))
            _SHARED[key] = (files, layers)
        return layers


def source_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: file count and an order-free hash of (path, size, modification time).

    Moves one row per table to the caller.
    """
    paths = [source_path(source_dir, table) for table in RAW_LENDING_TABLES]
    # The listing gives path, length and time; without "content" no file is opened.
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    table = F.regexp_extract("path", rf"({'|'.join(RAW_LENDING_TABLES)})\.parquet", 1)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return files.groupBy(table.alias("table_name")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(digest).cast("decimal(38,0)").alias("digest"), F.lit(BUILD_RULES).alias("rules")
    )


def _fingerprint_rows(df: DataFrame) -> set[tuple]:
    # One row per raw table: four rows at most.
    return {tuple(r) for r in df.select("table_name", "files", "digest", "rules").collect()}


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A name for the present state of the raw files; it changes when any file does."""
    rows = sorted(_fingerprint_rows(source_fingerprint(spark, source_dir)))
    return hashlib.sha1(repr(rows).encode()).hexdigest()[:12]


def published_if_current(spark: SparkSession, source_dir: str, store: TableStore) -> LendingLayers | None:
    """The published tables, when their manifest matches the current raw files and rules."""
    manifest = store.try_read(spark, *MANIFEST)
    if manifest is None:
        return None
    recorded = _fingerprint_rows(manifest)
    if not recorded or recorded != _fingerprint_rows(source_fingerprint(spark, source_dir)):
        return None
    # The lazy build gives each table's schema and column order; reading
    # with it keeps partition columns in place and their types exact.
    expected = build_layers(read_raw_lending(spark, source_dir, verify=False))
    tables = {}
    for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        for name in names:
            if store.try_read(spark, layer, name) is None:
                return None
            schema = expected.table(name).schema
            tables[name] = spark.read.schema(schema).parquet(store.current(spark, layer, name)).select(*schema.fieldNames())
    return LendingLayers(**tables)


def write_manifest(store: TableStore, fingerprint: DataFrame) -> None:
    """Records which raw files and rules the published tables were built from."""
    store.write(fingerprint, *MANIFEST)


def invalidate_manifest(spark: SparkSession, store: TableStore) -> None:
    """Marks the published build as not reusable (before a table of it is rewritten)."""
    empty = spark.createDataFrame([], "table_name string, files bigint, digest decimal(38,0), rules string")
    store.write(empty, *MANIFEST)


def forget_shared_layers(spark: SparkSession | None = None, source_dir: str | None = None) -> None:
    """Drops memoised builds: all of them, or the one of ``spark`` and ``source_dir``."""
    with _LOCK:
        if spark is None or source_dir is None:
            _SHARED.clear()
        else:
            _SHARED.pop(_session_key(spark, source_dir), None)


def remember_layers(spark: SparkSession, source_dir: str, layers: LendingLayers) -> None:
    """Makes ``layers`` (for example freshly published tables) the session's shared build."""
    with _LOCK:
        files = frozenset(_fingerprint_rows(source_fingerprint(spark, source_dir)))
        _SHARED[_session_key(spark, source_dir)] = (files, layers)


def publish_layers(raw: RawLending, store: TableStore) -> LendingLayers:
    """Writes the three silver tables, then the three gold tables, each replaced whole.

    Each gold table is built from the silver tables as written, so every
    write reads the previous one's files rather than recomputing it: the
    published tables cut the lineage themselves. Returns the written tables.
    """
    customers = store.write(silver.silver_customers(raw.customers), "silver", "silver_customers")
    apps = store.write(
        silver.silver_loan_applications(raw.applications, raw.assessments), "silver", "silver_loan_applications"
    )
    txns = store.write(
        silver.silver_transactions(raw.transactions),
        "silver",
        "silver_transactions",
        PARTITIONING.get("silver_transactions"),
    )
    loans = store.write(gold.gold_loan_performance(apps, txns), "gold", "gold_loan_performance")
    return LendingLayers(
        silver_customers=customers,
        silver_loan_applications=apps,
        silver_transactions=txns,
        gold_loan_performance=loans,
        gold_customer_360=store.write(gold.gold_customer_360(customers, loans), "gold", "gold_customer_360"),
        gold_portfolio_summary=store.write(
            gold.gold_portfolio_summary(apps, customers), "gold", "gold_portfolio_summary"
        ),
    )

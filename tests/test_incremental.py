"""Streaming and incremental jobs: restarts, late rows and re-applied batches."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import fields, replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanlens.plans import silver
from loanlens.plans.layers import build_layers
from loanlens.sources.raw import RawLending, read_raw_lending, read_source
from loanlens.sources.store import TableStore
from loanlens.streaming import credits, refresh, transactions
from tests.conftest import rows_of


def _split_file(src: str, dest_dir: str, table: str, parts: int, sort_key: str | None = None) -> list[str]:
    """Writes a source table as several files in a landing folder, in arrival order."""
    data = pq.read_table(src)
    if sort_key:
        data = data.sort_by(sort_key)
    folder = os.path.join(dest_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_silver_stream_resumes_without_loss_or_duplication(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    files = _split_file(os.path.join(small_dir, "raw_transactions.parquet"), str(landing), "raw_transactions", 3)
    held = tmp_path / "held"
    held.mkdir()
    staged = [str(held / os.path.basename(f)) for f in files[1:]]
    for f, s in zip(files[1:], staged):
        os.rename(f, s)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        stream = transactions.source_stream(spark, str(landing), "raw_transactions", max_files_per_trigger=1)
        transactions.run_silver_transactions_stream(stream, sink, ckpt)

    run()
    first = spark.read.parquet(sink).count()
    run()  # restart with nothing new: no change
    assert spark.read.parquet(sink).count() == first
    for f, s in zip(files[1:], staged):
        os.rename(s, f)  # more files arrive
    run()
    expected = silver.silver_transactions(read_source(spark, small_dir, "raw_transactions"))
    assert _rows(spark.read.parquet(sink)) == _rows(expected)


def test_hourly_credits_stream_absorbs_late_rows_once(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    files = _split_file(
        os.path.join(small_dir, "metering_history.parquet"), str(landing), "metering_history", 2, sort_key="warehouse_id"
    )
    held = tmp_path / "held"
    held.mkdir()
    staged = str(held / os.path.basename(files[1]))
    os.rename(files[1], staged)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        stream = transactions.source_stream(spark, str(landing), "metering_history", max_files_per_trigger=1)
        credits.run_hourly_credits_stream(stream, sink, ckpt)

    run()
    os.rename(staged, files[1])  # the second file holds rows of hours already reported
    run()
    run()
    metering = read_source(spark, small_dir, "metering_history")
    expected = credits.hourly_credit_state(metering).select(
        "hour", "warehouse_name", F.round("__credits", 4).cast("decimal(38,4)").alias("credits_used"), "queries_run"
    )
    assert _rows(spark.read.parquet(sink)) == _rows(expected)


def _assert_equals_full_build(tables: refresh.LayerRefresh, raw: RawLending) -> None:
    kept, built = tables.layers(), build_layers(raw)
    for name in built.names():
        assert kept.table(name).dtypes == built.table(name).dtypes
        assert rows_of(kept.table(name).collect()) == rows_of(built.table(name).collect()), name


def test_merged_layers_equal_a_full_build_when_parents_arrive_last(spark, small_dir, tmp_path):
    raw = read_raw_lending(spark, small_dir)
    none = RawLending(*(df.limit(0) for df in (raw.customers, raw.applications, raw.assessments, raw.transactions)))
    late = F.crc32("customer_id") % 2 == 0
    tables = refresh.LayerRefresh(spark, TableStore(str(tmp_path)), buckets=4)
    batches = [
        replace(none, transactions=raw.transactions, customers=raw.customers.where(~late)),
        replace(none, applications=raw.applications),
        replace(none, assessments=raw.assessments, customers=raw.customers.where(late)),
    ]
    so_far = none
    for number, batch in enumerate(batches):
        assert tables.merge(batch, [f"batch {number}"])
        so_far = RawLending(*(getattr(so_far, f.name).unionByName(getattr(batch, f.name)) for f in fields(RawLending)))
        _assert_equals_full_build(tables, so_far)


def test_a_merge_rewrites_only_what_it_touches_and_happens_once(spark, small_dir, tmp_path):
    raw = read_raw_lending(spark, small_dir)
    tables = refresh.LayerRefresh(spark, TableStore(str(tmp_path)), buckets=16)
    tables.merge(raw, ["all"])
    before, opened = tables.state(), tables.layers()
    loan = opened.gold_loan_performance.where("loan_amount > 0").orderBy("application_id").first()
    fields_of = {"loan_id": loan.application_id, "customer_id": loan.customer_id, "transaction_type": "Late Fee", "status": "Completed"}
    fee = {"transaction_id": "TXN-new", "amount": Decimal("25.00"), "transaction_date": date(2024, 7, 1), **fields_of}
    fees = spark.createDataFrame([fee], raw.transactions.schema)
    batch = RawLending(raw.customers.limit(0), raw.applications.limit(0), raw.assessments.limit(0), fees)
    assert tables.merge(batch, ["fee"])
    after = tables.state()
    for name in ("gold_loan_performance", "gold_customer_360", "silver_customers", "silver_loan_applications"):
        old, new = ({p.folder for p in state.parts if p.name == name} for state in (before, after))
        assert len(old - new) == (1 if name.startswith("gold") else 0), name
    changed = tables.layers().gold_loan_performance.where(F.col("application_id") == loan.application_id).first()
    assert changed.late_payment_count == loan.late_payment_count + 1 and changed.last_payment_date == date(2024, 7, 1)
    # A reader of the earlier tables still has them.
    assert opened.gold_loan_performance.where(F.col("application_id") == loan.application_id).first() == loan
    assert not tables.merge(batch, ["fee"]) and tables.state() == after


def test_later_files_are_merged_alone_and_changed_files_start_anew(spark, small_dir, tmp_path):
    for table in ("raw_customers", "raw_loan_applications", "raw_risk_assessments"):
        os.makedirs(tmp_path / "in", exist_ok=True)
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), tmp_path / "in" / f"{table}.parquet")
    files = _split_file(os.path.join(small_dir, "raw_transactions.parquet"), str(tmp_path / "in"), "raw_transactions", 2)
    os.rename(files[1], tmp_path / "held")
    source, bounds = str(tmp_path / "in"), [datetime(2023, 1, 1)]
    refresh.refresh(spark, source, bounds)
    os.rename(tmp_path / "held", files[1])
    tables = refresh.refresh(spark, source, bounds)
    assert sorted({row.batch for row in tables.report().collect()}) == [1, 2, 3, 4]
    _assert_equals_full_build(tables, read_raw_lending(spark, source))
    pq.write_table(pq.read_table(files[1]).slice(0, 50), files[1])
    tables = refresh.refresh(spark, source, bounds)
    assert sorted({row.batch for row in tables.report().collect()}) == [1, 2]
    _assert_equals_full_build(tables, read_raw_lending(spark, source))

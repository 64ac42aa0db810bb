"""Shared fixtures: one local Spark session, test-data folders and DuckDB views."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from loanlens.session import ensure_checkpoint_dir, local_session
from loanlens.sources.store import STORE_ROOT_CONF


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    store = tmp_path_factory.mktemp("store")
    session = local_session(
        "loanlens-tests",
        extra={STORE_ROOT_CONF: str(store), "spark.sql.shuffle.partitions": "8"},
    )
    ensure_checkpoint_dir(session)
    yield session


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Compares decimals and doubles to 9 significant digits; instants as naive UTC."""
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def assert_matches_sql(df, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    """Same columns and the same multiset of rows as the DuckDB reference query."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])

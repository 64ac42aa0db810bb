"""Reading source tables with their declared schemas.

A source is a Parquet file or directory named ``<table>.parquet`` inside a
source directory. Reads always pass the declared schema, so nothing is
inferred; ``verify`` additionally checks the file footer so that a column
of the wrong type fails the read instead of being coerced or silently
filled with NULLs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not carry its declared columns and types."""


def source_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raises when a declared column is missing or has another type.

    Extra columns in the file are allowed; they are never read.
    """
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual = by_name.get(field.name.lower())
        if actual is None:
            problems.append(f"{field.name}: missing")
        elif actual != field.dataType:
            problems.append(f"{field.name}: {actual.simpleString()} is not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table} does not match its declared schema: " + "; ".join(problems))


_VERIFIED: set[tuple[str, str]] = set()


def read_source(spark: SparkSession, source_dir: str, table: str, verify: bool = True) -> DataFrame:
    """One source table, read with its declared schema.

    Every file's footer is checked, once for each version of the file.
    """
    declared = SOURCE_SCHEMAS[table]
    path = source_path(source_dir, table)
    if verify:
        listed = spark.read.format("binaryFile").load(path).select("path", F.col("modificationTime").cast("string"))
        new = {tuple(row) for row in listed.collect()} - _VERIFIED
        # Footer-only: a schema comes from file metadata, no data is scanned.
        with ThreadPoolExecutor(16) as pool:
            for found in pool.map(lambda file: spark.read.parquet(file[0]).schema, new):
                check_schema(found, declared, table)
        _VERIFIED.update(new)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class RawLending:
    """The four raw lending tables."""

    customers: DataFrame
    applications: DataFrame
    assessments: DataFrame
    transactions: DataFrame


def read_raw_lending(spark: SparkSession, source_dir: str, verify: bool = True) -> RawLending:
    return RawLending(
        customers=read_source(spark, source_dir, "raw_customers", verify),
        applications=read_source(spark, source_dir, "raw_loan_applications", verify),
        assessments=read_source(spark, source_dir, "raw_risk_assessments", verify),
        transactions=read_source(spark, source_dir, "raw_transactions", verify),
    )

"""Recurring work in the query log: queries that differ only in constants, comments or letter case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts of a query text, tried in this order at each place. What is not closed runs to the end.
GAP = r"(?:[ \t\r\n]++|--[^\n]*+|/\*(?s:.*?)(?:\*/|\z))++"
TEXT_CONSTANT = r"'[^']*+(?:''[^']*+)*+(?:'|\z)"
QUOTED_NAME = r'"[^"]*+(?:"|\z)'
# Digits that touch a letter belong to a word, others are a number.
WORD = r"(?:[0-9][0-9.]*+)?+(?:[\p{L}_]++(?:[0-9][0-9.]*+)?+)++"
NUMBER = r"[0-9][0-9.]*+"
# Words, other signs and the single spaces between them stay together, so that a text has few parts.
PLAIN = rf"(?:{WORD}|[^ \t\r\n'\"0-9\p{{L}}_/-]|-(?!-)|/(?!\*)| (?![ \t\r\n]|--|/\*|\z))++"
PARTS = "|".join((GAP, TEXT_CONSTANT, QUOTED_NAME, PLAIN, NUMBER))


def query_pattern(text: Column) -> Column:
    """``text`` with constants as ``?``, comments and white space as single spaces, and A-Z in lower case."""
    parts = F.regexp_extract_all(text, F.lit(PARTS), 0)

    def is_gap(part: Column) -> Column:
        return part.rlike(r"\A(?:[ \t\r\n]|--|/\*)")

    def plain(part: Column) -> Column:
        constant = part.startswith(F.lit("'")) | part.rlike(rf"\A{NUMBER}\z")
        lower = F.translate(part, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(constant, "?").when(part.startswith(F.lit('"')), part).when(is_gap(part), " ").otherwise(lower)

    inner = F.filter(parts, lambda part, k: ~is_gap(part) | ((k > 0) & (k < F.size(parts) - 1)))
    return F.array_join(F.transform(inner, plain), "")


def query_patterns(history: DataFrame) -> DataFrame:
    """Runs, failures, users, time and bytes of each pattern in the log."""
    return (
        history.groupBy(query_pattern(F.col("query_text")).alias("pattern"))
        .agg(
            F.count("*").alias("queries"),
            F.count_if(~F.col("execution_status").eqNullSafe(F.lit("SUCCESS"))).alias("failed_queries"),
            F.count_distinct("user_name").alias("users"),
            F.sum("total_elapsed_time").alias("total_elapsed_time"),
            F.sum("bytes_scanned").alias("bytes_scanned"),
            F.max("start_time").alias("last_run"),
        )
    )

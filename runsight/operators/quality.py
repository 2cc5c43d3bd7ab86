"""Data tests and validation reports: key uniqueness, NULL keys, tag rejects, freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.functions.tags import parse_tag, reject_reason
from runsight.operators.staging import micros_between, ts


def check_unique(df: DataFrame, columns: list[str], count_name: str = "occurrences") -> DataFrame:
    """Non-NULL key values that occur on more than one row, with their counts."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return (
        df.filter(cond)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One audit row for a declared key: duplicated values, rows carrying them, NULL rows, status.

    Counts per key value are partially aggregated before the shuffle, then
    reduced to a single row.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    non_null = F.col(key).isNotNull()
    dup = non_null & (F.col("_n") > 1)
    audit = per_key.agg(
        F.count_if(dup).alias("duplicate_values"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(~non_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )
    status = F.when((F.col("duplicate_values") == 0) & (F.col("null_rows") == 0), "pass").otherwise("fail")
    return audit.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_values",
        "duplicate_rows", "null_rows", status.alias("status"),
    )


def tag_reasons(history: DataFrame) -> DataFrame:
    """Each log record with the reason the staging tag filter keeps or drops it."""
    tag = F.col("query_tag")
    return history.withColumn("reason", reject_reason(tag, parse_tag(tag)))


def tag_rejects(history: DataFrame) -> DataFrame:
    """How many records and statements each tag-filter reason covers."""
    return tag_reasons(history).groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("query_id").alias("statements")
    )


def history_freshness(history: DataFrame, as_of) -> DataFrame:
    """Newest start and end in the log and how many minutes the log lags the clock."""
    clock = ts(as_of)
    agg = history.agg(
        F.count(F.lit(1)).alias("records"),
        F.max("start_time").alias("latest_start_time"),
        F.max("end_time").alias("latest_end_time"),
    )
    lag = micros_between(F.col("latest_end_time"), clock) / F.lit(60e6)
    return agg.withColumn("lag_minutes", lag.cast("double"))

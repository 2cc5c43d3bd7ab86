"""Staging of the query log into one typed row per monitored statement.

The log is filtered on time first (pushed into the Parquet scan), then on the
session tag, then reduced to the final record of each statement. The only
shuffle is the one on ``query_id`` that picks that record; downstream joins on
``query_id`` reuse its partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.functions.memo import per_context
from runsight.functions.numbers import bytes_to_gb, ms_to_seconds
from runsight.functions.tags import TAG_STRING_KEYS, is_monitored, parse_tag, tag_key

# Run-time flags, in seconds, as the monitor defines them.
SLOW_SECONDS = 300
CRITICAL_SECONDS = 600
QUEUE_WAIT_SECONDS = 30
FIRST_LOAD_DAYS = 30

SOURCE_COLUMNS = [
    "query_id", "query_text", "query_type", "query_tag", "database_name", "schema_name",
    "user_name", "role_name", "warehouse_name", "warehouse_size", "execution_status",
    "error_code", "error_message", "start_time", "end_time",
]
COUNTER_COLUMNS = [
    "bytes_scanned", "bytes_written", "partitions_scanned", "partitions_total", "rows_produced",
    "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage",
]
DURATION_COLUMNS = [
    ("total_elapsed_time", "total_elapsed_seconds"),
    ("compilation_time", "compilation_seconds"),
    ("execution_time", "execution_seconds"),
    ("queued_overload_time", "queued_overload_seconds"),
]
TAG_COLUMNS = [staged for _, staged in TAG_STRING_KEYS] + ["is_full_refresh"]
FLAG_COLUMNS = [
    "is_failure", "is_success", "slow_run_flag", "gb_scanned", "has_spill",
    "had_queue_wait", "run_date", "run_hour",
]
STAGED_COLUMNS = (
    SOURCE_COLUMNS
    + [s for _, s in DURATION_COLUMNS]
    + COUNTER_COLUMNS
    + ["dbt_model_name", "dbt_node_id", "dbt_invocation_id", "dbt_resource_type",
       "dbt_materialization", "dbt_target", "dbt_project_name", "dbt_version", "is_full_refresh"]
    + FLAG_COLUMNS
)

_TAG = "_tag"


def ts(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, built from text so the session time zone plays no part."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_of(t: Column) -> Column:
    """A ``timestamp_ntz`` cut to its hour, from its fields, so the session time zone plays no part."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``), independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def load_initial(history: DataFrame, as_of, days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """First load: statements that started at most ``days`` before ``as_of`` (inclusive bound)."""
    bound = dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    return history.filter(F.col("start_time") >= ts(bound))


def filter_tagged(history: DataFrame) -> DataFrame:
    """Keep statements whose tag is a project tag for a monitored resource type.

    Adds the parsed tag as a hidden VARIANT column so later steps do not parse again.
    """
    tagged = history.withColumn(_TAG, parse_tag(F.col("query_tag")))
    return tagged.filter(is_monitored(F.col(_TAG)))


def parse_query_tags(df: DataFrame) -> DataFrame:
    """Typed columns from the tag: eight strings and ``is_full_refresh``; absent keys give NULL."""
    if _TAG not in df.columns:
        df = df.withColumn(_TAG, parse_tag(F.col("query_tag")))
    v = F.col(_TAG)
    cols = {staged: tag_key(v, key) for key, staged in TAG_STRING_KEYS}
    cols["is_full_refresh"] = tag_key(v, "full_refresh", "boolean")
    return df.withColumns(cols)


def durations_to_seconds(df: DataFrame) -> DataFrame:
    """The four millisecond columns as exact ``decimal(18,3)`` seconds."""
    return df.withColumns({sec: ms_to_seconds(F.col(ms)) for ms, sec in DURATION_COLUMNS})


def flag_status(df: DataFrame) -> DataFrame:
    """``is_failure`` for FAIL and ``is_success`` for SUCCESS; other statuses are neither."""
    status = F.col("execution_status")
    return df.withColumns({"is_failure": status == "FAIL", "is_success": status == "SUCCESS"})


def flag_slow_runs(df: DataFrame, slow: int = SLOW_SECONDS, critical: int = CRITICAL_SECONDS) -> DataFrame:
    """``critical_slow`` above ``critical`` seconds, ``slow`` above ``slow``, else NULL."""
    secs = F.col("total_elapsed_seconds")
    flag = F.when(secs > critical, F.lit("critical_slow")).when(secs > slow, F.lit("slow"))
    return df.withColumn("slow_run_flag", flag)


def scan_cost(df: DataFrame) -> DataFrame:
    """``gb_scanned``: bytes scanned in 2^30-byte GB, rounded half up to 2 places."""
    return df.withColumn("gb_scanned", bytes_to_gb(F.col("bytes_scanned")))


def flag_spill(df: DataFrame) -> DataFrame:
    """``has_spill``: three-valued OR of local and remote spill > 0."""
    local = F.col("bytes_spilled_to_local_storage") > 0
    remote = F.col("bytes_spilled_to_remote_storage") > 0
    return df.withColumn("has_spill", local | remote)


def flag_queue_wait(df: DataFrame, seconds: int = QUEUE_WAIT_SECONDS) -> DataFrame:
    """``had_queue_wait``: queued longer than ``seconds``."""
    return df.withColumn("had_queue_wait", F.col("queued_overload_seconds") > seconds)


def bucket_run_times(df: DataFrame) -> DataFrame:
    """``run_date`` and ``run_hour`` of the start time."""
    start = F.col("start_time")
    return df.withColumns(
        {
            "run_date": F.to_date(start),
            "run_hour": hour_of(start),
        }
    )


def latest_record(df: DataFrame, key: str = "query_id", order: str = "end_time") -> DataFrame:
    """One row per ``key``: the record with the latest ``order`` value, NULL lowest.

    Repeated deliveries are identical, so the choice among equal values is free.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_stored_record(df: DataFrame, key: str = "query_id", order: str = "end_time") -> DataFrame:
    """The rows of ``latest_record``, for records that are stored and so can be read several times.

    Only records that share their key with others are compared; the rest are not sorted.
    """
    again = df.groupBy(F.col(key).alias("_again")).count().filter("count > 1").select("_again")
    shared = F.col(key).eqNullSafe(F.col("_again"))
    return df.join(again, shared, "left_anti").unionByName(latest_record(df.join(again, shared, "left_semi"), key, order))


@per_context
def staged_expressions() -> dict[str, Column]:
    """Every staged column as one expression over the raw columns and the parsed tag."""
    v = F.col(_TAG)
    secs = {sec: ms_to_seconds(F.col(ms)) for ms, sec in DURATION_COLUMNS}
    elapsed = secs["total_elapsed_seconds"]
    status = F.col("execution_status")
    exprs: dict[str, Column] = {c: F.col(c) for c in SOURCE_COLUMNS}
    exprs.update(secs)
    exprs.update({c: F.col(c) for c in COUNTER_COLUMNS})
    exprs.update({staged: tag_key(v, key) for key, staged in TAG_STRING_KEYS})
    exprs["is_full_refresh"] = tag_key(v, "full_refresh", "boolean")
    exprs["is_failure"] = status == "FAIL"
    exprs["is_success"] = status == "SUCCESS"
    exprs["slow_run_flag"] = F.when(elapsed > CRITICAL_SECONDS, F.lit("critical_slow")).when(
        elapsed > SLOW_SECONDS, F.lit("slow")
    )
    exprs["gb_scanned"] = bytes_to_gb(F.col("bytes_scanned"))
    exprs["has_spill"] = (F.col("bytes_spilled_to_local_storage") > 0) | (F.col("bytes_spilled_to_remote_storage") > 0)
    exprs["had_queue_wait"] = secs["queued_overload_seconds"] > QUEUE_WAIT_SECONDS
    exprs["run_date"] = F.to_date(F.col("start_time"))
    exprs["run_hour"] = hour_of(F.col("start_time"))
    return exprs


def stage_records(history: DataFrame) -> DataFrame:
    """Tag filter, tag parsing and run flags for raw log records; keeps every record.

    The same result as chaining the single-step operators above, built as one
    projection so the plan stays small.
    """
    exprs = staged_expressions()
    return filter_tagged(history).select(*[exprs[c].alias(c) for c in STAGED_COLUMNS])


def stage_runs(history: DataFrame, as_of=None, days: int | None = FIRST_LOAD_DAYS) -> DataFrame:
    """The 43-column staged-runs model: one row per monitored statement.

    With ``as_of`` and ``days`` only statements started in the last ``days`` are
    kept; ``days=None`` stages the whole log.
    """
    if as_of is not None and days is not None:
        history = load_initial(history, as_of, days)
    return latest_record(stage_records(history))

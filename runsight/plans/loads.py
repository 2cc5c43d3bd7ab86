"""Incremental loads of the staged-runs table and what a strict high-water mark misses.

A first load stages the last 30 days; later loads take records that started
after the stored table's high-water mark (optionally minus a look-back) and
upsert them by ``query_id``, rewriting only the run_date partitions they touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsight.operators.staging import STAGED_COLUMNS, latest_record, micros_between, stage_records, stage_runs, ts
from runsight.plans.store import MonitorStore

STAGED = "staged_runs"
LOOKBACK_HOURS = 2


def arrival_time() -> F.Column:
    """When a record reached the log: its end, or its start while still in flight."""
    return F.coalesce(F.col("end_time"), F.col("start_time"))


def split_by_arrival(history: DataFrame, split) -> tuple[DataFrame, DataFrame]:
    """Records that arrived before ``split`` and the rest."""
    early = arrival_time() < ts(split)
    return history.filter(early), history.filter(~early)


def read_staged(store: MonitorStore) -> DataFrame | None:
    df = store.read(STAGED)
    return None if df is None else df.select(*STAGED_COLUMNS)


def high_water_mark(store: MonitorStore) -> dt.datetime | None:
    """The largest stored start_time; only the newest run_date partition is scanned."""
    df = store.read(STAGED)
    if df is None:
        return None
    newest_day = df.agg(F.max("run_date")).first()[0]
    if newest_day is None:
        return None
    return df.filter(F.col("run_date") == F.lit(newest_day)).agg(F.max("start_time")).first()[0]


def first_load(store: MonitorStore, history: DataFrame, as_of) -> DataFrame:
    """Stage the last 30 days before ``as_of`` into an empty table."""
    return store.write_partitioned(STAGED, stage_runs(history, as_of), "run_date").select(*STAGED_COLUMNS)


def incremental_load(store: MonitorStore, history: DataFrame, lookback: dt.timedelta | None = None) -> DataFrame:
    """Stage records that started after the mark (minus ``lookback``) and upsert them.

    An empty table falls back to staging the whole batch. Loading the same
    records twice gives the same table.
    """
    mark = high_water_mark(store)
    if mark is not None:
        bound = mark - lookback if lookback else mark
        history = history.filter(F.col("start_time") > ts(bound))
    batch = latest_record(stage_records(history))
    return store.upsert(STAGED, batch, "query_id", "run_date").select(*STAGED_COLUMNS)


def append_problem_runs(store: MonitorStore, history: DataFrame, slow_ms: int = 300_000) -> DataFrame:
    """Append new failed or slow records after the table's own mark, as delivered (no upsert)."""
    mark = high_water_mark(store)
    problem = (F.col("execution_status") == "FAIL") | (F.col("total_elapsed_time") > slow_ms)
    rows = history.filter(F.coalesce(problem, F.lit(False)))
    if mark is not None:
        rows = rows.filter(F.col("start_time") > ts(mark))
    return store.write_partitioned(STAGED, stage_records(rows), "run_date", mode="append", key="query_id").select(*STAGED_COLUMNS)


def missed_by_mark(stored: DataFrame, late: DataFrame, mark: dt.datetime) -> DataFrame:
    """Tagged records that start at or before ``mark`` and so escape a strict load.

    ``stored_status`` is the status of the stored row with the same id, if any.
    """
    missed = latest_record(stage_records(late.filter(F.col("start_time") <= ts(mark))))
    stored_status = stored.select("query_id", F.col("execution_status").alias("stored_status"))
    return missed.join(stored_status, "query_id", "left").select(
        "query_id", "start_time", "end_time", "execution_status", "stored_status", ts(mark).alias("mark")
    )


def replay_hourly(
    store: MonitorStore,
    history: DataFrame,
    start,
    end,
    lookback: dt.timedelta = dt.timedelta(hours=LOOKBACK_HOURS),
) -> DataFrame:
    """The staged table left by hourly look-back loads at every hour in ``(start, end]``.

    The cycle at hour T sees records that arrived in ``[T - 1h, T)`` and keeps
    those that started after the mark before the cycle minus ``lookback``. A
    record the cycle rejects started before the mark, so it could not have
    raised the mark either; the mark before each cycle is therefore the running
    maximum start time of everything seen earlier. That makes all cycles one
    windowed job over the hours instead of a loop of jobs. Within a cycle the
    latest end_time wins; a later cycle replaces an earlier one.
    """
    start = dt.datetime.fromisoformat(str(start))
    end = dt.datetime.fromisoformat(str(end))
    stored = read_staged(store)
    mark0 = high_water_mark(store)
    arrived = arrival_time()
    window = history.filter((arrived >= ts(start)) & (arrived < ts(end)))
    hours_in = F.floor(micros_between(ts(start), arrived) / F.lit(3_600_000_000))
    seen = stage_records(window).withColumn("_cycle", hours_in.cast("bigint"))
    per_cycle = seen.groupBy("_cycle").agg(F.max("start_time").alias("_cycle_max"))
    # One row per hour of the replay, so this window is small whatever the log size.
    running = Window.orderBy("_cycle").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_cycle.withColumn("_mark", F.max("_cycle_max").over(running))
    if mark0 is not None:
        marks = marks.withColumn("_mark", F.greatest(F.col("_mark"), ts(mark0)))
    accepted = (
        seen.join(marks.select("_cycle", "_mark"), "_cycle")
        .filter(F.col("_mark").isNull() | (F.col("start_time") > F.timestamp_add("MICROSECOND", F.lit(-int(lookback.total_seconds() * 1e6)), F.col("_mark"))))
        .drop("_mark")
    )
    combined = accepted
    if stored is not None:
        combined = stored.withColumn("_cycle", F.lit(-1).cast("bigint")).unionByName(accepted)
    rank = Window.partitionBy("query_id").orderBy(F.col("_cycle").desc(), F.col("end_time").desc_nulls_last())
    final = combined.withColumn("_rn", F.row_number().over(rank)).filter(F.col("_rn") == 1).select(*STAGED_COLUMNS)
    return store.overwrite("staged_runs_replay", final)

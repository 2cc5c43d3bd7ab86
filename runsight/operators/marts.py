"""The run-metrics fact table and the model-health mart.

``model_health`` reads the runs once: it counts them per group and duration,
where a group with very many runs is spread over many tasks, and derives every
measure, the exact 95th percentile included, from these counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.functions.numbers import ratio_half_up
from runsight.functions.quantiles import merge_counts
from runsight.operators.staging import ts

RUN_METRIC_COLUMNS = [
    "query_id", "dbt_model_name", "dbt_resource_type", "dbt_materialization", "dbt_invocation_id",
    "warehouse_name", "warehouse_size", "execution_status", "error_message", "start_time", "run_date",
    "total_elapsed_seconds", "compilation_seconds", "execution_seconds", "gb_scanned",
    "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage", "slow_run_flag", "has_spill",
    "had_queue_wait", "is_failure", "is_success",
]

HEALTH_GRAIN = ["dbt_model_name", "dbt_materialization", "warehouse_name"]
HEALTH_COLUMNS = HEALTH_GRAIN + [
    "total_runs", "total_failures", "total_successes", "success_rate_pct", "avg_elapsed_seconds",
    "max_elapsed_seconds", "min_elapsed_seconds", "p95_elapsed_seconds", "avg_gb_scanned",
    "total_gb_scanned", "spill_run_count", "queue_wait_count", "last_run_at", "first_run_at",
    "avg_elapsed_last_7d", "avg_elapsed_last_30d", "is_slowing_down", "health_score",
]

SLOWING_RATIO = 1.25
SPILL_PENALTY = 10
SLOWING_PENALTY = 5


def run_metrics(staged: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every staged run with the category of its incident (left join on ``query_id``).

    Incidents are unique on ``query_id``, so the join never repeats a run. The
    incidents side grows with the log, so no broadcast is forced; adaptive
    execution broadcasts it at run time only when it is actually small.
    """
    cats = incidents.select("query_id", "failure_category").filter(F.col("query_id").isNotNull())
    return staged.select(*RUN_METRIC_COLUMNS).join(cats, "query_id", "left").select(
        *RUN_METRIC_COLUMNS, "failure_category"
    )


def _count_true(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _avg_since(start: Column, secs: Column, bound: Column) -> Column:
    return F.avg(F.when(start >= bound, secs))


def _days_before(as_of, days: int) -> Column:
    if isinstance(as_of, Column):
        return F.timestamp_add("DAY", F.lit(-days), as_of)
    return ts(dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=days))


def run_counts() -> list[Column]:
    """Runs, failures and successes; the rate is derived after aggregation."""
    return [
        F.count(F.lit(1)).alias("total_runs"),
        _count_true(F.col("is_failure")).alias("total_failures"),
        _count_true(F.col("is_success")).alias("total_successes"),
    ]


def duration_stats() -> list[Column]:
    """Average, maximum and minimum elapsed seconds, failed runs included."""
    secs = F.col("total_elapsed_seconds")
    return [
        F.avg(secs).cast("double").alias("avg_elapsed_seconds"),
        F.max(secs).cast("double").alias("max_elapsed_seconds"),
        F.min(secs).cast("double").alias("min_elapsed_seconds"),
    ]


def duration_p95(method: str = "percentile") -> list[Column]:
    """The 95th percentile of elapsed seconds as an aggregate."""
    secs = F.col("total_elapsed_seconds")
    p95_col = {
        "percentile": F.percentile(secs, F.lit(0.95)),
        "approx": F.percentile_approx(secs.cast("double"), F.lit(0.95), F.lit(10000)),
    }[method]
    return [p95_col.cast("double").alias("p95_elapsed_seconds")]


def resource_stats() -> list[Column]:
    """Average and total GB scanned, spilling runs and runs that waited in queue."""
    return [
        F.try_divide(F.sum("gb_scanned").cast("double"), F.count("gb_scanned")).alias("avg_gb_scanned"),
        F.sum(F.col("gb_scanned")).cast("double").alias("total_gb_scanned"),
        _count_true(F.col("has_spill")).alias("spill_run_count"),
        _count_true(F.col("had_queue_wait")).alias("queue_wait_count"),
    ]


def activity_span() -> list[Column]:
    """Newest and oldest start times."""
    return [F.max("start_time").alias("last_run_at"), F.min("start_time").alias("first_run_at")]


def trailing_averages(as_of) -> list[Column]:
    """Average elapsed seconds since 7 and 30 days before ``as_of`` (inclusive); NULL without runs."""
    secs, start = F.col("total_elapsed_seconds"), F.col("start_time")
    return [
        _avg_since(start, secs, _days_before(as_of, 7)).cast("double").alias("avg_elapsed_last_7d"),
        _avg_since(start, secs, _days_before(as_of, 30)).cast("double").alias("avg_elapsed_last_30d"),
    ]


P95_METHODS = ("bounded", "percentile", "approx")


def health_aggregates(as_of, p95: str = "percentile") -> list[Column]:
    """The aggregate columns of the health mart, for any grouping.

    ``as_of`` is a clock value, or a column when each group has its own clock.
    ``p95`` is ``percentile`` (exact) or ``approx`` (bounded memory, about
    1/10,000 rank error).
    """
    return (
        run_counts() + duration_stats() + duration_p95(p95) + resource_stats() + activity_span()
        + trailing_averages(as_of)
    )


def duration_counts(runs: DataFrame, keys: list[str], as_of) -> DataFrame:
    """Runs per group and duration, with what the health measures need of them. Counts of several periods can be added up."""
    start = F.col("start_time")
    return runs.groupBy(*keys, "total_elapsed_seconds").agg(
        *run_counts(),
        F.sum("gb_scanned").alias("gb"),
        F.count("gb_scanned").alias("gb_runs"),
        *resource_stats()[2:],
        *activity_span(),
        F.count_if(start >= _days_before(as_of, 7)).alias("runs_7d"),
        F.count_if(start >= _days_before(as_of, 30)).alias("runs_30d"),
    )


def health_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The aggregates of the health mart from ``duration_counts``."""
    secs = F.col("total_elapsed_seconds")
    periods = {"elapsed": "total_runs", "last_7d": "runs_7d", "last_30d": "runs_30d"}
    for period, number in periods.items():
        timed = F.when(secs.isNotNull(), F.col(number)).otherwise(0)
        counts = counts.withColumns({f"{period}_runs": timed, f"{period}_seconds": (secs * timed).cast("decimal(28,3)")})
    counts = counts.withColumns({"max_elapsed_seconds": secs, "min_elapsed_seconds": secs})
    sums = [
        "total_runs", "total_failures", "total_successes", "gb", "gb_runs", "spill_run_count", "queue_wait_count",
        *[f"{period}_{part}" for period in periods for part in ("runs", "seconds")],
    ]
    measures = {c: F.sum for c in sums} | {c: F.max for c in ("max_elapsed_seconds", "last_run_at")}
    measures |= {c: F.min for c in ("min_elapsed_seconds", "first_run_at")}
    merged = merge_counts(counts, keys, "total_elapsed_seconds", "total_runs", 0.95, "p95_elapsed_seconds", measures)

    def average(period: str) -> Column:
        mean = F.try_divide(F.col(f"{period}_seconds").cast("decimal(28,3)"), F.col(f"{period}_runs").cast("decimal(20,0)"))
        return mean.cast("decimal(22,7)").cast("double")

    return merged.withColumns({
        "avg_elapsed_seconds": average("elapsed"),
        "avg_elapsed_last_7d": average("last_7d"),
        "avg_elapsed_last_30d": average("last_30d"),
        "max_elapsed_seconds": F.col("max_elapsed_seconds").cast("double"),
        "min_elapsed_seconds": F.col("min_elapsed_seconds").cast("double"),
        "avg_gb_scanned": F.try_divide(F.col("gb").cast("double"), F.col("gb_runs")),
        "total_gb_scanned": F.col("gb").cast("double"),
    })


def flag_regressions(health: DataFrame, ratio: float = SLOWING_RATIO) -> DataFrame:
    """``is_slowing_down``: the 7-day average exceeds ``ratio`` x the 30-day one; never NULL."""
    slowing = F.col("avg_elapsed_last_7d") > F.col("avg_elapsed_last_30d") * F.lit(ratio)
    return health.withColumn("is_slowing_down", F.coalesce(slowing, F.lit(False)))


def health_score(health: DataFrame) -> DataFrame:
    """Success rate less 10 for any spill and 5 when slowing, to 1 place; not clamped."""
    rate = F.col("success_rate_pct").cast("decimal(18,1)")
    score = (
        rate
        - F.when(F.col("spill_run_count") > 0, F.lit(SPILL_PENALTY)).otherwise(F.lit(0))
        - F.when(F.col("is_slowing_down"), F.lit(SLOWING_PENALTY)).otherwise(F.lit(0))
    )
    return health.withColumn("health_score", F.round(score, 1).cast("double"))


def with_health_columns(agg: DataFrame) -> DataFrame:
    """Success rate, trend flag and score from the raw aggregates."""
    rate = ratio_half_up(F.col("total_successes") * 100, F.col("total_runs"), 1)
    return (
        agg.withColumn("success_rate_pct", rate.cast("double"))
        .transform(flag_regressions)
        .transform(health_score)
    )


def model_health(runs: DataFrame, as_of, p95: str = "bounded", by: list[str] | None = None) -> DataFrame:
    """The 21-column health mart over run metrics of resource type ``model``.

    One row per model, materialization and warehouse (after any extra ``by``
    columns); NULL keys form their own group. With ``by``, ``as_of`` may name a
    column that is constant within each ``by`` group.

    The default ``p95="bounded"`` derives the exact p95 from counts without
    holding a group's values in one buffer, so a model with a large share of all
    runs does not overload one task; ``percentile`` uses Spark's aggregate instead.
    """
    if p95 not in P95_METHODS:
        raise ValueError(f"p95 must be one of {P95_METHODS}")
    by = by or []
    keys = [*by, *HEALTH_GRAIN]
    clock = F.col(as_of) if isinstance(as_of, str) and as_of in runs.columns else as_of
    models = runs.filter(F.col("dbt_resource_type") == "model")
    if p95 == "bounded":
        agg = health_from_counts(duration_counts(models, keys, clock), keys)
    else:
        agg = models.groupBy(*keys).agg(*health_aggregates(clock, p95))
    return with_health_columns(agg).select(*by, *HEALTH_COLUMNS)

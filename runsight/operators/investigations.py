"""Questions that combine the health mart with incidents: trends, periods and worst offenders.

Single-row picks (the most failing model, the unhealthiest row) are computed as
one-row DataFrames and joined back, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.functions.numbers import ratio_half_up
from runsight.operators.marts import HEALTH_GRAIN
from runsight.operators.staging import micros_between, ts


def month_over_month(runs: DataFrame) -> DataFrame:
    """Average duration per model and calendar month, with the change from the month before.

    The previous value is NULL when the preceding calendar month has no runs.
    The window runs over already aggregated (model, month) rows, so each window
    partition holds at most one row per month.
    """
    monthly = (
        runs.filter(F.col("dbt_resource_type") == "model")
        .withColumn("month", F.trunc(F.col("start_time").cast("date"), "month"))
        .groupBy("dbt_model_name", "month")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum((F.col("total_elapsed_seconds") * 1000).cast("decimal(18,0)")).cast("decimal(18,0)").alias("_ms"),
            F.count("total_elapsed_seconds").cast("decimal(18,0)").alias("_n"),
        )
    )
    w = Window.partitionBy("dbt_model_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    out = monthly.withColumns({f"_prev{c}": F.when(adjacent, F.lag(c).over(w)) for c in ("_ms", "_n")})
    # (ms / n) / (prev_ms / prev_n) - 1 as one fraction, so that it is rounded once.
    before, now = F.col("_prev_ms") * F.col("_n"), F.col("_ms") * F.col("_prev_n")
    change = ratio_half_up((now - before) * 100, before, 1)

    def seconds(ms: str, n: str) -> Column:
        return F.try_divide(F.col(ms).cast("double") / 1000, F.col(n).cast("double"))

    return out.select(
        "dbt_model_name",
        "month",
        "runs",
        seconds("_ms", "_n").alias("avg_elapsed_seconds"),
        seconds("_prev_ms", "_prev_n").alias("prev_avg_elapsed_seconds"),
        change.cast("double").alias("pct_change"),
    )


def incidents_in_period(incidents: DataFrame, start, end, category: str | None = None, model: str | None = None) -> DataFrame:
    """Failed incidents that started in ``[start, end)``, newest first, with error text and fix."""
    cond = (F.col("execution_status") == "FAIL") & (F.col("start_time") >= ts(start)) & (F.col("start_time") < ts(end))
    if category is not None:
        cond &= F.col("failure_category") == category
    if model is not None:
        cond &= F.col("dbt_model_name") == model
    return (
        incidents.filter(cond)
        .orderBy(F.col("start_time").desc(), F.col("incident_id").asc())
        .select("incident_id", "query_id", "dbt_model_name", "start_time", "error_code", "error_message",
                "failure_category", "fix_suggestion")
    )


def most_failing_model_incidents(health: DataFrame, incidents: DataFrame) -> DataFrame:
    """The model with the most failures (ties by name) and each of its failed incidents."""
    top = (
        health.filter(F.col("dbt_model_name").isNotNull())
        .groupBy("dbt_model_name")
        .agg(F.sum("total_failures").alias("total_failures"))
        .filter(F.col("total_failures") > 0)
        .orderBy(F.col("total_failures").desc(), F.col("dbt_model_name").asc())
        .limit(1)
    )
    failed = incidents.filter(F.col("execution_status") == "FAIL")
    # ``top`` has at most one row, so broadcasting it is safe at any scale.
    return failed.join(F.broadcast(top), "dbt_model_name").select(
        "dbt_model_name", "total_failures", "incident_id", "start_time", "failure_category",
        "error_message", "fix_suggestion",
    )


def unhealthiest_model_report(health: DataFrame, incidents: DataFrame, k: int = 5) -> DataFrame:
    """The lowest-scoring health row with its ``k`` newest incidents of the same model."""
    worst = health.orderBy(
        F.col("health_score").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in HEALTH_GRAIN]
    ).limit(1).select(*HEALTH_GRAIN, "health_score", "success_rate_pct")
    names = worst.select(F.col("dbt_model_name").alias("_model"))
    mine = incidents.join(F.broadcast(names), incidents["dbt_model_name"] == names["_model"], "left_semi")
    w = Window.orderBy(F.col("start_time").desc(), F.col("incident_id").asc())
    newest = (
        mine.orderBy(F.col("start_time").desc(), F.col("incident_id").asc())
        .limit(k)
        .withColumn("incident_rank", F.row_number().over(w).cast("int"))
        .select(F.col("dbt_model_name").alias("_model"), "incident_rank", "incident_id", "start_time",
                "failure_category", "fix_suggestion")
    )
    joined = worst.join(F.broadcast(newest), worst["dbt_model_name"] == newest["_model"], "left")
    return joined.select(
        *HEALTH_GRAIN, "health_score", "success_rate_pct", "incident_rank", "incident_id", "start_time",
        "failure_category", "fix_suggestion",
    ).orderBy(F.col("incident_rank").asc_nulls_last())


def unreliable_spilling_models(health: DataFrame, incidents: DataFrame, max_rate: float = 90) -> DataFrame:
    """Health rows below ``max_rate`` success that spilled, with their incidents' distinct categories and fixes.

    Incidents are reduced to distinct (model, category) and (model, fix) pairs
    before collecting, so each array holds at most ten categories and one fix
    text per category.
    """
    rows = health.filter((F.col("success_rate_pct") < max_rate) & (F.col("spill_run_count") > 0))
    per_model = incidents.groupBy("dbt_model_name").agg(
        F.array_sort(F.collect_set("failure_category")).alias("failure_categories"),
        F.array_sort(F.collect_set("fix_suggestion")).alias("fixes"),
    )
    joined = rows.join(per_model, rows["dbt_model_name"] == per_model["dbt_model_name"], "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        rows["dbt_model_name"], rows["dbt_materialization"], rows["warehouse_name"], rows["success_rate_pct"],
        rows["spill_run_count"],
        F.coalesce(F.col("failure_categories"), empty).alias("failure_categories"),
        F.coalesce(F.col("fixes"), empty).alias("fixes"),
    )


def unresolved_failures(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Recent failures with no later success of the same model.

    The last success per model is a small aggregate (one row per model) joined
    back, instead of a pairwise comparison of runs.
    """
    since = dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    last_ok = (
        runs.filter(F.col("is_success") & F.col("dbt_model_name").isNotNull())
        .groupBy("dbt_model_name")
        .agg(F.max("start_time").alias("_last_success"))
    )
    failed = runs.filter(
        (F.col("execution_status") == "FAIL") & F.col("dbt_model_name").isNotNull() & (F.col("start_time") >= ts(since))
    )
    joined = failed.join(last_ok, "dbt_model_name", "left")
    return joined.filter(
        F.col("_last_success").isNull() | (F.col("_last_success") <= F.col("start_time"))
    ).select("query_id", "dbt_model_name", "start_time", "failure_category", "error_message")


def warehouse_load_by_hour(staged: DataFrame) -> DataFrame:
    """Statements, queue waits, spills and queued time per warehouse and hour."""
    return staged.groupBy("warehouse_name", "run_hour").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.coalesce(F.col("had_queue_wait"), F.lit(False))).alias("queued"),
        F.count_if(F.coalesce(F.col("has_spill"), F.lit(False))).alias("spilled"),
        F.sum("queued_overload_seconds").cast("decimal(28,3)").alias("queued_seconds"),
        F.avg("total_elapsed_seconds").cast("double").alias("avg_elapsed_seconds"),
    )


def invocation_summary(nodes: DataFrame, staged: DataFrame) -> DataFrame:
    """Per project invocation: nodes listed and what its statements did.

    Both sides are aggregated to one row per invocation before the join.
    """
    listed = nodes.groupBy("invocation_id").agg(
        F.first("target_name", ignorenulls=True).alias("target_name"),
        F.min("invoked_at").alias("invoked_at"),
        F.countDistinct("node_id").alias("nodes_listed"),
    )
    issued = (
        staged.filter(F.col("dbt_invocation_id").isNotNull())
        .groupBy(F.col("dbt_invocation_id").alias("invocation_id"))
        .agg(
            F.countDistinct("dbt_model_name").alias("nodes_with_statements"),
            F.count(F.lit(1)).alias("statements"),
            F.count_if(F.coalesce(F.col("execution_status") == "FAIL", F.lit(False))).alias("failures"),
            F.sum("total_elapsed_seconds").cast("decimal(28,3)").alias("elapsed_seconds"),
        )
    )
    out = listed.join(issued, "invocation_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "invocation_id", "target_name", "invoked_at", "nodes_listed",
        F.coalesce("nodes_with_statements", zero).alias("nodes_with_statements"),
        F.coalesce("statements", zero).alias("statements"),
        F.coalesce("failures", zero).alias("failures"),
        "elapsed_seconds",
    )


#: What a second on a warehouse costs, in seconds of the smallest size.
SIZE_FACTORS = {"X-Small": 1, "Small": 2, "Medium": 4, "Large": 8}


def cost_by_invocation(nodes: DataFrame, staged: DataFrame) -> DataFrame:
    """Running time per project invocation and target, weighted by warehouse size as a proxy for credits.

    A statement without a target takes the first one, by name, that ``nodes``
    lists for its invocation. Statements without a duration or a known size
    have no price and are counted apart. Statements are summed per invocation
    before the join, so one with very many of them is combined early.
    """
    factor = F.coalesce(*[F.when(F.col("warehouse_size") == size, F.lit(n)) for size, n in SIZE_FACTORS.items()])
    price = F.col("total_elapsed_seconds") * factor
    sums = staged.groupBy(F.col("dbt_invocation_id").alias("invocation_id"), "dbt_target").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(price.isNull()).alias("unpriced_statements"),
        F.sum("total_elapsed_seconds").alias("elapsed_seconds"),
        F.sum(price).alias("credit_seconds"),
    )
    listed = nodes.groupBy("invocation_id").agg(F.min("target_name").alias("listed_target"))
    return (
        sums.join(listed, "invocation_id", "left")
        .groupBy("invocation_id", F.coalesce("dbt_target", "listed_target").alias("target_name"))
        .agg(
            F.sum("statements").alias("statements"),
            F.sum("unpriced_statements").alias("unpriced_statements"),
            F.sum("elapsed_seconds").cast("decimal(28,3)").alias("elapsed_seconds"),
            F.sum("credit_seconds").cast("decimal(28,3)").alias("credit_seconds"),
        )
    )


def success_rate(successes, runs):
    """Percent of successful runs, half up to 1 place."""
    return ratio_half_up(successes * 100, runs, 1)


def incident_recurrence(incidents: DataFrame, within_hours: int = 24) -> DataFrame:
    """How often each model's incidents of one category recur soon after the previous one.

    ``recurrences`` counts incidents that started at most ``within_hours`` after
    the previous incident of the same model and category; a high share points
    at a flaky or still-broken model rather than a one-off.

    The previous incident is found without putting a whole (model, category)
    group in one window partition: a window per day handles all but the first
    incident of each day, and a window over the per-day summaries (one row per
    day and group) supplies the last incident of the previous active day.
    """
    keys = ["dbt_model_name", "failure_category"]
    dated = incidents.select(*keys, "start_time").filter(F.col("start_time").isNotNull()).withColumn(
        "_day", F.to_date("start_time")
    )
    daily = dated.groupBy(*keys, "_day").agg(F.max("start_time").alias("_day_last"))
    prev_day_last = daily.withColumn(
        "_carry", F.lag("_day_last").over(Window.partitionBy(*keys).orderBy("_day"))
    ).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_day").alias("_kday"), "_carry")
    in_day = Window.partitionBy(*keys, "_day").orderBy("start_time")
    with_prev = dated.withColumn("_prev", F.lag("start_time").over(in_day))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_day") == F.col("_kday")]
    joined = with_prev.join(prev_day_last, cond, "left").withColumn("_prev", F.coalesce("_prev", "_carry"))
    gap = micros_between(F.col("_prev"), F.col("start_time"))
    soon = F.col("_prev").isNotNull() & (gap <= F.lit(within_hours * 3_600_000_000))
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(soon).alias("recurrences"),
        F.min("start_time").alias("first_at"),
        F.max("start_time").alias("last_at"),
    )


def warehouse_right_sizing(staged: DataFrame) -> DataFrame:
    """Per warehouse and size: how its statements behaved while it had that size.

    Spill and queue-wait rates (percent, half up to 1 place), failures, average
    duration, data scanned and the first and last time the size was seen,
    so a resize can be judged by comparing a warehouse's rows before and after.
    One map-side-combined aggregation over the staged runs.
    """
    agg = staged.groupBy("warehouse_name", "warehouse_size").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.coalesce(F.col("has_spill"), F.lit(False))).alias("spilled"),
        F.count_if(F.coalesce(F.col("had_queue_wait"), F.lit(False))).alias("queued"),
        F.count_if(F.coalesce(F.col("execution_status") == "FAIL", F.lit(False))).alias("failures"),
        F.avg("total_elapsed_seconds").cast("double").alias("avg_elapsed_seconds"),
        F.sum("gb_scanned").cast("decimal(28,2)").alias("total_gb_scanned"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )
    return agg.withColumns(
        {
            "spill_rate_pct": ratio_half_up(F.col("spilled") * 100, F.col("statements"), 1).cast("double"),
            "queue_rate_pct": ratio_half_up(F.col("queued") * 100, F.col("statements"), 1).cast("double"),
        }
    )


def model_outages(staged: DataFrame) -> DataFrame:
    """How long each model's data was stale: every stretch of failed runs until the next good one.

    A run is one invocation of a model in one database. It is bad if a statement
    failed and good if all succeeded; other runs don't count. ``ended_at`` is NULL
    while no good run has followed.
    """
    model = ["database_name", "dbt_model_name"]
    statements = staged.filter("dbt_resource_type = 'model'").dropna(subset=["dbt_model_name", "dbt_invocation_id"])
    runs = statements.groupBy(*model, "dbt_invocation_id").agg(
        F.min("start_time").alias("at"), F.count_if(F.col("execution_status") == "FAIL").alias("failed"),
        F.every(F.col("execution_status") == "SUCCESS").alias("good"),
    ).filter("good or failed > 0")
    # Runs between two good ones share the number of good runs before them; the good run that ends them has it too.
    before = Window.partitionBy(*model).orderBy("at", "good").rowsBetween(Window.unboundedPreceding, -1)
    stretches = runs.withColumn("stretch", F.coalesce(F.count_if("good").over(before), F.lit(0))).groupBy(*model, "stretch").agg(
        F.min(F.when(~F.col("good"), F.col("at"))).alias("started_at"), F.min(F.when(F.col("good"), F.col("at"))).alias("ended_at"),
        F.count_if(~F.col("good")).alias("failed_runs"), F.sum("failed").alias("failed_statements"),
    ).filter("failed_runs > 0")
    hours = micros_between("started_at", "ended_at") / F.lit(3.6e9)
    return stretches.select(*model, "started_at", "ended_at", hours.alias("outage_hours"), "failed_runs", "failed_statements")

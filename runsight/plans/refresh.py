"""Multi-step plans over a store: enrichment passes, the refresh cycle, project runs, backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsight.operators import incidents as inc
from runsight.operators import marts, samples
from runsight.operators.quality import check_not_null, check_unique
from runsight.plans import loads
from runsight.plans.search_index import SegmentedIndex
from runsight.plans.store import MonitorStore, materialize_table, materialize_view

INCIDENTS = "incidents"
RUN_METRICS = "run_metrics"
MODEL_HEALTH = "model_health"


def enrich_pass(store: MonitorStore, as_of, **kw) -> DataFrame:
    """Enrich staged candidates not yet in the incidents table and append them.

    Known ids are removed by an anti join before any model call, so a rerun
    adds nothing and stored rows never change.
    """
    staged = loads.read_staged(store)
    stored = store.read(INCIDENTS)
    fresh = inc.enrich_incidents(staged, as_of, stored=stored, **kw)
    return store.append(INCIDENTS, fresh)


def hourly_task(store: MonitorStore, history: DataFrame, as_of, fixer=None) -> DataFrame:
    """The scheduled task between full refreshes: append new problem runs and enrich them in short form.

    The text model gets the short instruction, and the bare description is the
    summary until summaries are rewritten. Returns the incidents table.
    """
    loads.append_problem_runs(store, history)
    return enrich_pass(store, as_of, fixer=fixer, summary_style="hourly", instruction=inc.HOURLY_INSTRUCTION)


def rewrite_pass(store: MonitorStore) -> DataFrame:
    """Rewrite summaries into their final form, as a new version of the incidents table."""
    return store.overwrite(INCIDENTS, inc.rewrite_summaries(store.read(INCIDENTS)))


def rebuild_marts(store: MonitorStore, as_of, incidents: DataFrame | None = None) -> DataFrame:
    """Overwrite run metrics and model health from the stored staged runs and incidents."""
    incidents = store.read(INCIDENTS) if incidents is None else incidents
    runs = store.overwrite(RUN_METRICS, marts.run_metrics(loads.read_staged(store), incidents))
    return store.overwrite(MODEL_HEALTH, marts.model_health(runs, as_of))


def refresh_index(store: MonitorStore, incidents: DataFrame | None = None, statements: DataFrame | None = None) -> DataFrame:
    """Bring the search index up to date with the stored incidents, tokenising only what changed; returns the postings."""
    incidents = store.read(INCIDENTS) if incidents is None else incidents
    return SegmentedIndex(store).refresh(incidents, statements)


def refresh_cycle(store: MonitorStore, history: DataFrame, as_of, lookback=dt.timedelta(hours=loads.LOOKBACK_HOURS)) -> DataFrame:
    """One scheduled cycle: look-back load, new incidents, summaries, both marts, the index.

    Every step is keyed or rebuilt from stored tables, so running the cycle
    again changes no table. Returns the model-health table.
    """
    loads.incremental_load(store, history, lookback)
    enrich_pass(store, as_of)
    rewrite_pass(store)
    health = rebuild_marts(store, as_of)
    refresh_index(store)
    return health


# Each project model with its materialization and the models it reads.
PROJECT_MODELS = {
    "stg_dbt_query_history": ("incremental", []),
    "dbt_pipeline_incidents": ("table", ["stg_dbt_query_history"]),
    "fct_dbt_run_metrics": ("table", ["stg_dbt_query_history", "dbt_pipeline_incidents"]),
    "fct_dbt_model_health": ("table", ["fct_dbt_run_metrics"]),
    "stg_order_header": ("view", []),
    "stg_franchise": ("view", []),
    "my_first_dbt_model": ("table", []),
    "my_second_dbt_model": ("view", ["my_first_dbt_model"]),
}
# Models whose rows the run reports; the incidents table is built but not listed.
REPORTED_MODELS = [
    "stg_dbt_query_history", "fct_dbt_run_metrics", "fct_dbt_model_health", "stg_order_header",
    "stg_franchise", "my_first_dbt_model", "my_second_dbt_model",
]


def build_order(models: dict = PROJECT_MODELS) -> list[str]:
    """Models in an order where every model comes after the models it reads."""
    from graphlib import TopologicalSorter

    return list(TopologicalSorter({name: deps for name, (_, deps) in models.items()}).static_order())


def run_project(spark: SparkSession, store: MonitorStore, history: DataFrame, orders: DataFrame,
                franchise: DataFrame, as_of) -> DataFrame:
    """Build every model in dependency order and report the rows each one holds.

    Data tests run after their models and their failures are stored.
    """
    builders = {
        "stg_dbt_query_history": lambda built: loads.first_load(store, history, as_of),
        "dbt_pipeline_incidents": lambda built: store.append(
            INCIDENTS, inc.enrich_incidents(built["stg_dbt_query_history"], as_of)
        ),
        "fct_dbt_run_metrics": lambda built: store.overwrite(
            RUN_METRICS, marts.run_metrics(built["stg_dbt_query_history"], built["dbt_pipeline_incidents"])
        ),
        "fct_dbt_model_health": lambda built: store.overwrite(
            MODEL_HEALTH, marts.model_health(built["fct_dbt_run_metrics"], as_of)
        ),
        "stg_order_header": lambda built: materialize_view(samples.stage_orders(orders), "stg_order_header"),
        "stg_franchise": lambda built: materialize_view(samples.stage_franchises(franchise), "stg_franchise"),
        "my_first_dbt_model": lambda built: materialize_table(
            store, samples.first_starter_model(spark), "my_first_dbt_model"
        ),
        "my_second_dbt_model": lambda built: materialize_view(
            samples.second_starter_model(built["my_first_dbt_model"]), "my_second_dbt_model"
        ),
    }
    built: dict[str, DataFrame] = {}
    for name in build_order():
        built[name] = builders[name](built)
    first, second = built["my_first_dbt_model"], built["my_second_dbt_model"]
    failures = (
        check_unique(first, ["id"]).select(F.lit("unique_my_first_dbt_model_id").alias("test"))
        .unionByName(check_not_null(first, "id").select(F.lit("not_null_my_first_dbt_model_id").alias("test")))
        .unionByName(check_unique(second, ["id"]).select(F.lit("unique_my_second_dbt_model_id").alias("test")))
        .unionByName(check_not_null(second, "id").select(F.lit("not_null_my_second_dbt_model_id").alias("test")))
    )
    store.overwrite("test_failures", failures)
    counts = [
        built[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(PROJECT_MODELS[name][0]).alias("materialization"), "row_count"
        )
        for name in REPORTED_MODELS
    ]
    return samples.union_all(*counts)


def backfill_health(store: MonitorStore, runs: DataFrame, first_day, last_day, window_days: int = 30) -> DataFrame:
    """The health mart as of each midnight from ``first_day`` to ``last_day``, over a trailing window.

    Each run is copied to the snapshots whose window holds it (at most
    ``window_days`` copies), then one aggregation computes every snapshot.
    """
    first_day = dt.date.fromisoformat(str(first_day))
    last_day = dt.date.fromisoformat(str(last_day))
    day = F.to_date(F.col("start_time"))
    lo = F.greatest(F.date_add(day, 1), F.lit(first_day))
    hi = F.least(F.date_add(day, window_days), F.lit(last_day))
    spread = runs.filter(lo <= hi).withColumn("snapshot_date", F.explode(F.sequence(lo, hi)))
    spread = spread.withColumn("_clock", F.col("snapshot_date").cast("timestamp_ntz"))
    daily = marts.model_health(spread, "_clock", by=["snapshot_date"])
    return store.write_partitioned("model_health_daily", daily, "snapshot_date").select(
        "snapshot_date", *marts.HEALTH_COLUMNS
    )

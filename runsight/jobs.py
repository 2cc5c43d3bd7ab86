"""Job entry points: each takes a session and the folder holding the input tables.

They are the monitor's standard jobs and reports, run as of a reporting clock.
The clock defaults to ``REPORT_CLOCK`` and can be changed per session with
``spark.conf.set("runsight.as_of", "YYYY-MM-DD HH:MM:SS")``. Jobs that keep
state write it to a fresh ``MonitorStore`` under ``spark.checkpoint.dir`` and
return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from runsight.operators import incidents as inc
from runsight.operators import marts, reports, staging
from runsight.sources import scan_query_history, table_path

# The reporting clock of the bundled jobs: the end of the monitored span.
REPORT_CLOCK = "2026-12-01 00:00:00"
# Where the bundled incremental-load jobs split the log into a first and a second delivery.
SPLIT_CLOCK = "2026-11-20 00:00:00"
# The model the single-model health lookup reports on.
LOOKUP_MODEL = "fct_order_line_items"


def as_of(spark: SparkSession) -> dt.datetime:
    """The reporting clock of this session."""
    return dt.datetime.fromisoformat(spark.conf.get("runsight.as_of", REPORT_CLOCK))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_query_history(spark, table_path(data_dir, "query_history"))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-load staged runs: the last 30 days before the clock."""
    return staging.stage_runs(history(spark, data_dir), as_of(spark))


def staged_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged runs over the whole log, without the 30-day bound."""
    return staging.stage_runs(history(spark, data_dir), days=None)


def incidents_of(spark: SparkSession, staged_runs: DataFrame) -> DataFrame:
    """Incidents of a staged table, as first enriched (draft summaries)."""
    return inc.enrich_incidents(staged_runs, as_of(spark))


def incidents_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of the first load with summaries rewritten to their searchable form."""
    return inc.rewrite_summaries(incidents_of(spark, staged(spark, data_dir)))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return marts.run_metrics(s, incidents_of(spark, s))


def health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health mart. It reads no incident column, and the run-metrics join keeps
    every staged row exactly once, so it is computed from the staged runs directly
    and skips enrichment altogether."""
    return marts.model_health(staged(spark, data_dir).select(*marts.RUN_METRIC_COLUMNS), as_of(spark))


# Staging and enrichment ------------------------------------------------------


def stage_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the staged-runs table, written partitioned by run_date."""
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, "stage")
    out = store.write_partitioned("staged_runs", staged(spark, data_dir), "run_date")
    return out.select(*staging.STAGED_COLUMNS)


def inspect_staged_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged runs, listed for reading their status and flags."""
    return reports.inspect_staged_flags(staged(spark, data_dir))


def inspect_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log, newest first."""
    return reports.inspect_raw_history(history(spark, data_dir))


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the first load's incidents and append them to an empty incidents table."""
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, "incidents")
    return store.append("incidents", incidents_of(spark, staged(spark, data_dir)))


def describe_failed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return (
        s.filter(s.execution_status == "FAIL")
        .select(*inc.INCIDENT_INPUT_COLUMNS)
        .transform(inc.describe_incidents)
        .select("query_id", "incident_description")
    )


def describe_slow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    s = staged(spark, data_dir)
    not_failed = F.coalesce(F.col("execution_status") != "FAIL", F.lit(True))
    problem = F.col("slow_run_flag").isNotNull() | F.coalesce(F.col("has_spill"), F.lit(False))
    return (
        s.filter(not_failed & problem)
        .select(*inc.INCIDENT_INPUT_COLUMNS)
        .transform(inc.describe_incidents)
        .select("query_id", "incident_description")
    )


def _described_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.select_incidents(staged(spark, data_dir)).transform(inc.describe_incidents)


def classify_incident_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _described_candidates(spark, data_dir).transform(inc.classify_incidents).select(
        "query_id", "failure_category"
    )


def fix_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _described_candidates(spark, data_dir).transform(inc.build_fix_prompts).select("query_id", "prompt")


def draft_incident_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    return _described_candidates(spark, data_dir).select(
        "query_id",
        inc.draft_summary().alias("incident_summary"),
        F.col("incident_description").alias("hourly_summary"),
    )


def rewrite_incident_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, store, then rewrite the summaries as a new version of the incidents table."""
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, "incidents")
    stored = store.append("incidents", incidents_of(spark, staged(spark, data_dir)))
    return store.overwrite("incidents", inc.rewrite_summaries(stored))


# Marts -----------------------------------------------------------------------


def build_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.plans.store import MonitorStore

    return MonitorStore.create(spark, "marts").overwrite("run_metrics", runs(spark, data_dir))


def build_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.plans.store import MonitorStore

    return MonitorStore.create(spark, "marts").overwrite("model_health", health(spark, data_dir))


# Verified reports --------------------------------------------------------------


def overall_health_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_health_ranking(health(spark, data_dir))


def most_unreliable_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_unreliable_models(health(spark, data_dir))


def slowest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slowest_models(health(spark, data_dir))


def models_getting_slower(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.models_getting_slower(health(spark, data_dir))


def failures_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failures_last_7_days(runs(spark, data_dir), as_of(spark))


def failures_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failures_by_category(runs(spark, data_dir))


def most_expensive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_expensive_models(health(spark, data_dir))


def model_health_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_health_lookup(health(spark, data_dir), LOOKUP_MODEL)


def recent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_incidents(incidents_final(spark, data_dir))


def timeout_count_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timeout_count_last_7_days(runs(spark, data_dir), as_of(spark))


def timeout_incidents_with_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timeout_incidents_with_fixes(incidents_final(spark, data_dir), as_of(spark))


# Semantic-layer rollups -------------------------------------------------------


def health_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.metrics import HEALTH_MEASURES, health_metrics

    return health_metrics(health(spark, data_dir), ["dbt_model_name"], list(HEALTH_MEASURES))


def health_metrics_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.metrics import HEALTH_MEASURES, health_metrics

    return health_metrics(health(spark, data_dir), ["warehouse_name", "is_slowing_down"], list(HEALTH_MEASURES))


def run_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.metrics import run_metric_rollup as rollup

    return rollup(runs(spark, data_dir))


def run_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.metrics import run_metric_trend as trend

    return trend(runs(spark, data_dir))


def declared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each declared name or synonym means in the two marts, with the measures' overall values."""
    from runsight.operators import metrics

    # The run measures need no incident column, so staged runs stand for the run-metrics mart.
    return metrics.declared_terms(health(spark, data_dir), staged(spark, data_dir))


def approx_duration_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p95 per health group; one pass with bounded memory per group."""
    from pyspark.sql import functions as F

    models = runs(spark, data_dir).filter(F.col("dbt_resource_type") == "model")
    secs = F.col("total_elapsed_seconds").cast("double")
    return models.groupBy(*marts.HEALTH_GRAIN).agg(
        F.count(secs).alias("n"),
        F.percentile_approx(secs, F.lit(0.95), F.lit(10000)).alias("p95_approx"),
    )


# Investigations -----------------------------------------------------------------


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import month_over_month as mom

    return mom(staged_all(spark, data_dir))


def incidents_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import incidents_in_period as period

    end = as_of(spark)
    return period(incidents_final(spark, data_dir), end - dt.timedelta(days=1), end)


def most_failing_model_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import most_failing_model_incidents as top

    return top(health(spark, data_dir), incidents_final(spark, data_dir))


def unhealthiest_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import unhealthiest_model_report as worst

    return worst(health(spark, data_dir), incidents_final(spark, data_dir))


def unreliable_spilling_models(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import unreliable_spilling_models as spilling

    return spilling(health(spark, data_dir), incidents_final(spark, data_dir))


def unresolved_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import unresolved_failures as unresolved

    return unresolved(runs(spark, data_dir), as_of(spark))


def warehouse_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import warehouse_load_by_hour as load

    return load(staged(spark, data_dir))


def invocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.investigations import invocation_summary as summary
    from runsight.sources import scan_source

    return summary(scan_source(spark, data_dir, "run_nodes"), staged_all(spark, data_dir))


def cost_by_invocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted running time per project invocation and target, over the whole log."""
    from runsight.operators.investigations import cost_by_invocation as cost
    from runsight.sources import scan_source

    return cost(scan_source(spark, data_dir, "run_nodes"), staged_all(spark, data_dir))


# Data checks ----------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.quality import check_unique

    return check_unique(history(spark, data_dir).select("query_id"), ["query_id"])


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.quality import check_not_null

    return check_not_null(staged(spark, data_dir), "dbt_materialization").select(
        "query_id", "dbt_model_name", "run_date"
    )


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.quality import check_primary_key

    s = staged(spark, data_dir)
    incidents = incidents_of(spark, s)
    run_facts = marts.run_metrics(s, incidents)
    mart = marts.model_health(run_facts, as_of(spark))
    return (
        check_primary_key(mart, "fct_dbt_model_health", "dbt_model_name")
        .unionByName(check_primary_key(run_facts, "fct_dbt_run_metrics", "query_id"))
        .unionByName(check_primary_key(incidents, "dbt_pipeline_incidents", "incident_id"))
    )


def tag_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per tag-filter reason; the rejected records are kept in a quarantine table."""
    from pyspark.sql import functions as F

    from runsight.operators.quality import tag_reasons
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, "quarantine")
    reasons = tag_reasons(history(spark, data_dir))
    store.overwrite("tag_rejects", reasons.filter(F.col("reason") != "accepted"))
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("query_id").alias("statements")
    )


def history_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.quality import history_freshness as freshness

    return freshness(history(spark, data_dir), as_of(spark))


# Sample models --------------------------------------------------------------------


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.samples import stage_orders as orders
    from runsight.sources import scan_source

    staged_orders = orders(scan_source(spark, data_dir, "order_header"))
    staged_orders.createOrReplaceTempView("stg_order_header")
    return spark.table("stg_order_header")


def stage_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.samples import stage_franchises as franchises
    from runsight.sources import scan_source

    staged_franchises = franchises(scan_source(spark, data_dir, "franchise"))
    staged_franchises.createOrReplaceTempView("stg_franchise")
    return spark.table("stg_franchise")


def build_query_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators.samples import build_query_tags as tags
    from runsight.sources import scan_source

    return tags(scan_source(spark, data_dir, "run_nodes"))


# Incident search ------------------------------------------------------------------


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postings and documents; return the postings."""
    from runsight.operators import search as srch
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, "search")
    # Incidents are written once and indexed from the stored rows.
    post, docs = srch.build_search_index(store.overwrite("incidents", incidents_final(spark, data_dir)))
    store.overwrite("documents", docs)
    return store.overwrite("postings", post)


def _block_index(spark: SparkSession, data_dir: str):
    from runsight.operators.search_blocks import build_block_index
    from runsight.plans.workspace import written

    return build_block_index(written(incidents_final(spark, data_dir), "search-incidents"))


def _requests(spark: SparkSession, data_dir: str):
    from runsight.operators import search as srch
    from runsight.sources import scan_source

    return srch.parse_requests(scan_source(spark, data_dir, "search_requests"))


def search_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request; invalid ones go to a quarantine table with their reason."""
    from runsight.operators import search as srch
    from runsight.operators.search_blocks import search
    from runsight.plans.store import MonitorStore

    parsed = _requests(spark, data_dir)
    MonitorStore.create(spark, "quarantine").overwrite("search_rejects", srch.rejected_requests(parsed))
    return search(_block_index(spark, data_dir), parsed)


def search_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.operators import search as srch
    from runsight.operators.search_blocks import search

    index, parsed = _block_index(spark, data_dir), _requests(spark, data_dir)
    return srch.search_results_json(search(index, parsed), index.documents, parsed)


def search_with_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spill-related incidents on small warehouses during the last week."""
    from runsight.operators.search_blocks import search_one

    since = (as_of(spark) - dt.timedelta(days=7)).isoformat(sep=" ")
    where = {"warehouse_size": "Small", "since": since}
    return search_one(_block_index(spark, data_dir), "warehouse too small spill", where, limit=5)


# Incremental loads, refresh and backfill ---------------------------------------------


def _first_load_store(spark: SparkSession, data_dir: str, name: str):
    from runsight.plans import loads
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, name)
    early, late = loads.split_by_arrival(history(spark, data_dir), SPLIT_CLOCK)
    loads.first_load(store, early, SPLIT_CLOCK)
    return store, late


def load_history_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the early deliveries, then a strict high-water-mark load of the rest."""
    from runsight.plans import loads

    store, late = _first_load_store(spark, data_dir, "strict")
    return loads.incremental_load(store, late)


def load_history_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then a load that re-reads two hours before the mark and upserts."""
    from runsight.plans import loads

    store, late = _first_load_store(spark, data_dir, "lookback")
    return loads.incremental_load(store, late, dt.timedelta(hours=loads.LOOKBACK_HOURS))


def append_problem_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then the hourly variant that appends only new failed or slow records."""
    from runsight.plans import loads

    store, late = _first_load_store(spark, data_dir, "append")
    return loads.append_problem_runs(store, late)


def missed_by_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records a strict load after the first load would skip."""
    from runsight.plans import loads

    store, late = _first_load_store(spark, data_dir, "missed")
    return loads.missed_by_mark(loads.read_staged(store), late, loads.high_water_mark(store))


def hourly_refresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged table after hourly look-back loads from the split to the clock."""
    from runsight.plans import loads

    store, late = _first_load_store(spark, data_dir, "replay")
    return loads.replay_hourly(store, late, SPLIT_CLOCK, as_of(spark))


def _two_pass_store(spark: SparkSession, data_dir: str, name: str):
    """First load and first enrichment at the split, then the look-back load up to the clock."""
    from runsight.plans import loads, refresh

    store, late = _first_load_store(spark, data_dir, name)
    refresh.enrich_pass(store, SPLIT_CLOCK)
    return store, late


def enrich_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second enrichment pass after the look-back load adds only unseen statements."""
    from runsight.plans import loads, refresh

    store, late = _two_pass_store(spark, data_dir, "enrich2")
    loads.incremental_load(store, late, dt.timedelta(hours=loads.LOOKBACK_HOURS))
    return refresh.enrich_pass(store, as_of(spark))


def run_hourly_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incidents table after the hourly task has run on what arrived since the first enrichment."""
    from runsight.operators import classifier
    from runsight.plans import refresh

    store, late = _two_pass_store(spark, data_dir, "hourly")
    fixer = classifier.pandas_fix_backend(classifier.template_generator)
    return refresh.hourly_task(store, late, as_of(spark), fixer)


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the first pass, add the second pass, then refresh the index incrementally."""
    from runsight.plans import loads, refresh

    store, late = _two_pass_store(spark, data_dir, "reindex")
    refresh.rewrite_pass(store)
    refresh.refresh_index(store)
    loads.incremental_load(store, late, dt.timedelta(hours=loads.LOOKBACK_HOURS))
    refresh.enrich_pass(store, as_of(spark))
    refresh.rewrite_pass(store)
    return refresh.refresh_index(store)


def refresh_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled refresh cycle on top of the first load and its enrichment."""
    from runsight.plans import refresh

    store, late = _two_pass_store(spark, data_dir, "refresh")
    refresh.rewrite_pass(store)
    refresh.refresh_index(store)
    return refresh.refresh_cycle(store, late, as_of(spark))


def run_project_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start project run: every model built in order, with its row count."""
    from runsight.plans import refresh
    from runsight.plans.store import MonitorStore
    from runsight.sources import scan_source

    store = MonitorStore.create(spark, "project")
    return refresh.run_project(
        spark, store, history(spark, data_dir), scan_source(spark, data_dir, "order_header"),
        scan_source(spark, data_dir, "franchise"), as_of(spark),
    )


def backfill_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model health as of each midnight of the last 30 days before the clock."""
    from runsight.plans import refresh
    from runsight.plans.store import MonitorStore

    store = MonitorStore.create(spark, "backfill")
    s = staged_all(spark, data_dir)
    incidents = store.append("incidents", incidents_of(spark, s))
    run_facts = store.overwrite("run_metrics", marts.run_metrics(s, incidents))
    last = as_of(spark).date()
    return refresh.backfill_health(store, run_facts, last - dt.timedelta(days=29), last)


# Streaming --------------------------------------------------------------------------


def _stream_setup(spark: SparkSession, data_dir: str, name: str):
    from runsight.plans.store import MonitorStore
    from runsight.streaming import monitor

    store = MonitorStore.create(spark, name)
    # Written as a pattern, the path finds the log whether it is one file or a folder of files.
    stream = monitor.read_history_stream(spark, f"{table_path(data_dir, 'query_history')[:-1]}[t]")
    return store, stream, f"{store.root}/_checkpoint"


def stream_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.streaming import monitor

    return monitor.stream_staged_runs(*_stream_setup(spark, data_dir, "stream-staged"))


def stream_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.streaming import monitor

    return monitor.stream_new_incidents(*_stream_setup(spark, data_dir, "stream-incidents"))


def stream_warehouse_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.streaming import monitor

    return monitor.stream_warehouse_hourly_load(*_stream_setup(spark, data_dir, "stream-load"))


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    from runsight.streaming import monitor

    return monitor.stream_monitor(*_stream_setup(spark, data_dir, "stream-monitor"), as_of(spark))


# Learned classification and text-model backends ---------------------------------------


def _incident_candidates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    s = staged_all(spark, data_dir)
    return inc.select_incidents(s).withColumn("incident_id", inc.incident_id(F.col("query_id")))


def train_incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on triage labels, report held-out accuracy, predict every incident's category."""
    import logging

    from runsight.operators import classifier
    from runsight.plans.store import MonitorStore
    from runsight.sources import scan_source

    store = MonitorStore.create(spark, "classifier")
    candidates = store.overwrite("incident_candidates", _incident_candidates_all(spark, data_dir))
    model, predictions, report = classifier.train_incident_classifier(
        candidates, scan_source(spark, data_dir, "incident_labels")
    )
    stored_report = store.overwrite("holdout_report", report)
    logging.getLogger(__name__).info("incident classifier hold-out: %s", stored_report.first())
    return predictions


def classify_incidents_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the first load's incidents with a trained text model as the backend."""
    from runsight.operators import classifier
    from runsight.sources import scan_source

    model, _, _ = classifier.train_incident_classifier(
        _incident_candidates_all(spark, data_dir), scan_source(spark, data_dir, "incident_labels")
    )
    described = inc.select_incidents(staged(spark, data_dir)).transform(inc.describe_incidents)
    return inc.classify_incidents(described, backend=classifier.model_classifier(model)).select(
        "query_id", "failure_category"
    )


def generate_fix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix suggestions from a batch text generator run with mapInPandas, trimmed."""
    from runsight.operators import classifier

    described = inc.select_incidents(staged(spark, data_dir)).transform(inc.describe_incidents)
    classified = inc.classify_incidents(described)
    backend = classifier.pandas_fix_backend(classifier.template_generator)
    return inc.suggest_fixes(classified, backend=backend).select("query_id", "failure_category", "fix_suggestion")


def semantic_incident_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every search request by meaning: words, word pieces and words learned to be related."""
    from runsight.operators import semantic
    from runsight.plans.workspace import written

    index, vectors = semantic.build_semantic_index(written(incidents_final(spark, data_dir), "search-incidents"))
    return semantic.semantic_search(index, vectors, _requests(spark, data_dir))


def incident_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and category: incidents and how many recurred within a day of the previous one."""
    from runsight.operators.investigations import incident_recurrence as recurrence

    return recurrence(incidents_final(spark, data_dir))


def warehouse_right_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spill and queue rates per warehouse and size over the whole log, to judge resizes."""
    from runsight.operators.investigations import warehouse_right_sizing as sizing

    return sizing(staged_all(spark, data_dir))


# Causes ------------------------------------------------------------------------------


def group_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct problems behind all failures; those first seen in the last week are new."""
    from runsight.operators import diagnostics

    return diagnostics.group_error_messages(staged_all(spark, data_dir), as_of(spark) - dt.timedelta(days=7))


def score_failure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned failure categories against the on-call engineers' labels."""
    from runsight.operators import diagnostics
    from runsight.operators.classifier import normalise_labels
    from runsight.sources import scan_source

    labels = normalise_labels(scan_source(spark, data_dir, "incident_labels"))
    return diagnostics.score_failure_categories(incidents_of(spark, staged_all(spark, data_dir)), labels)


def find_slowdown_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each model's usual duration has another level."""
    from runsight.functions.quantiles import exact_percentile
    from runsight.operators import diagnostics

    s = staged_all(spark, data_dir).filter("dbt_resource_type = 'model' and is_success and total_elapsed_seconds > 0")
    timed = s.filter("dbt_model_name is not null")
    return diagnostics.find_slowdown_onset(
        exact_percentile(timed, ["dbt_model_name", "run_date"], "total_elapsed_seconds", 0.5, "seconds")
    )


def warehouse_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working time and concurrency per warehouse and hour, over every statement of the log."""
    from runsight.operators import diagnostics

    return diagnostics.warehouse_busy_time(history(spark, data_dir))


def queue_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models whose statements ran while others waited in the same warehouse's queue."""
    from runsight.operators import diagnostics

    return diagnostics.queue_blockers(staged_all(spark, data_dir))


def fixes_that_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failure, the most similar earlier one that was overcome, and what had changed by then."""
    from runsight.operators import experience
    from runsight.sources import scan_source

    return experience.fixes_that_worked(staged_all(spark, data_dir), scan_source(spark, data_dir, "incident_labels"))


def model_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of failed runs of a model until its next good run, over the whole log."""
    from runsight.operators import investigations

    return investigations.model_outages(staged_all(spark, data_dir))

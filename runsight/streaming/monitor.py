"""The monitor as Structured Streaming jobs over arriving query-log files.

Each micro-batch goes through ``foreachBatch`` into keyed, idempotent writes on
a ``MonitorStore``: staged runs are upserted by ``query_id`` with the latest
``end_time`` winning, so replaying a batch, restarting from the checkpoint or
receiving files out of order all converge on the same tables. No watermark is
used: late records are the point of the exercise, and every derived table is
recomputed from the stored rows for the keys a batch touched.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsight.operators import incidents as inc
from runsight.operators import marts
from runsight.operators.investigations import warehouse_load_by_hour
from runsight.operators.staging import STAGED_COLUMNS, latest_record, latest_stored_record, stage_records
from runsight.plans import loads, refresh
from runsight.plans.store import MonitorStore, part_name
from runsight.plans.workspace import written
from runsight.sources import QUERY_HISTORY_SCHEMA

HOURLY_LOAD = "warehouse_hourly_load"
STREAM_INCIDENTS = "incidents_by_day"
STREAM_RUN_METRICS = "run_metrics_by_day"
LOAD_KEYS = ["warehouse_name", "run_hour"]


def read_history_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The query log as a stream of Parquet files arriving in ``folder``.

    ``pattern`` selects the log's files by name when the folder holds others too.
    """
    reader = spark.readStream.schema(QUERY_HISTORY_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def upsert_staged(store: MonitorStore, batch: DataFrame, epoch: str | None = None) -> DataFrame:
    """Stage a micro-batch and upsert it; an older record never replaces a newer one.

    Returns the ids whose stored row the batch changed (new statements, or a
    later record of a known one). With ``epoch`` they are recorded under the
    batch's epoch before the upsert, so a replayed batch gets the same ids back
    even though its rows are already stored.
    """
    name = None if epoch is None else f"changed_keys_{epoch}"
    if name is not None:
        recorded = store.read(name)
        if recorded is not None:
            store.upsert(loads.STAGED, latest_record(stage_records(batch)), "query_id", "run_date", order="end_time")
            return recorded
    staged = latest_stored_record(written(stage_records(batch), "staged-batch", "zstd"))
    stored = loads.read_staged(store)
    if stored is None:
        changed = staged.select("query_id")
    else:
        days = store.parts_holding(loads.STAGED, staged, "query_id", "run_date")
        prev = stored.filter(part_name("run_date").isin(*days)).select("query_id", F.col("end_time").alias("_prev_end"), F.lit(True).alias("_known"))
        end, before = F.col("end_time"), F.col("_prev_end")
        newer = F.col("_known").isNull() | (end > before) | (before.isNull() & end.isNotNull())
        changed = staged.join(prev, "query_id", "left").filter(newer).select("query_id")
    keys = store.overwrite(name or "changed_keys", changed)
    store.upsert(loads.STAGED, staged, "query_id", "run_date", order="end_time")
    return keys


def _unless_all(store: MonitorStore, keys: DataFrame) -> DataFrame | None:
    """``keys``, or None if they are all stored statements, as after a first batch; then no table has to be joined with them."""
    known = "query_id is not null"
    return None if keys.filter(known).count() == loads.read_staged(store).filter(known).count() else keys


def _rows_of(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """The rows of the statements in ``keys``, or of all."""
    return rows.filter("query_id is not null") if keys is None else rows.join(keys, "query_id", "left_semi")


def read_incidents(store: MonitorStore) -> DataFrame | None:
    """The active streamed incidents, in the incidents table's columns."""
    df = store.read(STREAM_INCIDENTS)
    return None if df is None else df.filter(F.col("_active")).select(*inc.INCIDENT_COLUMNS)


def incidents_or_empty(store: MonitorStore) -> DataFrame:
    """The active streamed incidents, or an empty frame of the same shape before the first one."""
    found = read_incidents(store)
    if found is not None:
        return found
    return inc.enrich(inc.select_incidents(loads.read_staged(store).filter(F.lit(False))), None)


def upsert_incidents(store: MonitorStore, keys: DataFrame, clock=None, final_summaries: bool = False) -> None:
    """Re-derive the incidents of statements whose stored row changed.

    A statement whose final row is no longer a candidate loses its incident; an
    updated one keeps the time it was first emitted. Only changed rows reach the
    classifier and fix model, so each incident version is enriched once.

    Incidents are stored partitioned by the day they started and upserted like
    staged runs, so a micro-batch rewrites only the days it touches. A removed
    incident stays as an inactive row, which keeps its day's partition from
    ever becoming empty (and so stale) under dynamic partition overwrite.
    """
    staged = _rows_of(loads.read_staged(store), _unless_all(store, keys))
    fresh = inc.enrich(inc.select_incidents(staged), clock)
    if final_summaries:
        fresh = inc.rewrite_summaries(fresh)
    stored = store.read(STREAM_INCIDENTS)
    if stored is not None:
        first_seen = stored.select("query_id", F.col("enriched_at").alias("_first"))
        fresh = fresh.join(first_seen, "query_id", "left").withColumn(
            "enriched_at", F.coalesce(F.col("_first"), F.col("enriched_at"))
        ).select(*inc.INCIDENT_COLUMNS)
    rows = fresh.withColumn("_active", F.lit(True))
    if stored is not None:
        gone = (
            stored.filter(F.col("_active"))
            .join(keys, "query_id", "left_semi")
            .join(fresh.select("query_id"), "query_id", "left_anti")
            .select(*inc.INCIDENT_COLUMNS)
            .withColumn("_active", F.lit(False))
        )
        rows = rows.unionByName(gone)
    day = F.coalesce(F.to_date("start_time"), F.lit("1970-01-01").cast("date"))
    store.upsert(STREAM_INCIDENTS, rows.withColumn("incident_date", day), "incident_id", "incident_date")


def upsert_hourly_load(store: MonitorStore, keys: DataFrame) -> None:
    """Recompute the hourly load of every (warehouse, hour) a batch touched."""
    staged = loads.read_staged(store)
    touched = staged.join(keys, "query_id", "left_semi").select(*LOAD_KEYS).distinct()
    fresh = warehouse_load_by_hour(staged.join(touched, [staged[k].eqNullSafe(touched[k]) for k in LOAD_KEYS], "left_semi"))
    stored = store.read(HOURLY_LOAD)
    if stored is None:
        store.overwrite(HOURLY_LOAD, fresh)
        return
    kept = stored.join(touched, [stored[k].eqNullSafe(touched[k]) for k in LOAD_KEYS], "left_anti")
    store.overwrite(HOURLY_LOAD, kept.select(*fresh.columns).unionByName(fresh))


def _grain_match(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    keys = marts.HEALTH_GRAIN
    renamed = right.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)])
    cond = [F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).select(*left.columns)


def upsert_marts(store: MonitorStore, keys: DataFrame, as_of, epoch: str | None = None) -> DataFrame:
    """Bring both marts up to date for the statements a micro-batch changed.

    Run metrics of those statements are upserted by day; health rows are
    recomputed only for the grains the statements belong to, before or after
    the change, from all stored runs of those grains. The touched grains are
    recorded under the batch's epoch, so a replay recomputes the same grains.
    """
    changed = _unless_all(store, keys)
    fresh_runs = marts.run_metrics(_rows_of(loads.read_staged(store), changed), _rows_of(incidents_or_empty(store), changed))
    name = f"touched_grains_{epoch}" if epoch is not None else "touched_grains"
    touched = store.read(name) if epoch is not None else None
    if touched is None:
        grains = fresh_runs.select(*marts.HEALTH_GRAIN)
        stored_runs = store.read(STREAM_RUN_METRICS)
        if stored_runs is not None:
            grains = grains.unionByName(stored_runs.join(keys, "query_id", "left_semi").select(*marts.HEALTH_GRAIN))
        touched = store.overwrite(name, grains.distinct())
    store.upsert(STREAM_RUN_METRICS, fresh_runs, "query_id", "run_date")
    runs = store.read(STREAM_RUN_METRICS).select(*marts.RUN_METRIC_COLUMNS, "failure_category")
    health = marts.model_health(_grain_match(runs, touched, "left_semi"), as_of)
    stored_health = store.read(refresh.MODEL_HEALTH)
    if stored_health is not None:
        health = _grain_match(stored_health, touched, "left_anti").select(*marts.HEALTH_COLUMNS).unionByName(health)
    return store.overwrite(refresh.MODEL_HEALTH, health)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` on every new micro-batch. Batches are named by the checkpoint's own id and their number."""

    def named(batch: DataFrame, epoch: int) -> None:
        metadata = batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0]
        handler(batch, f"{json.loads(metadata)['id']}_{epoch}")

    query = stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_staged_runs(store: MonitorStore, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Keep the staged table equal to the staged log, batch by batch."""

    def handle(batch: DataFrame, epoch: str) -> None:
        upsert_staged(store, batch, epoch)

    _run(stream, handle, checkpoint)
    return loads.read_staged(store)


def stream_new_incidents(store: MonitorStore, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Emit and update incidents as staged runs fail, turn slow or spill."""

    def handle(batch: DataFrame, epoch: str) -> None:
        keys = upsert_staged(store, batch, epoch)
        upsert_incidents(store, keys)

    _run(stream, handle, checkpoint)
    return read_incidents(store)


def stream_warehouse_hourly_load(store: MonitorStore, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Hourly load per warehouse, with late records counted in the hour they started."""

    def handle(batch: DataFrame, epoch: str) -> None:
        keys = upsert_staged(store, batch, epoch)
        upsert_hourly_load(store, keys)

    _run(stream, handle, checkpoint)
    return store.read(HOURLY_LOAD)


def stream_monitor(store: MonitorStore, stream: DataFrame, checkpoint: str, as_of) -> DataFrame:
    """The whole refresh cycle per micro-batch: staged runs, incidents, summaries, marts, index.

    Every step touches only what the batch changed: days of staged runs,
    incidents and run metrics, and the health grains of changed statements.
    """

    def handle(batch: DataFrame, epoch: str) -> None:
        keys = upsert_staged(store, batch, epoch)
        upsert_incidents(store, keys, final_summaries=True)
        upsert_marts(store, keys, as_of, epoch)
        refresh.refresh_index(store, incidents_or_empty(store), _unless_all(store, keys))

    _run(stream, handle, checkpoint)
    return store.read(refresh.MODEL_HEALTH)

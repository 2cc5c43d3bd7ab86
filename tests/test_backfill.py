"""Each backfilled snapshot equals the health mart built directly over its window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runsight.operators import incidents as inc
from runsight.operators import marts, staging
from runsight.plans import refresh
from runsight.plans.store import MonitorStore
from runsight.sources import scan_query_history, table_path


def test_snapshots_equal_direct_builds(spark, sf001):
    staged = staging.stage_runs(scan_query_history(spark, table_path(sf001, "query_history")), days=None)
    runs = marts.run_metrics(staged, inc.enrich_incidents(staged, "2026-12-01 00:00:00")).cache()
    store = MonitorStore.create(spark, "test-backfill")
    daily = refresh.backfill_health(store, runs, "2026-11-28", "2026-12-01")
    assert sorted(r.snapshot_date for r in daily.select("snapshot_date").distinct().collect()) == [
        dt.date(2026, 11, 28), dt.date(2026, 11, 29), dt.date(2026, 11, 30), dt.date(2026, 12, 1)
    ]
    for day in [dt.date(2026, 11, 28), dt.date(2026, 12, 1)]:
        clock = dt.datetime.combine(day, dt.time())
        window = runs.filter((F.col("start_time") >= F.lit(clock - dt.timedelta(days=30))) & (F.col("start_time") < F.lit(clock)))
        direct = marts.model_health(window, clock.isoformat(sep=" "))
        got = daily.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")

        def rows(df):
            return sorted(
                (tuple(r) for r in df.select(*marts.HEALTH_COLUMNS).collect()),
                key=lambda row: tuple((v is None, str(v)) for v in row[:3]),
            )

        a, b = rows(got), rows(direct)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert (u == v) or (isinstance(u, float) and abs(u - v) < 1e-9)

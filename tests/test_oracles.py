"""Queries with exact reference SQL agree with it row for row at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from runsight import jobs
from runsight.operators import oracles
from runsight.sources import table_path

CASES = [
    ("check_unique_keys", oracles.sql("duplicate_query_ids")),
    ("history_freshness", oracles.sql("log_freshness")),
    ("stage_orders", oracles.sql("staged_orders")),
    ("stage_franchises", oracles.sql("staged_franchises")),
    ("check_not_null_keys", oracles.with_staged_runs("staged_without_tags")),
    ("warehouse_load_by_hour", oracles.with_staged_runs("hourly_warehouse_load")),
    ("inspect_raw_history", oracles.sql("raw_history")),
    ("failures_last_7_days", oracles.with_staged_runs("recent_failures_per_model")),
    ("classify_incident_categories", oracles.with_staged_runs("incident_categories")),
    ("failures_by_category", oracles.with_staged_runs("failed_runs_by_category", "incident_categories")),
    ("timeout_count_last_7_days", oracles.with_staged_runs("recent_timeouts", "incident_categories")),
]


@pytest.mark.parametrize("name,text", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, sf001, name, text):
    con = duckdb.connect()
    for t in ["query_history", "order_header", "franchise"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(sf001, t)}'")
    expected = con.execute(text).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(r[c] for c in cols) for r in getattr(jobs, name)(spark, sf001).collect()]
    assert len(got) == len(expected)

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(got, key=key) == sorted(expected, key=key)

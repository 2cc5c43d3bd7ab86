"""Builders for small log rows used across tests."""

from __future__ import annotations

import datetime as dt
import json

from runsight.sources import QUERY_HISTORY_SCHEMA

BASE = dt.datetime(2026, 11, 20, 12, 0, 0)


def tag(name="m1", rtype="model", app="dbt", **extra) -> str:
    doc = {"app": app, "node_name": name, "node_resource_type": rtype, "invocation_id": "inv-1"}
    doc.update(extra)
    return json.dumps(doc)


def record(qid, start=BASE, elapsed_ms=1000, status="SUCCESS", query_tag=None, end=None, **cols) -> dict:
    row = {f.name: None for f in QUERY_HISTORY_SCHEMA.fields}
    row.update(
        query_id=qid,
        query_text="select 1",
        query_type="SELECT",
        query_tag=tag() if query_tag is None else query_tag,
        user_name="U",
        warehouse_name="WH",
        warehouse_size="Small",
        execution_status=status,
        start_time=start,
        end_time=end if end is not None else (start + dt.timedelta(milliseconds=elapsed_ms) if elapsed_ms is not None else None),
        total_elapsed_time=elapsed_ms,
        compilation_time=0,
        execution_time=elapsed_ms,
        queued_overload_time=0,
        bytes_scanned=0,
        bytes_spilled_to_local_storage=0,
        bytes_spilled_to_remote_storage=0,
    )
    row.update(cols)
    return row


def history(spark, rows):
    return spark.createDataFrame(rows, QUERY_HISTORY_SCHEMA)

"""Readers for the log, run manifest, triage labels, search requests and sample sources."""

from runsight.sources.tables import (
    FRANCHISE_SCHEMA,
    INCIDENT_LABELS_SCHEMA,
    ORDER_HEADER_SCHEMA,
    QUERY_HISTORY_SCHEMA,
    RUN_NODES_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    scan_query_history,
    scan_source,
    table_path,
)

__all__ = [
    "FRANCHISE_SCHEMA",
    "INCIDENT_LABELS_SCHEMA",
    "ORDER_HEADER_SCHEMA",
    "QUERY_HISTORY_SCHEMA",
    "RUN_NODES_SCHEMA",
    "SEARCH_REQUESTS_SCHEMA",
    "scan_query_history",
    "scan_source",
    "table_path",
]

"""Typed scans of the input tables.

Every input is read with an explicit schema, so a file with a drifted type fails
at the scan instead of deep inside a job, and column pruning and filter pushdown
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# The 26 columns of the account query log, in delivery order.
QUERY_HISTORY_SCHEMA = _schema(
    [
        ("query_id", StringType()),
        ("query_text", StringType()),
        ("query_type", StringType()),
        ("query_tag", StringType()),
        ("database_name", StringType()),
        ("schema_name", StringType()),
        ("user_name", StringType()),
        ("role_name", StringType()),
        ("warehouse_name", StringType()),
        ("warehouse_size", StringType()),
        ("execution_status", StringType()),
        ("error_code", StringType()),
        ("error_message", StringType()),
        ("start_time", TimestampNTZType()),
        ("end_time", TimestampNTZType()),
        ("total_elapsed_time", LongType()),
        ("compilation_time", LongType()),
        ("execution_time", LongType()),
        ("queued_overload_time", LongType()),
        ("bytes_scanned", LongType()),
        ("bytes_written", LongType()),
        ("partitions_scanned", LongType()),
        ("partitions_total", LongType()),
        ("rows_produced", LongType()),
        ("bytes_spilled_to_local_storage", LongType()),
        ("bytes_spilled_to_remote_storage", LongType()),
    ]
)

RUN_NODES_SCHEMA = _schema(
    [
        ("invocation_id", StringType()),
        ("node_id", StringType()),
        ("node_name", StringType()),
        ("resource_type", StringType()),
        ("materialized", StringType()),
        ("target_name", StringType()),
        ("project_name", StringType()),
        ("dbt_version", StringType()),
        ("full_refresh", BooleanType()),
        ("invoked_at", TimestampNTZType()),
    ]
)

INCIDENT_LABELS_SCHEMA = _schema(
    [
        ("query_id", StringType()),
        ("failure_category", StringType()),
        ("labeled_by", StringType()),
        ("labeled_at", TimestampNTZType()),
        ("note", StringType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = _schema(
    [
        ("request_id", LongType()),
        ("asked_at", TimestampNTZType()),
        ("user_name", StringType()),
        ("request", StringType()),
    ]
)

ORDER_HEADER_SCHEMA = _schema(
    [
        ("order_id", LongType()),
        ("truck_id", LongType()),
        ("location_id", LongType()),
        ("customer_id", LongType()),
        ("order_channel", StringType()),
        ("order_ts", TimestampNTZType()),
        ("order_amount", DecimalType(18, 2)),
        ("order_total", DecimalType(18, 2)),
    ]
)

FRANCHISE_SCHEMA = _schema(
    [
        ("franchise_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        ("e_mail", StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "query_history": QUERY_HISTORY_SCHEMA,
    "run_nodes": RUN_NODES_SCHEMA,
    "incident_labels": INCIDENT_LABELS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "order_header": ORDER_HEADER_SCHEMA,
    "franchise": FRANCHISE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Location of a source table: one Parquet dataset per table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def scan_query_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the 26 log columns from a Parquet file or folder."""
    return spark.read.schema(QUERY_HISTORY_SCHEMA).parquet(path)


def scan_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a declared source table by name, with its schema when one is declared."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, table))

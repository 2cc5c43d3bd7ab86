"""The project's sample models: staged point-of-sale sources, starter models and session tags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsight.functions.tags import PROJECT_APP


def stage_orders(order_header: DataFrame) -> DataFrame:
    """Orders with a positive total (NULL totals drop out) and their order month."""
    return order_header.filter(F.col("order_total") > 0).select(
        "order_id", "truck_id", "location_id", "customer_id", "order_channel", "order_ts",
        F.make_timestamp_ntz(
            F.year("order_ts"), F.month("order_ts"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
        ).alias("order_month"),
        "order_amount", "order_total",
    )


def stage_franchises(franchise: DataFrame) -> DataFrame:
    """Franchises with the owner's full name (NULL if either part is) and renamed contact columns."""
    return franchise.select(
        "franchise_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("franchise_owner_name"),
        F.col("city").alias("franchise_city"),
        F.col("country").alias("franchise_country"),
        F.col("e_mail").alias("franchise_email"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates and NULLs are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def filter_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """Equality filter on an upstream model."""
    return df.filter(F.col(column) == F.lit(value))


def first_starter_model(spark: SparkSession) -> DataFrame:
    """The project's first starter model: ids 1 and NULL."""
    one = spark.range(1).select(F.lit(1).cast("int").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("int").alias("id"))
    return union_all(one, null)


def second_starter_model(first: DataFrame) -> DataFrame:
    """The second starter model: the first one's row with id 1."""
    return filter_by_key(first, "id", 1)


def build_query_tags(nodes: DataFrame) -> DataFrame:
    """The session tag each executed node sets: app, node name, resource type, invocation id.

    ``to_json`` escapes quotes, control characters and backslashes, so parsing the
    tag gives back the exact names.
    """
    distinct = nodes.dropDuplicates(["invocation_id", "node_id"])
    tag = F.to_json(
        F.struct(
            F.lit(PROJECT_APP).alias("app"),
            F.col("node_name").alias("node_name"),
            F.col("resource_type").alias("node_resource_type"),
            F.col("invocation_id").alias("invocation_id"),
        )
    )
    return distinct.select("invocation_id", "node_id", tag.alias("query_tag"))

"""Reading the JSON session tag that project runs attach to their statements.

The tag is parsed once into a VARIANT column and every key is read from it, so a
statement's tag is never parsed more than once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resource types whose statements are monitored.
MONITORED_RESOURCE_TYPES = ["model", "test", "seed", "snapshot"]

# The application name project runs write into the tag; case matters.
PROJECT_APP = "dbt"

# Tag key -> staged column, for the string keys.
TAG_STRING_KEYS = [
    ("node_name", "dbt_model_name"),
    ("node_id", "dbt_node_id"),
    ("invocation_id", "dbt_invocation_id"),
    ("node_resource_type", "dbt_resource_type"),
    ("materialized", "dbt_materialization"),
    ("target_name", "dbt_target"),
    ("project_name", "dbt_project_name"),
    ("dbt_version", "dbt_version"),
]


JSON_BLANKS = " \t\r\n"


def looks_like_object(text: Column) -> Column:
    """Text that starts with ``{`` and ends with ``}`` once JSON white space is trimmed."""
    trimmed = F.btrim(text, F.lit(JSON_BLANKS))
    return trimmed.startswith("{") & trimmed.endswith("}")


def parse_tag(tag: Column) -> Column:
    """Strict JSON object or NULL.

    ``try_parse_json`` rejects single quotes, truncation and duplicate keys, but
    not text after the first document. So the tag is parsed as the first element
    of a list whose second one is the tag's own hash: whatever follows the
    object moves the hash from its place or closes the list before it.
    """
    seal = F.xxhash64(tag)
    listed = F.try_parse_json(F.concat(F.lit("["), tag, F.lit(","), seal.cast("string"), F.lit("]")))
    sealed = F.try_variant_get(listed, "$[1]", "long") == seal
    return F.when(looks_like_object(tag) & sealed, F.try_variant_get(listed, "$[0]", "variant"))


def tag_key(variant: Column, key: str, dtype: str = "string") -> Column:
    """One tag key cast to ``dtype``; an absent key or a bad cast gives NULL."""
    return F.try_variant_get(variant, f"$.{key}", dtype)


def is_monitored(variant: Column) -> Column:
    """True for tags written by the project for a monitored resource type.

    Both keys are read in one extraction and compared as a pair, so the
    predicate mentions the tag once; when Spark pushes it into the scan's
    filter, the tag is parsed once there instead of once per key.
    """
    pair = F.try_variant_get(variant, "$", "struct<app:string,node_resource_type:string>")
    accepted = [
        F.struct(F.lit(PROJECT_APP).alias("app"), F.lit(t).alias("node_resource_type"))
        for t in MONITORED_RESOURCE_TYPES
    ]
    return pair.isin(*accepted)


def reject_reason(tag: Column, variant: Column) -> Column:
    """Why the staging filter keeps or drops a record; the first match wins."""
    app = tag_key(variant, "app")
    rtype = tag_key(variant, "node_resource_type")
    return (
        F.when(tag.isNull() | tag.rlike(r"^[\s\p{Z}]*$"), F.lit("empty"))
        .when(variant.isNull(), F.lit("not_json"))
        .when(app.isNull() | (app != F.lit(PROJECT_APP)), F.lit("other_app"))
        .when(rtype.isNull() | ~rtype.isin(MONITORED_RESOURCE_TYPES), F.lit("other_resource_type"))
        .otherwise(F.lit("accepted"))
    )

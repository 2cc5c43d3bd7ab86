"""The lexical search index over incident summaries, search requests and JSON results.

The index is two tables: postings ``(term, incident_id, tf, doc_length)`` and
documents (the 13 returnable incident columns plus a hash of them).
``runsight.operators.search_blocks`` keeps the same postings in blocks and
answers requests from them.

Scoring is Okapi BM25 with k1 = 1.2 and b = 0.75 and
``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``; N, df and the average document
length are over all indexed documents, before any filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.functions.tags import parse_tag

K1 = 1.2
B = 0.75
DEFAULT_LIMIT = 5

# Tokens: maximal runs of Unicode letters and digits, after lower-casing.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Incident columns a search can return.
RETURNABLE_COLUMNS = [
    "incident_id", "query_id", "dbt_model_name", "dbt_resource_type", "warehouse_name", "warehouse_size",
    "execution_status", "failure_category", "fix_suggestion", "incident_summary", "start_time",
    "total_elapsed_seconds", "gb_scanned",
]
# Attributes a request may filter on by exact equality, plus ``since`` on start_time.
FILTER_ATTRIBUTES = ["dbt_model_name", "failure_category", "warehouse_name", "warehouse_size", "execution_status"]


def tokens(text: Column) -> Column:
    """Lower-cased letter-and-digit runs of ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def version_of_row() -> Column:
    """A hash that changes with any returnable column of an incident."""
    return F.xxhash64(F.to_json(F.struct(*RETURNABLE_COLUMNS)))


def documents(incidents: DataFrame, on: str = "incident_summary", analyzer=tokens) -> DataFrame:
    """The indexed documents: incidents with a text, their returnable columns and the ``version`` of these."""
    extra = [] if on in RETURNABLE_COLUMNS else [on]
    return incidents.filter(F.col(on).isNotNull()).select(
        *RETURNABLE_COLUMNS, *extra, version_of_row().alias("version"),
        F.size(analyzer(F.col(on))).cast("bigint").alias("doc_length"),
    )


def postings(docs: DataFrame, on: str = "incident_summary", analyzer=tokens) -> DataFrame:
    """Term postings of documents: one row per (term, incident_id) with its count and the doc length.

    Terms are counted within their document, so no text is shuffled; ``incident_id`` is unique.
    """
    words = docs.filter("doc_length > 0").select("incident_id", "doc_length", F.sort_array(analyzer(F.col(on))).alias("words"))
    # Where each run of equal words ends, counted from 1.
    places = F.sequence(F.lit(1), F.size("words"))
    ends = F.filter(places, lambda i: (i == F.size("words")) | (F.get("words", i) != F.get("words", i - 1)))
    runs = words.withColumn("ends", ends)
    counts = F.transform("ends", lambda end, k: F.struct(
        F.get("words", end - 1).alias("term"), (end - F.coalesce(F.get("ends", k - 1), F.lit(0))).cast("bigint").alias("tf")))
    return runs.select("incident_id", "doc_length", F.inline(counts)).select("term", "incident_id", "tf", "doc_length")


def build_search_index(incidents: DataFrame, on: str = "incident_summary", analyzer=tokens) -> tuple[DataFrame, DataFrame]:
    """Postings and documents for the incidents' ``on`` text."""
    docs = documents(incidents, on, analyzer)
    return postings(docs, on, analyzer), docs


def _valid_limit(limit_v: Column) -> tuple[Column, Column]:
    kind = F.schema_of_variant(limit_v)
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    value = F.try_variant_get(limit_v, "$", "bigint")
    ok = limit_v.isNull() | (integral & (value >= 1))
    return ok, F.coalesce(value, F.lit(DEFAULT_LIMIT).cast("bigint"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's JSON and give it a ``reason``: ``ok`` or why it is rejected.

    Adds ``query``, ``req_limit``, ``req_columns``, one ``f_<attribute>`` per
    filter attribute and ``f_since``.
    """
    raw = F.col("request")
    v = parse_tag(raw)
    query_v = F.try_variant_get(v, "$.query", "variant")
    limit_v = F.try_variant_get(v, "$.limit", "variant")
    filter_v = F.try_variant_get(v, "$.filter", "variant")
    cols_v = F.try_variant_get(v, "$.columns", "variant")
    limit_ok, limit = _valid_limit(limit_v)
    since_text = F.try_variant_get(filter_v, "$.since", "string")
    # A date, optionally with a time after a blank or T, with or without fractions of a second.
    since = F.when(since_text.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"), since_text.try_cast("timestamp_ntz"))
    filter_ok = filter_v.isNull() | F.schema_of_variant(filter_v).startswith("OBJECT")
    reason = (
        F.when(v.isNull(), F.lit("not_json_object"))
        .when(query_v.isNull() | (F.schema_of_variant(query_v) != "STRING"), F.lit("query_not_text"))
        .when(~limit_ok, F.lit("bad_limit"))
        .when(~filter_ok, F.lit("bad_filter"))
        .when(since_text.isNotNull() & since.isNull(), F.lit("bad_since"))
        .otherwise(F.lit("ok"))
    )
    cols_ok = F.schema_of_variant(cols_v).startswith("ARRAY")
    columns = F.when(cols_ok, F.try_variant_get(cols_v, "$", "array<string>"))
    fields = {f"f_{a}": F.try_variant_get(filter_v, f"$.{a}", "string") for a in FILTER_ATTRIBUTES}
    return requests.select(
        "request_id",
        reason.alias("reason"),
        F.try_variant_get(query_v, "$", "string").alias("query"),
        limit.alias("req_limit"),
        columns.alias("req_columns"),
        *[c.alias(n) for n, c in fields.items()],
        since.alias("f_since"),
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Requests that cannot be answered, with the reason (the quarantine)."""
    return parsed.filter(F.col("reason") != "ok").select("request_id", "reason")


def _json_value(c: Column) -> Column:
    """The JSON text of one value: ``{"v":<value>}`` with the wrapper cut off."""
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return F.substring(wrapped, F.lit(6), F.length(wrapped) - F.lit(6))


def search_results_json(hits: DataFrame, docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """One JSON document per valid request: ``{"results": [...]}`` in rank order.

    Each hit carries the request's columns among the returnable ones (all of them
    when the request names none); NULLs are JSON null.
    """
    valid = parsed.filter(F.col("reason") == "ok").select("request_id", "req_columns")
    joined = hits.join(docs, "incident_id").join(valid, "request_id")
    wanted = F.coalesce(F.col("req_columns"), F.array(*[F.lit(c) for c in RETURNABLE_COLUMNS]))
    parts = [
        F.when(F.array_contains(wanted, name), F.concat(F.lit(f'"{name}":'), F.coalesce(_json_value(F.col(name)), F.lit("null"))))
        for name in RETURNABLE_COLUMNS
    ]
    obj = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    per_hit = joined.select("request_id", F.struct(F.col("rank"), obj.alias("obj")).alias("hit"))
    grouped = per_hit.groupBy("request_id").agg(F.array_sort(F.collect_list("hit")).alias("hits"))
    out = valid.select("request_id").join(grouped, "request_id", "left")
    body = F.array_join(F.transform(F.coalesce(F.col("hits"), F.array()), lambda h: h["obj"]), ",")
    return out.select("request_id", F.concat(F.lit('{"results":['), body, F.lit("]}")).alias("results"))

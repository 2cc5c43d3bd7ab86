"""Incident enrichment: select problem runs, describe, classify, suggest a fix, summarise.

Everything here is a column expression, so enrichment stays in whole-stage
codegen. A caller's own text model can replace the rule classifier or the fix
templates through ``mapInPandas`` backends (see ``runsight.operators.classifier``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.functions.memo import per_context
from runsight.functions.numbers import fixed_text, trimmed_text
from runsight.operators.staging import latest_record, ts

# The ten failure categories incidents are classified into.
FAILURE_CATEGORIES = [
    "timeout",
    "schema_drift",
    "logic_error",
    "warehouse_too_small",
    "warehouse_overloaded",
    "missing_object",
    "permission_denied",
    "cost_spike",
    "data_quality_failure",
    "network_error",
]

# Ordered rules on the lower-cased error message of a failed statement; first match wins.
# Each pattern is a Java regular expression; "column ... not found" must be on one line.
FAILURE_RULES = [
    (r"connection|network|socket", "network_error"),
    (r"timeout|timed out", "timeout"),
    (r"not authorized|insufficient privileges|permission denied", "permission_denied"),
    (r"invalid identifier|column[^\n]*not found|schema mismatch", "schema_drift"),
    (r"does not exist|not found", "missing_object"),
    (r"duplicate|null value|constraint", "data_quality_failure"),
    (r"out of memory", "warehouse_too_small"),
    (r"too many queries|concurrency", "warehouse_overloaded"),
    (r"quota|budget", "cost_spike"),
]

# Default fix suggestion per category, used when no text model is supplied.
FIX_TEMPLATES = {
    "timeout": (
        "Check which step of the model exceeded the statement timeout and whether its input grew. "
        "Make the model incremental or add a selective filter, and raise the timeout only if the runtime is expected."
    ),
    "schema_drift": (
        "Compare the upstream columns and types with what the model selects. "
        "Update the model or its source definition to the new schema, and add a contract or schema test to catch the next change."
    ),
    "logic_error": (
        "Reproduce the failing statement in a development target and inspect the rows that trigger the error. "
        "Guard the expression, for example against division by zero or bad casts, and add a data test for the case."
    ),
    "warehouse_too_small": (
        "The statement ran out of memory or spilled to storage, so the warehouse is undersized for it. "
        "Reduce the data processed per run with incremental logic or pruning filters, or run the model on a larger warehouse."
    ),
    "warehouse_overloaded": (
        "The warehouse was saturated by concurrent statements. "
        "Spread the schedule, lower the run's thread count, or enable multi-cluster scaling on the warehouse."
    ),
    "missing_object": (
        "Check that the referenced table, view or stage exists in the target database and schema. "
        "Make sure upstream models ran first and that source names and the target schema are spelled correctly."
    ),
    "permission_denied": (
        "Grant the running role usage on the database and schema and the needed privileges on the object. "
        "Check that future grants cover newly created objects so the next run does not fail again."
    ),
    "cost_spike": (
        "Review the credits and data scanned by this model against its usual runs. "
        "Add clustering or pruning filters, make it incremental, and check the resource monitor quota before the next run."
    ),
    "data_quality_failure": (
        "Inspect the offending rows for duplicates or NULLs in the key columns. "
        "Deduplicate or filter them upstream and add unique and not_null tests on the key."
    ),
    "network_error": (
        "The connection dropped during the statement, which is usually transient. "
        "Retry the run, and if it repeats check network policies, proxies and the client's retry settings."
    ),
}

# Instructions put before a description when asking a text model for a fix.
FIX_INSTRUCTION = (
    "You are a senior data engineer reviewing a dbt pipeline incident. Read the following incident "
    "description and write a clear, actionable fix suggestion in 2-3 sentences. Be specific about what "
    "to check and what to change. Do not repeat the incident back. Write only the fix suggestion. Incident: "
)
# The shorter instruction that the hourly task sends.
HOURLY_INSTRUCTION = "You are a senior data engineer. Provide a 2-3 sentence fix for this dbt incident: "

# Texts of the description and summary templates.
FAILED_SPILL_TEXT = "The query spilled data to storage, indicating the warehouse was undersized. "
FAILED_QUEUE_TEXT = "The query waited in queue before executing, indicating warehouse contention. "
SLOW_SPILL_TEXT = "The query spilled data to disk. "
SLOW_QUEUE_TEXT = "The query waited in queue. "
DRAFT_PREFIX = "Incident for dbt model "
DRAFT_MIDDLE = ". Category will be classified as AI_CLASSIFY result. "

INCIDENT_INPUT_COLUMNS = [
    "query_id", "dbt_model_name", "dbt_resource_type", "dbt_materialization", "dbt_invocation_id",
    "warehouse_name", "warehouse_size", "start_time", "total_elapsed_seconds", "gb_scanned",
    "execution_status", "error_code", "error_message", "slow_run_flag", "has_spill", "had_queue_wait",
]
INCIDENT_COLUMNS = (
    ["incident_id"]
    + INCIDENT_INPUT_COLUMNS
    + ["failure_category", "fix_suggestion", "incident_summary", "enriched_at"]
)


def _or_unknown(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("unknown"))


def _flag_text(flag: str, text: str) -> Column:
    return F.when(F.col(flag), F.lit(text)).otherwise(F.lit(""))


def is_incident() -> Column:
    """Failed, slow or spilling; a queue wait alone is not an incident."""
    return (
        (F.col("execution_status") == "FAIL")
        | F.col("slow_run_flag").isNotNull()
        | (F.col("has_spill") == F.lit(True))
    )


def select_incidents(staged: DataFrame) -> DataFrame:
    """Incident candidates among staged runs, any resource type, with the 16 input columns."""
    return staged.filter(F.coalesce(is_incident(), F.lit(False))).select(*INCIDENT_INPUT_COLUMNS)


@per_context
def failed_description() -> Column:
    """Description of a failed statement; NULL when its duration is NULL."""
    secs = fixed_text(F.col("total_elapsed_seconds"), 1)
    gb = F.coalesce(fixed_text(F.col("gb_scanned"), 2), F.lit("0"))
    return F.concat(
        F.lit("dbt model "), _or_unknown("dbt_model_name"),
        F.lit(" ("), _or_unknown("dbt_materialization"),
        F.lit(" materialization) failed on warehouse "), _or_unknown("warehouse_name"),
        F.lit(" (size: "), _or_unknown("warehouse_size"),
        F.lit("). It ran for "), secs,
        F.lit(" seconds before failing. Error code: "), F.coalesce(F.col("error_code"), F.lit("none")),
        F.lit(". Error message: "),
        F.coalesce(F.left(F.col("error_message"), F.lit(400)), F.lit("no error message recorded")),
        F.lit(". "),
        _flag_text("has_spill", FAILED_SPILL_TEXT),
        _flag_text("had_queue_wait", FAILED_QUEUE_TEXT),
        F.lit("Scanned "), gb, F.lit(" GB of data."),
    )


@per_context
def slow_description() -> Column:
    """Description of a slow statement that did not fail; NULL when its duration is NULL."""
    secs = fixed_text(F.col("total_elapsed_seconds"), 1)
    gb = F.coalesce(fixed_text(F.col("gb_scanned"), 2), F.lit("0"))
    return F.concat(
        F.lit("dbt model "), _or_unknown("dbt_model_name"),
        F.lit(" ("), _or_unknown("dbt_materialization"),
        F.lit(" materialization) completed successfully but was flagged as "), F.col("slow_run_flag"),
        F.lit(". It ran for "), secs,
        F.lit(" seconds on warehouse "), _or_unknown("warehouse_name"),
        F.lit(" (size: "), _or_unknown("warehouse_size"),
        F.lit("). "),
        _flag_text("has_spill", SLOW_SPILL_TEXT),
        _flag_text("had_queue_wait", SLOW_QUEUE_TEXT),
        F.lit("Scanned "), gb, F.lit(" GB of data."),
    )


@per_context
def unusual_description() -> Column:
    """Description of any other incident, such as a fast run that spilled."""
    return F.concat(F.lit("dbt model "), _or_unknown("dbt_model_name"), F.lit(" had an unusual execution pattern."))


def describe_incidents(df: DataFrame) -> DataFrame:
    """Adds ``incident_description``: failed, slow or unusual template by status and flag."""
    failed = F.col("execution_status") == "FAIL"
    desc = (
        F.when(F.coalesce(failed, F.lit(False)), failed_description())
        .when(F.col("slow_run_flag").isNotNull(), slow_description())
        .otherwise(unusual_description())
    )
    return df.withColumn("incident_description", desc)


@per_context
def rule_category() -> Column:
    """The default category of an incident row, from its status, message and flags."""
    msg = F.lower(F.coalesce(F.col("error_message"), F.lit("")))
    failed = F.when(F.lit(False), F.lit(None).cast("string"))
    for pattern, label in FAILURE_RULES:
        failed = failed.when(msg.rlike(pattern), F.lit(label))
    failed = failed.otherwise(F.lit("logic_error"))
    other = (
        F.when(F.col("has_spill") == F.lit(True), F.lit("warehouse_too_small"))
        .when(F.col("had_queue_wait") == F.lit(True), F.lit("warehouse_overloaded"))
        .otherwise(F.lit("cost_spike"))
    )
    return F.when(F.coalesce(F.col("execution_status") == "FAIL", F.lit(False)), failed).otherwise(other)


def valid_category(category: Column) -> Column:
    """The category when it is one of the ten labels, else NULL."""
    return F.when(category.isin(FAILURE_CATEGORIES), category)


def classify_incidents(df: DataFrame, backend=None) -> DataFrame:
    """Adds ``failure_category``; NULL where the description is NULL.

    ``backend`` is an optional ``DataFrame -> DataFrame`` that adds a
    ``model_category`` column (a caller's text model); its answers are validated
    against the ten labels and fall back to the rules when invalid.
    """
    if backend is None:
        cat = rule_category()
        return df.withColumn(
            "failure_category", F.when(F.col("incident_description").isNotNull(), valid_category(cat))
        )
    scored = backend(df)
    cat = F.coalesce(valid_category(F.col("model_category")), rule_category())
    return scored.withColumn(
        "failure_category", F.when(F.col("incident_description").isNotNull(), cat)
    ).drop("model_category")


def build_fix_prompts(df: DataFrame, instruction: str = FIX_INSTRUCTION) -> DataFrame:
    """Adds ``prompt``: the instruction followed directly by the description."""
    return df.withColumn("prompt", F.concat(F.lit(instruction), F.col("incident_description")))


@per_context
def template_fix() -> Column:
    """The default fix text of a row's category; NULL for a NULL category."""
    fix = F.when(F.lit(False), F.lit(None).cast("string"))
    for label in FAILURE_CATEGORIES:
        fix = fix.when(F.col("failure_category") == label, F.lit(FIX_TEMPLATES[label]))
    return fix


def suggest_fixes(df: DataFrame, backend=None, instruction: str = FIX_INSTRUCTION) -> DataFrame:
    """Adds ``fix_suggestion``, trimmed; NULL exactly when the category is NULL.

    ``backend`` is an optional ``DataFrame -> DataFrame`` that adds a
    ``model_fix`` column from ``prompt``, which opens with ``instruction``; empty answers fall back to the template.
    """
    if backend is None:
        return df.withColumn("fix_suggestion", F.trim(template_fix()))
    generated = backend(build_fix_prompts(df, instruction))
    fix = F.coalesce(F.nullif(F.trim(F.col("model_fix")), F.lit("")), template_fix())
    return generated.withColumn(
        "fix_suggestion", F.when(F.col("failure_category").isNotNull(), F.trim(fix))
    ).drop("model_fix", "prompt")


@per_context
def draft_summary() -> Column:
    """The first-draft summary of the manual enrichment: a prefix and the description."""
    return F.concat(
        F.lit(DRAFT_PREFIX), _or_unknown("dbt_model_name"), F.lit(DRAFT_MIDDLE), F.col("incident_description")
    )


def draft_summaries(df: DataFrame, style: str = "manual") -> DataFrame:
    """Adds ``incident_summary``: ``manual`` prefixes the description, ``hourly`` keeps it bare."""
    summary = F.col("incident_description") if style == "hourly" else draft_summary()
    return df.withColumn("incident_summary", summary)


@per_context
def final_summary() -> Column:
    """The searchable summary: model, category, warehouse, duration, data and fix."""
    secs = trimmed_text(F.col("total_elapsed_seconds"), 1)
    gb = F.coalesce(trimmed_text(F.col("gb_scanned"), 2), F.lit("0"))
    return F.concat(
        F.lit("Model: "), _or_unknown("dbt_model_name"),
        F.lit(". Category: "), F.coalesce(F.col("failure_category"), F.lit("uncategorised")),
        F.lit(". Warehouse: "), _or_unknown("warehouse_name"),
        F.lit(" ("), _or_unknown("warehouse_size"),
        F.lit("). Duration: "), secs,
        F.lit(" seconds. Data scanned: "), gb,
        F.lit(" GB. Fix: "), F.coalesce(F.col("fix_suggestion"), F.lit("no suggestion available")),
    )


def rewrite_summaries(incidents: DataFrame) -> DataFrame:
    """Every non-NULL ``incident_summary`` becomes the final searchable form."""
    return incidents.withColumn(
        "incident_summary", F.when(F.col("incident_summary").isNotNull(), final_summary())
    )


def incident_id(query_id: Column) -> Column:
    """Stable incident id: lower-case hex SHA-256 of the UTF-8 ``query_id``."""
    return F.sha2(query_id, 256)


def new_incidents(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Candidates whose ``query_id`` is not stored yet; NULL ids ignored."""
    fresh = candidates.filter(F.col("query_id").isNotNull())
    if stored is None:
        return fresh
    known = stored.select("query_id").filter(F.col("query_id").isNotNull())
    return fresh.join(known, "query_id", "left_anti")


def enrich(
    candidates: DataFrame,
    as_of,
    classifier=None,
    fixer=None,
    summary_style: str = "manual",
    instruction: str = FIX_INSTRUCTION,
) -> DataFrame:
    """Describe, classify, suggest and draft for incident candidates; 21 incident columns."""
    out = (
        candidates.transform(describe_incidents)
        .transform(lambda d: classify_incidents(d, classifier))
        .transform(lambda d: suggest_fixes(d, fixer, instruction))
        .transform(lambda d: draft_summaries(d, summary_style))
        .withColumns(
            {
                "incident_id": incident_id(F.col("query_id")),
                "total_elapsed_seconds": F.col("total_elapsed_seconds").cast("double"),
                "gb_scanned": F.col("gb_scanned").cast("double"),
                "enriched_at": ts(as_of) if as_of is not None else F.localtimestamp(),
            }
        )
    )
    return out.select(*INCIDENT_COLUMNS)


def enrich_incidents(staged: DataFrame, as_of, stored: DataFrame | None = None, **kw) -> DataFrame:
    """New incidents of a staged table: select, drop known ids, then enrich.

    Of several problem rows of one statement, as appended loads leave them, the
    one with the latest ``end_time`` counts.
    """
    problems = latest_record(staged.filter(is_incident()))
    return enrich(new_incidents(select_incidents(problems), stored), as_of, **kw)

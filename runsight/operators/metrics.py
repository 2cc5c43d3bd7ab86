"""Declared measures of the health and run semantic models, as caller-named rollups.

Dimensions and measures are picked by name (synonyms accepted), so one
aggregation answers any question the semantic layer declares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Health-mart measures: name -> (aggregation, column). Rates and percentiles are unweighted averages.
HEALTH_MEASURES = {
    "total_runs": ("sum", "total_runs"),
    "total_failures": ("sum", "total_failures"),
    "success_rate_pct": ("avg", "success_rate_pct"),
    "avg_elapsed_seconds": ("avg", "avg_elapsed_seconds"),
    "p95_elapsed_seconds": ("avg", "p95_elapsed_seconds"),
    "avg_gb_scanned": ("avg", "avg_gb_scanned"),
    "health_score": ("avg", "health_score"),
    "spill_run_count": ("sum", "spill_run_count"),
}
HEALTH_DIMENSIONS = ["dbt_model_name", "dbt_materialization", "warehouse_name", "is_slowing_down"]

# Run-fact measures.
RUN_MEASURES = {
    "total_elapsed_seconds": ("avg", "total_elapsed_seconds"),
    "gb_scanned": ("sum", "gb_scanned"),
    "failure_count": ("count_fail", "execution_status"),
}
RUN_DIMENSIONS = ["dbt_model_name", "execution_status", "failure_category", "run_date", "warehouse_name"]

# The words that the semantic models declare for each column, by mart. Other columns go by their name only.
HEALTH_SYNONYMS = {
    "dbt_model_name": ["model", "model name", "dbt model", "pipeline step"],
    "dbt_materialization": ["materialization", "type", "model type"],
    "warehouse_name": ["warehouse", "compute", "virtual warehouse"],
    "is_slowing_down": ["regression", "getting slower", "performance degradation"],
    "total_runs": ["runs", "executions", "invocations"],
    "total_failures": ["failures", "errors", "broken runs"],
    "success_rate_pct": ["success rate", "reliability", "pass rate"],
    "avg_elapsed_seconds": ["average duration", "average runtime", "how long it takes"],
    "p95_elapsed_seconds": ["p95", "worst case", "tail latency"],
    "avg_gb_scanned": ["data scanned", "cost", "bytes", "GB", "gigabytes"],
    "health_score": ["health", "score", "pipeline health", "quality"],
    "spill_run_count": ["spill", "disk spill", "memory spill", "warehouse too small"],
}
RUN_SYNONYMS = {
    "execution_status": ["status", "result", "outcome"],
    "failure_category": ["category", "failure type", "error type", "root cause"],
    "run_date": ["date", "when", "day"],
}


def column_of(term: str, synonyms: dict[str, list[str]]) -> str:
    """The column that a mart's ``synonyms`` give for a term; case doesn't matter, and other terms stay as they are."""
    return next((c for c, words in synonyms.items() if term.lower() in map(str.lower, words)), term)


def _measure(kind: str, column: str) -> Column:
    c = F.col(column)
    if kind == "sum":
        return F.sum(c)
    if kind == "avg":
        return F.avg(c).cast("double")
    if kind == "count_fail":
        return F.count_if(F.coalesce(c == "FAIL", F.lit(False)))
    raise ValueError(kind)


def rollup(
    df: DataFrame,
    dimensions: list[str],
    measures: list[str],
    catalog: dict,
    allowed_dimensions: list[str],
    synonyms: dict[str, list[str]],
    where: Column | None = None,
) -> DataFrame:
    """Group ``df`` by the named dimensions and compute the named measures."""
    dims = [column_of(d, synonyms) for d in dimensions]
    for d in dims:
        if d not in allowed_dimensions:
            raise ValueError(f"unknown dimension {d!r}")
    aggs = []
    for m in measures:
        name = column_of(m, synonyms)
        if name not in catalog:
            raise ValueError(f"unknown measure {m!r}")
        kind, column = catalog[name]
        aggs.append(_measure(kind, column).alias(name))
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*dims).agg(*aggs)


def health_metrics(health: DataFrame, dimensions: list[str], measures: list[str] | None = None, where=None) -> DataFrame:
    """Declared health measures by the named health dimensions."""
    return rollup(health, dimensions, measures or list(HEALTH_MEASURES), HEALTH_MEASURES, HEALTH_DIMENSIONS, HEALTH_SYNONYMS, where)


def run_metric_rollup(runs: DataFrame, dimensions: list[str] | None = None, measures: list[str] | None = None, where=None) -> DataFrame:
    """Declared run measures by the named run dimensions; ``gb_scanned`` sums exactly."""
    out = rollup(
        runs,
        RUN_DIMENSIONS if dimensions is None else dimensions,
        measures or list(RUN_MEASURES),
        RUN_MEASURES,
        RUN_DIMENSIONS,
        RUN_SYNONYMS,
        where,
    )
    if "gb_scanned" in out.columns:
        out = out.withColumn("gb_scanned", F.col("gb_scanned").cast("decimal(28,2)"))
    return out


def run_metric_trend(runs: DataFrame, measures: list[str] | None = None, grain: str = "day") -> DataFrame:
    """The run measures along ``run_date`` at a day, week or month grain; days without runs have no row."""
    period = F.col("run_date") if grain == "day" else F.trunc(F.col("run_date"), grain)
    out = run_metric_rollup(runs.withColumn("run_date", period), ["run_date"], measures)
    return out.orderBy("run_date")


def declared_terms(health: DataFrame, runs: DataFrame) -> DataFrame:
    """A glossary of both marts: the column each name or synonym means, and a measure's value over the whole mart."""
    spark, tables = health.sparkSession, []
    marts = {
        "fct_dbt_model_health": (health_metrics(health, []), HEALTH_DIMENSIONS, HEALTH_SYNONYMS),
        "fct_dbt_run_metrics": (run_metric_rollup(runs, []), RUN_DIMENSIONS, RUN_SYNONYMS),
    }
    for name, (overall, dimensions, synonyms) in marts.items():
        columns = [*dimensions, *overall.columns]
        terms = spark.createDataFrame(
            [(name, term, c) for c in columns for term in [c, *synonyms.get(c, [])]], "table_name string, term string, column_name string"
        )
        values = overall.select([F.col(c).cast("double") for c in overall.columns]).unpivot([], overall.columns, "column_name", "value")
        tables.append(terms.join(F.broadcast(values), "column_name", "left").select("table_name", "term", "column_name", "value"))
    return tables[0].unionByName(tables[1])

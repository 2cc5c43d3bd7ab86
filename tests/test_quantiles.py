"""The bounded-memory exact percentile equals Spark's percentile."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from runsight.functions.quantiles import exact_percentile
from runsight.operators import marts, staging
from runsight.sources import scan_query_history, table_path


def spark_percentile(df, keys, value, p):
    return {tuple(r[k] for k in keys): r["p"] for r in df.groupBy(*keys).agg(F.percentile(value, F.lit(p)).alias("p")).collect()}


def test_equals_percentile_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = [("hot", Decimal(str(round(rng.lognormvariate(3, 2), 3)))) for _ in range(6000)]
    rows += [("hot", Decimal("12.5"))] * 500
    rows += [(f"g{i}", Decimal(str(round(rng.uniform(0, 900), 3)))) for i in range(300)]
    rows += [(None, Decimal(1)), (None, Decimal(2)), (None, Decimal(10)), ("empty", None), ("zero", Decimal(0)), ("zero", Decimal(0))]
    df = spark.createDataFrame(rows, "k string, v decimal(18,3)")
    got = {(r.k,): r.q for r in exact_percentile(df, ["k"], "v", 0.95, "q").collect()}
    want = spark_percentile(df, ["k"], "v", 0.95)
    for key, value in want.items():
        if value is None:
            assert got.get(key) is None
        else:
            assert abs(got[key] - value) <= 1e-9 * max(1.0, abs(value)), key
    assert abs(got[(None,)] - 9.2) < 1e-9


def test_health_p95_methods_agree(spark, sf001):
    staged = staging.stage_runs(scan_query_history(spark, table_path(sf001, "query_history")), "2026-12-01 00:00:00")
    runs = staged.select(*marts.RUN_METRIC_COLUMNS)
    a = {tuple(r[k] for k in marts.HEALTH_GRAIN): r for r in marts.model_health(runs, "2026-12-01 00:00:00").collect()}
    b = {tuple(r[k] for k in marts.HEALTH_GRAIN): r for r in marts.model_health(runs, "2026-12-01 00:00:00", p95="percentile").collect()}
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k].p95_elapsed_seconds, b[k].p95_elapsed_seconds
        assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))
        assert a[k].asDict() | {"p95_elapsed_seconds": 0} == b[k].asDict() | {"p95_elapsed_seconds": 0}

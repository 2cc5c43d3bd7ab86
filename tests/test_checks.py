"""Data tests, tag-filter report, session tags and the sample models."""

from __future__ import annotations

import json

from runsight.operators import quality, samples, staging
from runsight.sources import scan_query_history, scan_source, table_path
from tests.helpers import history, record


def test_starter_model_checks_give_three_passes_and_one_failure(spark):
    first = samples.first_starter_model(spark)
    second = samples.second_starter_model(first)
    failing = [
        quality.check_unique(first, ["id"]).count(),
        quality.check_not_null(first, "id").count(),
        quality.check_unique(second, ["id"]).count(),
        quality.check_not_null(second, "id").count(),
    ]
    assert failing == [0, 1, 0, 0]


def test_primary_key_audit(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    r = quality.check_primary_key(df, "t", "k").first()
    assert (r.duplicate_values, r.duplicate_rows, r.null_rows, r.status) == (1, 2, 1, "fail")


def test_tag_rejects_account_for_every_record(spark, sf001):
    log = scan_query_history(spark, table_path(sf001, "query_history"))
    report = {r.reason: r for r in quality.tag_rejects(log).collect()}
    assert sum(r.records for r in report.values()) == log.count()
    accepted = staging.filter_tagged(log).count()
    assert report["accepted"].records == accepted


def test_query_tags_round_trip_through_staging(spark, sf001):
    nodes = scan_source(spark, sf001, "run_nodes")
    tags = samples.build_query_tags(nodes)
    assert tags.count() == nodes.dropDuplicates(["invocation_id", "node_id"]).count()
    # A made-up node name with quotes, a backslash and non-ASCII text.
    odd = spark.createDataFrame(
        [("inv", "n1", 'we"ird\\ naïve 名前', "model")], "invocation_id string, node_id string, node_name string, resource_type string"
    )
    t = samples.build_query_tags(odd).first().query_tag
    assert json.loads(t) == {"app": "dbt", "node_name": 'we"ird\\ naïve 名前', "node_resource_type": "model", "invocation_id": "inv"}
    staged = staging.stage_runs(history(spark, [record("q", query_tag=t)]), days=None).first()
    assert (staged.dbt_model_name, staged.dbt_resource_type, staged.dbt_invocation_id) == ('we"ird\\ naïve 名前', "model", "inv")


def test_stage_orders_and_franchises(spark, sf001):
    orders = scan_source(spark, sf001, "order_header")
    staged = samples.stage_orders(orders)
    assert staged.count() == orders.filter("order_total > 0").count()
    fr = samples.stage_franchises(scan_source(spark, sf001, "franchise"))
    assert fr.count() == 280
    assert fr.filter("franchise_owner_name is null").count() == scan_source(spark, sf001, "franchise").filter(
        "first_name is null or last_name is null"
    ).count()


def test_build_order_respects_dependencies():
    from runsight.plans.refresh import PROJECT_MODELS, build_order

    order = build_order()
    assert sorted(order) == sorted(PROJECT_MODELS)
    for name, (_, deps) in PROJECT_MODELS.items():
        assert all(order.index(d) < order.index(name) for d in deps)

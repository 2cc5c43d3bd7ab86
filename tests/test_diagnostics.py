"""Reports on causes, compared with plain Python over small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from runsight.operators import classifier, diagnostics, staging
from tests.helpers import BASE, history, record, tag

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def busy_log(spark):
    """Statements of three warehouses over some hours, with waits, open ends, and a repeated delivery."""
    rng = random.Random(5)
    rows = []
    for k in range(150):
        start = BASE + dt.timedelta(milliseconds=rng.randrange(4 * 3_600_000))
        elapsed = rng.choice([0, 900, 45_000, 300_000, 5_000_000])
        rows.append(
            record(
                f"q{k}",
                start=start,
                elapsed_ms=elapsed,
                warehouse_name=rng.choice(["W1", "W1", "W2", None]),
                query_tag=rng.choice([tag("a"), tag("b"), tag(None), "other"]),
                queued_overload_time=rng.choice([None, 0, 31_000, 200_000]),
            )
        )
    rows[3]["end_time"] = None
    rows.append(dict(rows[7]))
    # On the hour, so that one statement ends where the next begins.
    rows += [record(f"edge{k}", start=BASE + k * HOUR, elapsed_ms=3_600_000, warehouse_name="W3") for k in range(2)]
    return rows


def spans(rows):
    for r in {r["query_id"]: r for r in rows}.values():
        ready = r["start_time"] + dt.timedelta(milliseconds=r["queued_overload_time"] or 0)
        if r["warehouse_name"] and r["end_time"] and ready < r["end_time"]:
            yield r, ready, r["end_time"]


def test_busy_time_equals_a_sweep_per_hour(spark, busy_log):
    expected = {}
    for name in ("W1", "W2", "W3"):
        for hour in (BASE + k * HOUR for k in range(8)):
            cut = [
                (max(a, hour), min(b, hour + HOUR), r["query_tag"] != "other")
                for r, a, b in spans(busy_log)
                if r["warehouse_name"] == name and a < hour + HOUR and b > hour
            ]
            times = sorted({t for a, b, _ in cut for t in (a, b)})
            running = [(sum(a <= s < b for a, b, _ in cut), (e - s).total_seconds()) for s, e in zip(times, times[1:])]
            if cut:
                expected[name, hour] = (
                    sum(t for n, t in running if n),
                    sum((b - a).total_seconds() for a, b, _ in cut),
                    sum((b - a).total_seconds() for a, b, own in cut if own),
                    max(n for n, _ in running),
                )
    got = {(r[0], r[1]): tuple(r[2:]) for r in diagnostics.warehouse_busy_time(history(spark, busy_log)).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-6)
    assert got["W3", BASE] == (3600.0, 3600.0, 3600.0, 1)


def test_queue_blockers_equal_all_pairs(spark, busy_log):
    seconds, blocked = defaultdict(float), defaultdict(set)
    own = [r for r in {r["query_id"]: r for r in busy_log}.values() if r["query_tag"] != "other"]
    models = {tag("a"): "a", tag("b"): "b", tag(None): None, tag(): "m1"}
    for r, a, b in spans(own):
        for w in own:
            queued = w["queued_overload_time"] or 0
            if w["warehouse_name"] == r["warehouse_name"] and queued > 30_000:
                ready = w["start_time"] + dt.timedelta(milliseconds=queued)
                overlap = (min(b, ready) - max(a, w["start_time"])).total_seconds()
                if overlap > 0:
                    key = r["warehouse_name"], models[r["query_tag"]]
                    seconds[key] += overlap
                    blocked[key].add(w["query_id"])
    staged = staging.stage_runs(history(spark, busy_log), days=None)
    got = {(r[0], r[1]): (r[2], r[3]) for r in diagnostics.queue_blockers(staged).collect()}
    assert ("W1", None) in got
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in blocked.items()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx(dict(seconds))


def test_errors_group_by_wording(spark):
    # Made-up error texts.
    texts = [
        ("Object 'RAW.Orders' does not exist", "object * does not exist"),
        ("\n  Database Error in model x_1:\r\n\n  Numeric value 'a b' is  not recognized\nmore", "numeric value * is not recognized"),
        ("Compilation Error:", "compilation error:"),
        ("Timeout after 300s in db.schema. Stop.", "timeout after * in * stop."),
        ("it's late", "it's late"),
        (" \n\t", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "message string, expected string")
    for r in df.withColumn("got", diagnostics.error_signature(df.message)).collect():
        assert r["got"] == r["expected"]
    rows = [
        record("1", status="FAIL", error_message="Row 1 is bad", query_tag=tag("a")),
        record("2", status="FAIL", error_message="row 22 is bad", start=BASE + HOUR, query_tag=tag("b")),
        record("3", status="FAIL", start=BASE + HOUR),
        record("4", error_message="Row 1 is bad"),
    ]
    staged = staging.stage_runs(history(spark, rows), days=None)
    got = {tuple(r) for r in diagnostics.group_error_messages(staged, BASE + HOUR).collect()}
    assert got == {("row * is bad", 2, 2, BASE, BASE + HOUR, False), (None, 1, 1, BASE + HOUR, BASE + HOUR, True)}


def test_slowdown_starts_on_the_best_split(spark):
    first = dt.date(2026, 11, 1)
    levels = {
        "slower": [10, 10, 11, 10, 40, 41, 40],
        "tie": [1, 1, 1, 2, 1, 1, 1],  # The days before and after the fourth mirror each other.
        "steady": [5] * 8,
        "short": [1, 1, 1, 9, 9],
    }
    days = [(m, first + dt.timedelta(days=k), float(s)) for m, values in levels.items() for k, s in enumerate(values)]
    got = {r[0]: r for r in diagnostics.find_slowdown_onset(spark.createDataFrame(days, "dbt_model_name string, run_date date, seconds double")).collect()}
    assert got.keys() == {"slower", "tie"}
    assert got["slower"].changed_on == dt.date(2026, 11, 5) and got["slower"].is_slower
    assert got["slower"].seconds_before == pytest.approx((10 * 10 * 11 * 10) ** 0.25)
    logs = [math.log(x) for x in levels["slower"]]
    squares = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    assert got["slower"].explained_share == pytest.approx(1 - (squares(logs[:4]) + squares(logs[4:])) / squares(logs))
    assert got["tie"].changed_on == dt.date(2026, 11, 4) and not got["tie"].is_slower


def test_categories_against_labels(spark):
    at = [BASE, BASE + HOUR]
    # Made-up labels: an older one, a tie, one that is no category, one for an unknown statement.
    labels = [("1", "timeout", at[0]), ("1", " Missing  Object ", at[1]), ("2", "timeout", at[0]), ("2", "schema_drift", at[0]), ("3", "timeout", at[0]), ("3", "?", at[1]), ("9", "timeout", at[0])]
    current = classifier.normalise_labels(spark.createDataFrame(labels, "query_id string, failure_category string, labeled_at timestamp_ntz"))
    assert {r.query_id: r.label for r in current.collect()} == {"1": "missing_object", "2": "schema_drift", "9": "timeout"}
    incidents = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "x"), ("4", None), ("5", "x")], "query_id string, failure_category string")
    given = spark.createDataFrame([("1", "a"), ("2", "b"), ("5", "a"), ("4", "a"), ("7", "a")], "query_id string, label string")
    got = {tuple(r) for r in diagnostics.score_failure_categories(incidents, given).collect()}
    assert got == {("x", "a", 2, 2 / 3), ("x", "b", 1, 1 / 3), (None, "a", 1, 1.0)}

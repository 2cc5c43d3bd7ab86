"""Stored tables keep what was written last, and streams read a log in any form."""

from __future__ import annotations

import datetime as dt

from helpers import history, record, tag

from runsight import jobs
from runsight.functions.tags import parse_tag
from runsight.plans.key_filters import key_filters, parts_that_may_hold
from runsight.plans.store import MonitorStore, materialize_view
from runsight.plans.workspace import new_folder


def test_empty_write_replaces_earlier_rows(spark):
    store = MonitorStore.create(spark)
    store.overwrite("t", spark.range(5))
    assert store.overwrite("t", spark.range(0)).count() == 0
    assert store.append("new", spark.range(0)).columns == ["id"]


def test_moved_record_leaves_one_row(spark):
    store, schema = MonitorStore.create(spark), "k string, day string, o int"
    store.upsert("t", spark.createDataFrame([("a", "2026-01-01", 1)], schema), "k", "day", order="o")
    moved = store.upsert("t", spark.createDataFrame([("a", "2026-01-02", 2)], schema), "k", "day", order="o")
    assert [tuple(r) for r in moved.collect()] == [("a", "2026-01-02", 2)]


def test_text_after_a_tag_makes_it_invalid(spark):
    good = [tag(), f" {tag()}\n"]
    # Made-up tags with something after the object, some of which close the list that the tag is parsed in.
    bad = [f"{tag()}{more}" for more in (" {}", " x}", f",{tag()}", "] x}", "],{}", ",1] x}", '"}', "}")]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*good, *bad])], "k int, t string").orderBy("k")
    assert [r[0] for r in rows.select(parse_tag(rows["t"]).isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)


def _spoil(spark, folder):
    """Overwrite the files of a folder with text that no reader accepts."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for f in files.listStatus(path):
        out = files.create(f.getPath(), True)
        out.write(bytearray(b"spoilt"))
        out.close()


def test_upsert_opens_only_the_days_that_hold_its_keys(spark):
    store, schema = MonitorStore.create(spark), "k string, day date, o int"
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    frame = lambda rows: spark.createDataFrame(rows, schema)
    store.write_partitioned("t", frame([(f"{d.day}-{n}", d, n) for d in days for n in range(50)]), "day")
    # The first upsert makes the filters of all days.
    store.upsert("t", frame([("5-1", days[4], 500)]), "k", "day")
    store.write_partitioned("t", frame([("appended", days[1], 1)]), "day", mode="append", key="k")
    for d in (days[0], days[2]):
        _spoil(spark, f"{store.path('t')}/day={d}")
    out = store.upsert("t", frame([("4-7", days[4], 700), ("appended", days[4], 2), ("new", days[4], 3)]), "k", "day")
    found = {r["k"]: (r["day"], r["o"]) for r in out.filter(out["day"].isin(days[1], days[3], days[4])).collect()}
    assert len(found) == 152 and "4-7" in found
    assert [found[k] for k in ("4-7", "appended", "new", "5-1")] == [(days[4], n) for n in (700, 2, 3, 500)]


def test_key_filters_miss_no_key(spark):
    keys = spark.range(30_000).selectExpr("string(id % 3) part", "concat('q', id) key")
    filters = key_filters(keys).persist()
    for k in (0, 17, 29_999):
        assert str(k % 3) in {r["part"] for r in parts_that_may_hold(filters, keys.filter(f"key = 'q{k}'")).collect()}
    assert parts_that_may_hold(filters, spark.range(200).selectExpr("concat('other', id) key")).count() == 0


def test_view_shows_its_rows_in_sql(spark):
    found = materialize_view(spark.range(5).filter("id > 2"), "large_ids")
    assert found.count() == spark.sql("select * from large_ids where id in (3, 4)").count() == 2


def test_stream_reads_a_folder_with_repeats_and_untagged_files(spark):
    folder = new_folder(spark, "test-log")
    first = history(spark, [record("a", status="FAIL"), record("b")])
    untagged = history(spark, [record("c", query_tag="none")])
    for part in (untagged, first, first, untagged):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/query_history.parquet")
    assert [r["query_id"] for r in jobs.stream_new_incidents(spark, folder).collect()] == ["a"]

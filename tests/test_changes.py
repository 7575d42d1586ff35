"""Diffs, histories, the document index and clean snapshots."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from catalog_docs.functions.days import previous_day
from catalog_docs.plans import changes, expected_sql
from catalog_docs.plans.detail import resource_detail
from catalog_docs.sources.snapshots import latest_day, open_snapshots
from tests.oracle import assert_same

WITH_SQL = {
    "snapshot_diff": (changes.snapshot_diff, ["source", "gdid", "change"]),
    "resource_history": (changes.resource_history, ["source", "gdid", "valid_from", "valid_to", "version"]),
    "column_comment_changes": (changes.column_comment_changes,
                               ["gdid", "table_gdid", "column_name", "comment_before", "comment_after"]),
    "column_type_changes": (changes.column_type_changes,
                            ["gdid", "table_gdid", "column_name", "type_before", "type_after"]),
    "owner_transfers": (changes.owner_transfers, ["gdid", "table_name", "owner_name_before", "owner_name_after"]),
}


def test_dedup_writes_only_kept_rows(spark, data_root, scratch):
    root = str(data_root / "odd")
    out = f"{scratch}/clean"
    summary = changes.dedup_snapshots(spark, root, out)
    assert_same(summary, root, expected_sql("dedup_snapshots"),
                ["source", "gdid", "p_day", "etl_time", "dropped_rows"])
    snaps = open_snapshots(spark, root)
    for name, df in snaps.by_name().items():
        clean = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        assert clean.count() == df.select("gdid", "p_day").distinct().count()
        kept = clean.groupBy("gdid", "p_day").agg(F.max("etl_time").alias("t"))
        latest = df.groupBy("gdid", "p_day").agg(F.max("etl_time").alias("t"))
        assert kept.exceptAll(latest).count() == 0
        # Every kept row is a real input row, all columns unchanged.
        assert clean.select(*df.columns).exceptAll(df).count() == 0


def _brute_doc_diff(rows_old, rows_new):
    def bag(rows):
        out = collections.defaultdict(collections.Counter)
        for r in rows:
            out[(r.resource_type, r.gdid)][json.dumps(json.loads(r.json_detail), sort_keys=True)] += 1
        return out

    old, new = bag(rows_old), bag(rows_new)
    result = set()
    for key in set(old) | set(new):
        if key not in old:
            result.add((*key, "added"))
        elif key not in new:
            result.add((*key, "removed"))
        elif old[key] != new[key]:
            result.add((*key, "changed"))
    return result


def test_detail_day_diff_matches_brute_force(spark, data_root):
    root = str(data_root / "odd")
    new_day = latest_day(open_snapshots(spark, root))
    old_day = previous_day(new_day)
    got = {tuple(r) for r in changes.detail_day_diff(spark, root).collect()}
    want = _brute_doc_diff(resource_detail(spark, root, old_day).collect(), resource_detail(spark, root, new_day).collect())
    assert got == want and got


def test_index_upsert_keeps_newest_day_and_is_idempotent(spark, data_root, scratch):
    root = str(data_root / "sf0.001")
    index_root = f"{scratch}/index"
    got = changes.resource_index_upsert(spark, root, index_root)
    rows = {(r.resource_type, r.gdid): r for r in got.collect()}
    assert len(rows) == got.count()
    snaps = open_snapshots(spark, root).checked()
    from catalog_docs.plans.detail import detail_rows

    all_rows = detail_rows(snaps, extra=("etl_time",)).collect()
    best = {}
    for r in all_rows:
        key = (r.resource_type, r.gdid)
        if key not in best or (r.p_day, r.etl_time) > (best[key].p_day, best[key].etl_time):
            best[key] = r
    assert set(rows) == set(best)
    for key, r in best.items():
        assert rows[key].last_seen == r.p_day
        assert rows[key].json_detail == r.json_detail
    before = sorted(map(tuple, got.collect()))
    # Re-apply an old day and the newest day: nothing changes.
    again = changes.resource_index_upsert(spark, root, index_root, days=["2024-03-02", max(r.p_day for r in all_rows)])
    assert sorted(map(tuple, again.collect())) == before


def test_late_document_changes_match_brute_force(spark, data_root):
    from catalog_docs.plans.detail import resource_detail_at_publish_time

    root = str(data_root / "odd")
    day = latest_day(open_snapshots(spark, root))
    got = {tuple(r) for r in changes.late_document_changes(spark, root).collect()}
    want = _brute_doc_diff(resource_detail_at_publish_time(spark, root, day).collect(),
                           resource_detail(spark, root, day).collect())
    assert got == want


def test_index_merged_day_by_day_equals_one_merge(spark, data_root, scratch):
    root = str(data_root / "odd")
    at_once = sorted(map(tuple, changes.resource_index_upsert(spark, root, f"{scratch}/a").collect()))
    index_root = f"{scratch}/b"
    for day in ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04", "2024-03-05"]:
        stepwise = changes.resource_index_upsert(spark, root, index_root, days=[day])
    assert sorted(map(tuple, stepwise.collect())) == at_once


def test_cutoff_does_not_depend_on_the_session_time_zone(spark, data_root):
    from catalog_docs.plans.detail import resource_detail_at_publish_time

    root = str(data_root / "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = collections.Counter(map(tuple, resource_detail_at_publish_time(spark, root).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = collections.Counter(map(tuple, resource_detail_at_publish_time(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == la

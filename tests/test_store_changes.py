"""Batches of any id after compaction, truncation and expiry; repair, withdrawal, import and purge of stores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowtide.plans import store_jobs, store_repair, store_transfer
from flowtide.sources.batch_ranges import joined, ranges_of, without
from flowtide.sources.store import FlowStore
from test_store_sequences import AT, _ingest, _messages, _totals


def _row(day, source, size):
    return f"2026-{day}T10:00:00+00:00", source, size


def _flow_rows(store):
    return sorted((str(r["ts"])[5:10], r["src_ip"], r["bytes"]) for r in store.flows().collect())


def test_ranges_name_batches_exactly(spark):
    ids = spark.createDataFrame([(i,) for i in (7, 1, 2, 3, 3, 9, 8, 20)], "batch_id bigint")
    assert ranges_of(ids) == [[1, 3], [7, 9], [20, 20]]
    assert without([[1, 9]], [[3, 4], [9, 12]]) == [[1, 2], [5, 8]] and joined([[5, 6]], [[1, 4]]) == [[1, 6]]


def test_lower_ids_and_reruns_count_after_every_job(spark, scratch):
    _ingest(spark, scratch, 5, _row("04-01", "192.0.2.1", 5), _row("03-01", "192.0.2.1", 50))
    store_jobs.compact_flow_days(spark, scratch, min_batches=1)
    store_jobs.compact_rollup(spark, scratch, "talker")
    store_jobs.compact_rollup(spark, scratch, "minute")
    store_jobs.expire_flows(spark, scratch, dt.datetime(2026, 4, 1, 6, tzinfo=dt.timezone.utc), 30)
    store = FlowStore(spark, scratch)
    assert _flow_rows(store) == [("04-01", "192.0.2.1", 5)]
    _ingest(spark, scratch, 3, _row("04-01", "192.0.2.3", 7))  # a lower id than the compacted one
    assert _totals(store) == ({"192.0.2.1": 55, "192.0.2.3": 7}, 62)
    _ingest(spark, scratch, 5, _row("04-01", "192.0.2.1", 6))  # a corrected rerun of the compacted batch
    assert _flow_rows(store) == [("04-01", "192.0.2.1", 6), ("04-01", "192.0.2.3", 7)]
    assert _totals(store) == ({"192.0.2.1": 6, "192.0.2.3": 7}, 13)


def test_repair_adds_lost_flows_and_removes_surplus_ones(spark, scratch):
    sent = [_row("04-01", "192.0.2.1", 5), _row("04-01", "192.0.2.1", 5), _row("04-02", "192.0.2.2", 7), _row("02-01", "192.0.2.3", 9)]
    kept = _row("04-01", "192.0.2.9", 1)  # its message has left the topic
    _ingest(spark, scratch, 1, sent[0], sent[0], kept)
    _ingest(spark, scratch, 2, sent[0], sent[2], sent[2])
    store = FlowStore(spark, scratch)
    store_jobs.compact_rollup(spark, scratch, "talker")
    changed = store_repair.repair_store_from_topic(spark, _messages(spark, sent), scratch, AT)
    assert sorted((r["src_ip"], r["sent"], r["stored"]) for r in changed.collect()) == [("192.0.2.1", 2, 3), ("192.0.2.2", 1, 2), ("192.0.2.3", 1, 0)]
    want = sorted((r[0][5:10], r[1], r[2]) for r in [*sent, kept])
    assert _flow_rows(store) == want
    assert _totals(store) == ({"192.0.2.1": 10, "192.0.2.2": 7, "192.0.2.3": 9, "192.0.2.9": 1}, 27)
    assert store_repair.repair_store_from_topic(spark, _messages(spark, sent), scratch, AT).count() == 0
    _ingest(spark, scratch, 2, sent[2])  # each batch's totals still belong to it
    assert _totals(store)[0] == {"192.0.2.1": 10, "192.0.2.2": 7, "192.0.2.3": 9, "192.0.2.9": 1}


def test_withdrawn_batches_leave_no_trace_and_can_come_back(spark, scratch):
    _ingest(spark, scratch, 1, _row("04-01", "192.0.2.1", 5))
    _ingest(spark, scratch, 2, _row("04-01", "192.0.2.1", 6), _row("04-01", "192.0.2.2", 7), _row("04-01", "no address", 1))
    store_jobs.compact_rollup(spark, scratch, "talker")
    store = FlowStore(spark, scratch)
    left = store_repair.withdraw_batches(spark, scratch, [2, 99])
    assert sorted((r["src_ip"], r["total_bytes"], r["last_seen"] is None) for r in left.collect()) == [("192.0.2.1", 5, False), ("192.0.2.2", 0, True)]
    assert _flow_rows(store) == [("04-01", "192.0.2.1", 5)] and _totals(store) == ({"192.0.2.1": 5}, 5) and store.rejects().count() == 0
    version = store.state()["version"]
    store_repair.withdraw_batches(spark, scratch, [2])
    assert store.state()["version"] == version
    _ingest(spark, scratch, 2, _row("04-01", "192.0.2.2", 8))
    assert _totals(store) == ({"192.0.2.1": 5, "192.0.2.2": 8}, 13)


def test_imported_tables_count_once_beside_any_batch(spark, scratch):
    _ingest(spark, scratch + "/old", 1, _row("04-01", "192.0.2.1", 5))
    old, root = FlowStore(spark, scratch + "/old"), scratch + "/new"
    talkers = old.talker_rollup().withColumn("total_bytes", F.col("total_bytes") + 100)  # with expired flows
    for _ in range(2):
        found = store_transfer.import_existing_store(spark, old.flows(), talkers, old.minute_rollup(), root)
        assert [tuple(r) for r in found.collect()] == [("flows", 1, 5, 1), ("talker_rollup", 1, 105, 1), ("minute_rollup", 1, 5, 1)]
    _ingest(spark, root, 1, _row("04-01", "192.0.2.2", 7))
    store = FlowStore(spark, root)
    assert _flow_rows(store) == [("04-01", "192.0.2.1", 5), ("04-01", "192.0.2.2", 7)]
    assert _totals(store) == ({"192.0.2.1": 105, "192.0.2.2": 7}, 12)


@pytest.mark.parametrize("job", ["expire", "truncate"])
def test_purged_store_holds_current_rows_only(spark, scratch, job):
    old, new = scratch + "/old", scratch + "/new"
    _ingest(spark, old, 1, _row("03-01", "192.0.2.1", 5), _row("04-01", "192.0.2.1", 6), _row("04-01", "192.0.2.1", 6))
    if job == "expire":
        store_jobs.expire_flows(spark, old, dt.datetime(2026, 4, 1, 6, tzinfo=dt.timezone.utc), 30)
    else:
        store_jobs.truncate_flows(spark, old)
    rows = store_transfer.purge_flows(spark, old, new).collect()
    left = 2 if job == "expire" else 0
    assert sorted((str(r["day"]), r["rows_removed"], r["rows_left"]) for r in rows) == [("2026-03-01", 1, 0), ("2026-04-01", 2 - left, left)]
    store = FlowStore(spark, new)
    assert store.written_flows().count() == left and _flow_rows(store) == _flow_rows(FlowStore(spark, old))
    _ingest(spark, new, 1, _row("04-01", "192.0.2.1", 9))  # a rerun replaces the copied batch
    assert _totals(store) == ({"192.0.2.1": 9}, 9) and _flow_rows(store) == [("04-01", "192.0.2.1", 9)]

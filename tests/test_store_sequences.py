"""Sequences of store jobs: no row or total may be lost, hidden or counted twice."""

import datetime as dt

import pytest

from flowtide.operators import graph
from flowtide.operators.logs import json_object
from flowtide.operators.messages import encode_messages
from flowtide.plans import log_jobs, store_jobs
from flowtide.schemas import MESSAGE
from flowtide.sources.store import FlowStore
from pyspark.sql import functions as F

AT = dt.datetime(2026, 4, 3, 12, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """Topic messages for rows of (ISO time, source, bytes); all of it is made up for the test."""
    flows = spark.createDataFrame(
        [(dt.datetime.fromisoformat(ts), ip, "192.0.2.9", 4000, 53, "UDP", size, 1) for ts, ip, size in rows],
        "ts timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint",
    )
    extra = {"topic": F.lit("t"), "partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.lit(AT), "timestampType": F.lit(0)}
    return encode_messages(flows).select("key", "value", *[v.alias(k) for k, v in extra.items()]).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE])


def _ingest(spark, root, batch, *rows):
    return store_jobs.ingest_messages(spark, _messages(spark, rows), root, batch, AT)


def _totals(store):
    talkers = {r[0]: r[1] for r in store.talker_rollup().groupBy("src_ip").agg(F.sum("total_bytes")).collect()}
    return talkers, store.minute_rollup().agg(F.sum("total_bytes")).first()[0]


@pytest.mark.parametrize("job", ["compact", "compact_days", "truncate", "rebuild"])
def test_batches_after_a_backfill_and_a_job_are_seen(spark, scratch, job):
    archive = scratch + "/archive"
    _messages(spark, [("2026-04-01T10:00:00+00:00", "192.0.2.1", 5)]).withColumn("day", F.lit("2026-04-01")).write.partitionBy("day").parquet(archive)
    root = scratch + "/store"
    _ingest(spark, root, 1, ("2026-04-01T11:00:00+00:00", "192.0.2.1", 7))
    done = store_jobs.backfill_from_archive(spark, archive, ["2026-04-01"], root, AT).first()
    assert (done["accepted"], done["rejected"]) == (1, 0)
    if job == "compact":
        store_jobs.compact_rollup(spark, root, "talker")
        store_jobs.compact_rollup(spark, root, "minute")
    elif job == "compact_days":
        store_jobs.compact_flow_days(spark, root)
    elif job == "truncate":
        store_jobs.truncate_flows(spark, root)
    else:
        store_jobs.rebuild_rollups_from_flows(spark, root)
    _ingest(spark, root, 2, ("2026-04-01T12:00:00+00:00", "192.0.2.2", 11))
    store = FlowStore(spark, root)
    assert store.flows().count() == (1 if job == "truncate" else 3)
    assert _totals(store) == ({"192.0.2.1": 12, "192.0.2.2": 11}, 23)
    assert store.max_batch_id() == 2


def test_rerun_replaces_days_rejects_and_totals(spark, scratch):
    _ingest(spark, scratch, 1, ("2026-04-01T10:00:00+00:00", "192.0.2.1", 5), ("2026-04-02T10:00:00+00:00", "not an address", 1), ("2026-04-02T10:00:00+00:00", "192.0.2.1", 6))
    assert FlowStore(spark, scratch).rejects().count() == 1
    again = _ingest(spark, scratch, 1, ("2026-04-02T10:00:00+00:00", "192.0.2.1", 6))
    store = FlowStore(spark, scratch)
    assert again.count() == store.flows().count() == 1 and store.rejects().count() == 0
    assert _totals(store) == ({"192.0.2.1": 6}, 6)
    _ingest(spark, scratch, 1, ("2026-04-02T10:00:00+00:00", "not an address", 6))
    assert store.flows().count() == 0 and store.rejects().count() == 1 and _totals(store) == ({}, None)
    _ingest(spark, scratch, 1, ("2026-04-01T10:00:00+00:00", "192.0.2.1", 5))
    assert store.flows().count() == 1 and _totals(store) == ({"192.0.2.1": 5}, 5)


def test_compaction_and_rebuild_leave_one_row_per_key_in_either_order(spark, scratch):
    for batch in (1, 2):
        _ingest(spark, scratch, batch, ("2026-04-01T10:00:00+00:00", "192.0.2.1", 5))
    store_jobs.compact_rollup(spark, scratch, "talker")
    assert [r["total_bytes"] for r in store_jobs.rebuild_rollups_from_flows(spark, scratch).collect()] == [10]
    assert [r["total_bytes"] for r in store_jobs.compact_rollup(spark, scratch, "talker").collect()] == [10]
    assert store_jobs.compact_rollup(spark, scratch, "minute").count() == 1


def test_range_that_ends_at_midnight_reads_no_further_day(spark, scratch):
    _ingest(spark, scratch, 1, ("2026-04-01T23:59:59+00:00", "192.0.2.1", 5), ("2026-04-02T00:00:00+00:00", "192.0.2.1", 6))
    rows = FlowStore(spark, scratch).flows("2026-04-01", "2026-04-02")
    assert rows.count() == 1 and not any("day=2026-04-02" in f for f in rows.inputFiles())


def test_collecting_logs_twice_a_day_keeps_all_lines(spark, scratch):
    logs = lambda line: spark.createDataFrame([(AT, "/svc-1", "stdout", line)], "ts timestamp, container_name string, log_stream string, line string")
    for name, line in (("morning", "a"), ("evening", "b"), ("evening", "b")):
        stored = log_jobs.collect_service_logs(spark, logs(line), scratch + "/logs", AT, collection=name)
    assert sorted(r["line"] for r in stored.collect()) == ["a", "b"]


def test_only_one_strict_json_object_counts(spark):
    texts = ['{"a": 1}', "{}", '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a': 1}", '{"a":1} x}', "[1]", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(json_object(F.col("t")).isNotNull()).collect()] == [True, True] + [False] * 6


def test_a_chain_of_a_thousand_hosts_is_one_component(spark):
    chain = spark.range(1000).select("id", (F.col("id") + 1).alias("next"))
    groups = graph.connected_components(chain).groupBy("component").count().collect()
    assert [tuple(r) for r in groups] == [(0, 1001)]

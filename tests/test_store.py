"""Flow store laws: idempotent batches, retention, truncation, compaction, repair, pruning."""

import datetime as dt

from pyspark.sql import functions as F

from flowtide.operators import rollups, traffic
from flowtide.operators.messages import encode_messages
from flowtide.plans import store_jobs
from flowtide.sources.store import FlowStore
from test_traffic import EDGE_ROWS, FLOW_SCHEMA, _t

UTC = dt.timezone.utc


def _edge_flows(spark):
    rows = [(_t(ts), ip, "198.51.100.9", 51514, 8443, "UDP", b, p, _t("2026-04-10 10:08:00"), batch) for ts, ip, b, p, batch in EDGE_ROWS]
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _loaded(spark, scratch):
    flows = _edge_flows(spark)
    store = store_jobs.load_raw_flows(spark, flows, scratch)
    store.write_rollup_deltas(flows)
    return store, flows


def test_expiry_drops_old_rows_and_leaves_rollups(spark, scratch):
    store, _ = _loaded(spark, scratch)
    before = _rows(traffic.top_talkers(store.talker_rollup(), 10))
    after = store_jobs.expire_flows(spark, scratch, dt.datetime(2026, 4, 10, 10, 5, 30, tzinfo=UTC), 180)
    assert after.count() == 6
    again = store_jobs.expire_flows(spark, scratch, dt.datetime(2026, 4, 10, 10, 5, 30, tzinfo=UTC), 180)
    assert _rows(again) == _rows(after)
    assert _rows(traffic.top_talkers(store.talker_rollup(), 10)) == before


def test_expiry_rewrites_the_boundary_day(spark, scratch):
    store, _ = _loaded(spark, scratch)
    # One second later the 2025-10-01 00:00:00 row is exactly 180 days old, and the
    # cutoff (that instant plus one second) falls inside its day.
    as_of = dt.datetime(2026, 3, 29, 23, 59, 59, tzinfo=UTC)
    kept = store_jobs.expire_flows(spark, scratch, as_of, 180)
    assert kept.count() == 7
    kept = store_jobs.expire_flows(spark, scratch, as_of + dt.timedelta(seconds=1), 180)
    assert kept.count() == 6
    state = store.state()
    assert state["keep_from"] == "2025-10-01T00:00:01+00:00" and [r["days"] for r in state["rewrites"]] == [["2025-10-01"]]


def test_truncate_keeps_schema_and_rollups(spark, scratch):
    store, _ = _loaded(spark, scratch)
    before = _rows(traffic.bandwidth_bits(store.minute_rollup()))
    result = store_jobs.truncate_flows(spark, scratch).collect()
    assert [(r["table_name"], r["row_count"]) for r in result] == [("flows", 0)]
    assert store.flows().columns == [f for f in FLOW_SCHEMA.replace(",", "").split() if f.islower() and f not in (
        "timestamp", "string", "int", "bigint")]
    assert _rows(traffic.bandwidth_bits(store.minute_rollup())) == before
    store.append_flows(_edge_flows(spark).withColumn("batch_id", F.lit(99)))
    assert store.flows().count() == 7


def test_compaction_changes_no_answer_and_is_idempotent(spark, scratch):
    store, _ = _loaded(spark, scratch)
    q1 = _rows(traffic.top_talkers(store.talker_rollup(), 10))
    q3 = _rows(traffic.bandwidth_bits(store.minute_rollup()))
    base = store_jobs.compact_rollup(spark, scratch, "talker")
    assert {r["covered_through"] for r in base.collect()} == {3}
    store_jobs.compact_rollup(spark, scratch, "minute")
    assert _rows(traffic.top_talkers(store.talker_rollup(), 10)) == q1
    assert _rows(traffic.bandwidth_bits(store.minute_rollup())) == q3
    assert store_jobs.compact_rollup(spark, scratch, "talker").count() == 4
    assert store.write_merged("talker", store.talker_rollup()) is False


def test_rebuild_then_reconcile_is_clean(spark, scratch):
    store, flows = _loaded(spark, scratch)
    store.load_rollups(
        talker=spark.createDataFrame([("10.9.9.9", 5, 1, _t("2026-01-01 00:00:00"), 1)], "src_ip string, total_bytes bigint, total_packets bigint, last_seen timestamp, batch_id bigint"),
        minute=spark.createDataFrame([], "minute timestamp, total_bytes bigint, total_packets bigint, batch_id bigint"),
    )
    assert rollups.reconcile_talker_rollup(store.flows(), store.talker_rollup()).count() > 0
    rebuilt = store_jobs.rebuild_rollups_from_flows(spark, scratch)
    assert _rows(rebuilt) == _rows(rollups.talker_partials(flows))
    assert rollups.reconcile_talker_rollup(store.flows(), store.talker_rollup()).count() == 0
    assert rollups.reconcile_minute_rollup(store.flows(), store.minute_rollup()).count() == 0


def test_range_scan_prunes_day_partitions(spark, scratch):
    store, _ = _loaded(spark, scratch)
    scan = store.flows(_t("2026-04-10 10:01:00"), _t("2026-04-10 10:04:00"))
    assert scan.count() == 3
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_init_store_is_repeatable_and_reads_empty(spark, scratch):
    store = store_jobs.init_store(spark, scratch)
    store_jobs.init_store(spark, scratch)
    assert store.flows().count() == 0 and store.talker_rollup().count() == 0
    assert store.max_batch_id() is None
    flows = _edge_flows(spark)
    store.append_flows(flows)
    store.write_rollup_deltas(flows)
    assert store.flows().count() == 7 and store.max_batch_id() == 3
    assert _rows(rollups.merge_talker_partials(store.talker_rollup())) == _rows(rollups.talker_partials(flows))


def test_ingesting_a_batch_twice_changes_nothing(spark, scratch):
    flows = _edge_flows(spark)
    encoded = encode_messages(flows).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(_t("2026-04-10 10:09:00")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    # Two made-up corrupt messages next to the real ones.
    junk = spark.createDataFrame(
        [(None, b"\x00\x01", "t", 1, 1, _t("2026-04-10 10:09:00"), 0), (None, None, "t", 1, 2, _t("2026-04-10 10:09:00"), 0)],
        encoded.schema,
    )
    messages = encoded.unionByName(junk)
    first = store_jobs.ingest_messages(spark, messages, scratch, 7, _t("2026-04-10 11:00:00"))
    snapshot = (_rows(first), _rows(FlowStore(spark, scratch).rejects()), _rows(FlowStore(spark, scratch).talker_rollup()))
    again = store_jobs.ingest_messages(spark, messages, scratch, 7, _t("2026-04-10 11:00:00"))
    store = FlowStore(spark, scratch)
    assert (_rows(again), _rows(store.rejects()), _rows(store.talker_rollup())) == snapshot
    assert len(snapshot[0]) == 7 and len(snapshot[1]) == 2
    audit = store_jobs.audit_store_batches(spark, scratch).collect()
    assert [(r["batch_id"], r["rows"], r["rejected"]) for r in audit] == [(7, 7, 2)]
    assert _rows(traffic.top_talkers(store.talker_rollup(), 10).drop("last_seen")) == [
        ("192.0.2.1", 1600, 16), ("192.0.2.10", 1400, 2), ("192.0.2.2", 1400, 14), ("192.0.2.3", 64, 1)
    ]


def test_day_compaction_keeps_rows_and_composes_with_expiry(spark, scratch):
    store, flows = _loaded(spark, scratch)
    more = flows.withColumn("batch_id", F.lit(10))
    store.append_flows(more)
    before = _rows(store.flows())
    after = store_jobs.compact_flow_days(spark, scratch)
    assert _rows(after) == before
    assert [r["days"] for r in store.state()["rewrites"]] == [["2025-10-01", "2026-04-10"]]
    assert _rows(store_jobs.compact_flow_days(spark, scratch)) == before
    kept = store_jobs.expire_flows(spark, scratch, dt.datetime(2026, 4, 10, 10, 5, 30, tzinfo=UTC), 180)
    assert kept.count() == 12
    store.append_flows(flows.withColumn("batch_id", F.lit(11)))
    # The new batch's row for an already expired day stays out of the table.
    assert store.flows().count() == 18

"""Incidents, spike alerts, log collection, heavy hitters and the daily rollup on rows made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowtide.operators import anomaly, incidents, rollups, sketches, traffic
from flowtide.plans import log_jobs, store_jobs
from flowtide.sources.store import FlowStore
from flowtide.streaming import log_collection
from flowtide.streaming.alerts import SpikeAlertSink

UTC = dt.timezone.utc
T = dt.datetime(2026, 4, 1, tzinfo=UTC)


def test_incidents_equal_a_walk_over_all_lines(spark, monkeypatch):
    monkeypatch.setattr(incidents, "SLOTS_PER_BLOCK", 3)
    pick = random.Random(1)
    at = [0, 10 * 60_000, 20 * 60_000 + 1, 30 * 60_000 + 2]  # milliseconds: exactly the gap, then just more
    at += [pick.randrange(100 * 3_600_000) for _ in range(300)]
    lines = [(T + dt.timedelta(milliseconds=x), pick.choice(["a", "b", None]), "stdout", pick.choice(["[ERROR] x", "[ERROR] y", "[INFO] z"])) for x in at[4:]]
    lines += [(T + dt.timedelta(milliseconds=x), "c", "stdout", "[CRITICAL] x") for x in at[:4]] * 2
    want, last = [], None
    for ts, name in sorted(((r[0], r[1]) for r in lines if "INFO" not in r[3]), key=lambda r: r[0]):
        if last is None or ts - last > dt.timedelta(minutes=10):
            want.append([ts, ts, 0, set(), None])
        one, last = want[-1], ts
        one[1], one[2] = ts, one[2] + 1
        one[3] |= {name} - {None}
        if ts == one[0] and name is not None:
            one[4] = min(name, one[4] or name)
    logs = spark.createDataFrame(lines, "ts timestamp, container string, stream string, line string")
    got = incidents.error_incidents(logs, 10).select(F.unix_millis("started"), F.unix_millis("ended"), "errors", "containers", "first_container").collect()
    millis = lambda ts: round(ts.timestamp() * 1000)
    assert sorted(map(tuple, got)) == [(millis(a), millis(b), n, len(c), f) for a, b, n, c, f in want]


def test_late_flows_change_alerts_of_the_following_hour(spark, scratch):
    minutes = {i: 100 + i % 3 for i in range(90)} | {40: 900, 80: 500}
    rows = lambda items: spark.createDataFrame([(T + dt.timedelta(minutes=m), b) for m, b in items], "minute timestamp, total_bytes bigint")
    sink = SpikeAlertSink(scratch)
    sink.write_batch(rows(minutes.items()), 0)
    for epoch, late in ((1, {30: 5000}), (2, {40: 901, 120: 7}), (2, {40: 100, 85: 3000})):  # the last replaces a failed try
        sink.write_batch(rows(late.items()), epoch)
    totals = minutes | {30: 5000, 40: 100, 85: 3000}
    want = anomaly.spikes_from_totals(rows(totals.items())).collect()
    assert want and sorted(sink.read(spark).collect()) == sorted(want)


def test_logs_collected_in_several_runs_equal_one_run(spark, scratch):
    schema = "ts timestamp, container_name string, log_stream string, line string"
    logs = spark.createDataFrame([(T - dt.timedelta(hours=30 * i), f"/c{i % 3}", "stdout", f" line {i % 4}\t") for i in range(12)], schema)
    arriving, table = scratch + "/arriving", scratch + "/table"
    for part in (logs.limit(5), logs.exceptAll(logs.limit(5)), None):
        if part is not None:
            part.write.mode("append").parquet(arriving)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arriving)
        stored = log_collection.collect_available_logs(spark, stream, table, scratch + "/checkpoint", T)
    assert sorted(stored.collect()) == sorted(log_jobs.collect_service_logs(spark, logs, scratch + "/once", T).collect())


def test_heavy_sources_are_found_with_few_counters(spark):
    pick = random.Random(3)
    rows = [(f"10.0.{i % 250}.{pick.randrange(250)}", pick.randrange(1000)) for i in range(30_000)]
    rows += [("192.0.2.1", 90_000)] * 10 + [("192.0.2.2", 1)] * 3 + [("192.0.2.3", 400_000)]
    flows = spark.createDataFrame(rows, "src_ip string, bytes bigint").repartition(7)
    totals = {r["src_ip"]: r["b"] for r in flows.groupBy("src_ip").agg(F.sum("bytes").alias("b")).collect()}
    everything = sum(totals.values())
    got = {r["src_ip"]: r["est_share"] for r in sketches.approx_heavy_hitters(flows, 0.02, 0.002).collect()}
    assert {ip for ip, b in totals.items() if b >= 0.02 * everything} <= set(got) <= {ip for ip, b in totals.items() if b >= 0.018 * everything}
    assert all(abs(share - totals[ip] / everything) <= 0.002 for ip, share in got.items())
    assert sketches.approx_heavy_hitters(flows.limit(0)).count() == 0


@pytest.mark.parametrize("end", ["2026-04-03", "2026-04-02T12:00:00"])
def test_talkers_of_whole_days_come_from_the_daily_rollup(spark, scratch, end):
    rows = [(T + dt.timedelta(hours=7 * i), f"192.0.2.{i % 4}", "198.51.100.9", 1, 2, "TCP", 10**i, 1, T + dt.timedelta(days=3), i % 2) for i in range(9)]
    schema = "ts timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint, ingested_at timestamp, batch_id bigint"
    flows = spark.createDataFrame(rows, schema)
    store = FlowStore(spark, scratch)
    store.append_flows(flows)
    store.write_rollup_deltas(flows)
    store_jobs.compact_rollup(spark, scratch, "daily")
    got = store_jobs.top_talkers_between(spark, scratch, "2026-04-01", end, 3)
    assert got.collect() == traffic.top_talkers_between(flows, "2026-04-01", end, 3).collect()
    if "T" not in end:  # also once the raw rows are gone
        store_jobs.truncate_flows(spark, scratch)
        assert store_jobs.top_talkers_between(spark, scratch, "2026-04-01", end, 3).collect() == got.collect() and len(got.collect()) == 3
    assert sorted(rollups.merge_daily_partials(store.daily_rollup()).collect()) == sorted(rollups.daily_partials(flows).collect())

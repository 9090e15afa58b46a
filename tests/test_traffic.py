"""Rollups and the user-facing traffic questions on hand-computed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowtide.operators import rollups, traffic

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 4, 10, 10, 5, 30, tzinfo=UTC)
FLOW_SCHEMA = "ts timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint, ingested_at timestamp, batch_id bigint"


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# (ts, src_ip, bytes, packets, batch): before the cutoff, in the cut bucket, a bucket boundary,
# its exact duplicate, a tie after an empty minute, a future row, and a late row past retention.
EDGE_ROWS = [
    ("2026-04-10 10:00:10.000", "192.0.2.1", 1000, 10, 1),
    ("2026-04-10 10:00:59.999", "192.0.2.1", 500, 5, 1),
    ("2026-04-10 10:01:00.000", "192.0.2.2", 700, 7, 1),
    ("2026-04-10 10:01:00.000", "192.0.2.2", 700, 7, 1),
    ("2026-04-10 10:03:20.000", "192.0.2.10", 1400, 2, 2),
    ("2026-04-10 10:07:00.000", "192.0.2.3", 64, 1, 2),
    ("2025-10-01 00:00:00.000", "192.0.2.1", 100, 1, 3),
]


@pytest.fixture()
def flows(spark):
    rows = [(_t(ts), ip, "198.51.100.9", 51514, 8443, "UDP", b, p, _t("2026-04-10 10:08:00"), batch) for ts, ip, b, p, batch in EDGE_ROWS]
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def _tuples(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_talkers_sum_duplicates_and_break_ties_by_text(flows):
    rollup = rollups.talker_partials(flows, by_batch=True)
    got = _tuples(traffic.top_talkers(rollup, 10), ["src_ip", "total_bytes", "total_packets"])
    assert got == [("192.0.2.1", 1600, 16), ("192.0.2.10", 1400, 2), ("192.0.2.2", 1400, 14), ("192.0.2.3", 64, 1)]
    last = {r["src_ip"]: r["last_seen"] for r in traffic.top_talkers(rollup, 10).collect()}
    assert last["192.0.2.1"].astimezone(UTC) == _t("2026-04-10 10:00:59.999")


def test_bandwidth_cutoff_is_not_floored(flows):
    rollup = rollups.minute_partials(flows, by_batch=True)
    got = _tuples(traffic.bandwidth_per_minute(rollup, 5, AS_OF), ["minute", "total_bytes", "total_packets"])
    assert [(m.astimezone(UTC), b, p) for m, b, p in got] == [
        (_t("2026-04-10 10:01:00"), 1400, 14),
        (_t("2026-04-10 10:03:00"), 1400, 2),
        (_t("2026-04-10 10:07:00"), 64, 1),
    ]


def test_bits_per_minute_whole_history(flows):
    got = _tuples(traffic.bandwidth_bits(rollups.minute_partials(flows, by_batch=True)), ["minute", "total_bits"])
    assert len(got) == 5
    assert dict((m.astimezone(UTC), b) for m, b in got)[_t("2026-04-10 10:00:00")] == 12000
    assert [m for m, _ in got] == sorted(m for m, _ in got)


@pytest.mark.parametrize("limit", [0, 501, -1, "10", True])
def test_limit_out_of_range(flows, limit):
    with pytest.raises(ValueError):
        traffic.top_talkers(rollups.talker_partials(flows, by_batch=True), limit)


@pytest.mark.parametrize("minutes", [0, 1441])
def test_minutes_out_of_range(flows, minutes):
    with pytest.raises(ValueError):
        traffic.bandwidth_per_minute(rollups.minute_partials(flows, by_batch=True), minutes, AS_OF)


def test_merge_of_any_split_is_the_same(flows):
    whole = sorted(_tuples(rollups.talker_partials(flows), ["src_ip", "total_bytes", "total_packets", "last_seen"]))
    split = rollups.merge_talker_partials(rollups.talker_partials(flows, by_batch=True))
    twice = rollups.merge_talker_partials(split.withColumn("batch_id", F.lit(0)))
    assert sorted(_tuples(split, ["src_ip", "total_bytes", "total_packets", "last_seen"])) == whole
    assert sorted(_tuples(twice, ["src_ip", "total_bytes", "total_packets", "last_seen"])) == whole


def test_sums_raise_instead_of_wrapping(spark):
    big = spark.createDataFrame([("a", 2**62, 1), ("a", 2**62, 1), ("a", 2**62, 1)], "src_ip string, bytes bigint, packets bigint")
    with pytest.raises(Exception):
        big.groupBy("src_ip").agg(rollups.checked_sum("bytes")).collect()


def test_reconcile_flags_only_differences(flows):
    rollup = rollups.talker_partials(flows, by_batch=True)
    assert rollups.reconcile_talker_rollup(flows, rollup).count() == 0
    assert rollups.reconcile_minute_rollup(flows, rollups.minute_partials(flows, by_batch=True)).count() == 0
    tampered = rollup.withColumn("total_bytes", F.when(F.col("src_ip") == "192.0.2.3", 1).otherwise(F.col("total_bytes")))
    diff = rollups.reconcile_talker_rollup(flows, tampered).collect()
    assert [(r["src_ip"], r["bytes_diff"]) for r in diff] == [("192.0.2.3", -63)]


def test_throughput_and_range(flows):
    rows = traffic.throughput(flows, "5 minutes").collect()
    first = [r for r in rows if r["window_start"].astimezone(UTC) == _t("2026-04-10 10:00:00")][0]
    assert first["bits_per_second"] == pytest.approx((1000 + 500 + 700 + 700 + 1400) * 8 / 300)
    between = traffic.top_talkers_between(flows, _t("2026-04-10 10:01:00"), _t("2026-04-10 10:07:00"), 10)
    assert _tuples(between, ["src_ip", "total_bytes"]) == [("192.0.2.10", 1400), ("192.0.2.2", 1400)]


def test_backlog_runs_across_day_blocks(spark):
    rows = [
        (_t("2026-04-09 23:59:00"), _t("2026-04-10 00:03:00")),
        (_t("2026-04-09 23:59:30"), _t("2026-04-10 00:03:00")),
        (_t("2026-04-10 00:01:00"), _t("2026-04-10 00:03:00")),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, ingested_at timestamp")
    got = sorted((r["bucket_start"].astimezone(UTC), r["backlog"]) for r in traffic.backlog_alerts(df, "1 minute", 0).collect())
    assert got == [(_t("2026-04-09 23:59:00"), 2), (_t("2026-04-10 00:01:00"), 3)]


def test_latency_buckets_floor_below_zero(spark):
    df = spark.createDataFrame(
        [(_t("2026-04-10 10:00:01.500"), _t("2026-04-10 10:00:00")), (_t("2026-04-10 10:00:00"), _t("2026-04-10 10:00:02.500"))],
        "ts timestamp, ingested_at timestamp",
    )
    got = sorted(r["bucket_ms_start"] for r in traffic.latency_heatmap(df, "1 hour", 1000).collect())
    assert got == [-2000, 2000]


def test_late_flow_report_counts_late_and_future_rows(flows):
    got = {r["batch_id"]: (r["rows"], r["late_rows"], r["future_rows"]) for r in traffic.late_flow_report(flows).collect()}
    assert got == {1: (4, 0, 0), 2: (2, 0, 0), 3: (1, 1, 0)}

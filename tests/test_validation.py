"""Timestamp gate, address checks and reject reasons for messages and agent lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowtide.functions.ipv4 import ipv4_to_long, is_ipv4, long_to_ipv4
from flowtide.functions.timestamps import parse_event_time
from flowtide.operators import messages

UTC = dt.timezone.utc

TIMESTAMPS = [
    ("2026-04-10T10:00:00Z", dt.datetime(2026, 4, 10, 10, 0, 0)),
    ("2026-04-10T17:00:00+07:00", dt.datetime(2026, 4, 10, 10, 0, 0)),
    ("2026-04-10 10:00:00", dt.datetime(2026, 4, 10, 10, 0, 0)),
    ("2026-04-10T10:00:59.999999999Z", dt.datetime(2026, 4, 10, 10, 0, 59, 999000)),
    ("2026-04-10", dt.datetime(2026, 4, 10)),
    ("2026-02-30T00:00:00Z", None),
    ("2026-4-1", None),
    ("10:00:00", None),
    ("2026-04-10T10:00:00 Asia/Bangkok", None),
    ("20260410T100000Z", None),
    ("2026-03-10T25:00:00Z", None),
    ("", None),
    ("2026-04-10T10:00:00Z\n", None),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMPS], "t string")
    got = [r["p"] for r in df.select(parse_event_time(F.col("t")).alias("p")).collect()]
    want = [None if w is None else w.replace(tzinfo=UTC) for _, w in TIMESTAMPS]
    got = [None if g is None else g.astimezone(UTC) for g in got]
    assert got == want


ADDRESSES = [
    ("0.0.0.0", True), ("255.255.255.255", True), ("10.20.0.7", True), ("256.0.0.1", False), ("10.0.0", False),
    ("010.0.0.1", False), ("::1", False), ("10.0.0.1 ", False), ("1.2.3.4.5", False), ("", False), ("1.2.3.4\n", False),
]


def test_ipv4_checks_and_numbers(spark):
    df = spark.createDataFrame([(a,) for a, _ in ADDRESSES], "a string")
    rows = df.select(is_ipv4(F.col("a")).alias("ok"), ipv4_to_long(F.col("a")).alias("n")).collect()
    assert [r["ok"] for r in rows] == [ok for _, ok in ADDRESSES]
    assert rows[2]["n"] == 10 * 2**24 + 20 * 2**16 + 7
    back = spark.range(1).select(long_to_ipv4(F.lit(10 * 2**24 + 20 * 2**16 + 7)).alias("s")).first()["s"]
    assert back == "10.20.0.7"


DECODED = "error string, ts_text string, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint"
GOOD = (None, "2026-03-17T08:41:12Z", "192.0.2.44", "198.51.100.9", 51514, 8443, "UDP", 73512, 61)


def _reasons(spark, rows):
    df = spark.createDataFrame(rows, DECODED)
    return [r["reason"] for r in messages.classify(df).collect()]


def test_reject_reasons_in_order(spark):
    cases = [
        (GOOD, None),
        (("undecodable",) + (None,) * 8, "undecodable"),
        (GOOD[:2] + (None,) + GOOD[3:], "missing_field"),
        (GOOD[:1] + ("2026-4-1",) + GOOD[2:], "bad_ts"),
        (GOOD[:1] + ("2026-4-1", "0192.0.2.44") + GOOD[3:], "bad_ts"),
        (GOOD[:3] + ("::1",) + GOOD[4:], "bad_ip"),
        (GOOD[:2] + ("256.0.0.1", "192.0.2.44", 70000) + GOOD[5:], "bad_ip"),
        (GOOD[:4] + (-1,) + GOOD[5:], "bad_port"),
        (GOOD[:5] + (65536,) + GOOD[6:], "bad_port"),
        (GOOD[:5] + (65536,) + GOOD[6:7] + (-5,) + GOOD[8:], "bad_port"),
        (GOOD[:7] + (-1,) + GOOD[8:], "bad_counter"),
        (GOOD[:8] + (-1,), "bad_counter"),
        (GOOD[:4] + (0, 65535, "gre", 0, 0), None),
        (GOOD[:2] + ("0.0.0.0", "0.0.0.0") + GOOD[4:], None),
    ]
    assert _reasons(spark, [c for c, _ in cases]) == [r for _, r in cases]


# Agent output lines, made up for this test (some deliberately broken).
AGENT_LINES = [
    ('[flow-agent] topic=flow-telemetry payload={"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":51514,"dst_port":8443,"protocol":"UDP","bytes":7350,"packets":6}', None),
    ('  {"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":"51514","dst_port":8443,"protocol":"UDP","bytes":"7350","packets":6,"extra":1}\r', None),
    ('{"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":51514,"dst_port":8443,"protocol":"UDP","bytes":7350}', "missing_field"),
    ('{"ts":null,"src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":51514,"dst_port":8443,"protocol":"UDP","bytes":7350,"packets":6}', "missing_field"),
    ('{"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":"abc","dst_port":8443,"protocol":"UDP","bytes":7350,"packets":6}', "bad_port"),
    ('{"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":12.5,"dst_port":8443,"protocol":"UDP","bytes":7350,"packets":6}', "bad_port"),
    ('{"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":1,"dst_port":8443,"protocol":"UDP","bytes":7350,"packets":"abc"}', "bad_counter"),
    ('{"ts":"2026-03-17T08:41:12Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":1,"dst_port":8443', "undecodable"),
    ("", "undecodable"),
    ("agent heartbeat ok", "undecodable"),
    ('{"ts":"yesterday","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":1,"dst_port":8443,"protocol":"UDP","bytes":1,"packets":1}', "bad_ts"),
]


def test_agent_line_reasons(spark):
    df = spark.createDataFrame([("edge-01", line) for line, _ in AGENT_LINES], "agent string, line string")
    got = [r["reason"] for r in messages.classify(messages.parse_agent_lines(df)).collect()]
    assert got == [r for _, r in AGENT_LINES]
    rejected = messages.agent_line_rejects(df).collect()
    assert [r["line"] for r in rejected] == [line for line, r in AGENT_LINES if r is not None]


def test_exported_json_lines_parse_back(spark):
    flows = spark.createDataFrame(
        [(dt.datetime(2026, 4, 10, 10, 0, 0, 123000, tzinfo=UTC), "192.0.2.44", "198.51.100.9", 51514, 8443, 'T"C\\P', 10, 1)],
        "ts timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, bytes bigint, packets bigint",
    )
    plain = messages.export_json_lines(flows).first()["line"]
    assert plain == '{"ts":"2026-04-10T10:00:00.123Z","src_ip":"192.0.2.44","dst_ip":"198.51.100.9","src_port":51514,"dst_port":8443,"protocol":"T\\"C\\\\P","bytes":10,"packets":1}'
    lines = messages.export_json_lines(flows, topic="flow-telemetry").withColumn("agent", F.lit("a"))
    back = messages.accepted(messages.classify(messages.parse_agent_lines(lines))).first()
    assert (back["ts"].astimezone(UTC), back["protocol"], back["src_port"], back["bytes"]) == (
        dt.datetime(2026, 4, 10, 10, 0, 0, 123000, tzinfo=UTC), 'T"C\\P', 51514, 10
    )


def test_messages_partition_into_accepted_and_rejected(spark, sf01):
    from flowtide.sources.tables import read_table

    msgs = read_table(spark, sf01, "flow_messages")
    total = msgs.count()
    acc = messages.accepted_flows(msgs)
    rej = messages.flow_rejects(msgs)
    assert acc.count() + rej.count() == total
    assert acc.join(rej, ["topic", "partition", "offset"]).count() == 0


@pytest.mark.parametrize("bad", ["2026-04-10T10:00:00+24:00", "2026-13-01"])
def test_impossible_times_are_rejected(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    assert df.select(parse_event_time(F.col("t"))).first()[0] is None


def test_reject_summary_matches_grouped_rejects(spark, sf01):
    from flowtide.sources.tables import read_table

    msgs = read_table(spark, sf01, "flow_messages")
    got = {(r["day"], r["reason"]): (r["rejects"], r["messages"], r["share"]) for r in messages.reject_summary(msgs).collect()}
    rejects = messages.flow_rejects(msgs).join(msgs.select("topic", "partition", "offset", "timestamp"), ["topic", "partition", "offset"])
    per = {(r["day"], r["reason"]): r["count"] for r in rejects.groupBy(F.to_date("timestamp").alias("day"), "reason").count().collect()}
    days = {r["day"]: r["count"] for r in msgs.groupBy(F.to_date("timestamp").alias("day")).count().collect()}
    assert got == {k: (n, days[k[0]], n / days[k[0]]) for k, n in per.items()}


def test_exported_table_parses_back_whole(spark, sf001):
    from flowtide.schemas import FLOW_FIELDS
    from flowtide.sources.tables import read_table

    flows = read_table(spark, sf001, "network_metrics")
    lines = messages.export_json_lines(flows, topic="flow-telemetry").withColumn("agent", F.lit("edge"))
    back = messages.accepted(messages.classify(messages.parse_agent_lines(lines)))
    assert sorted(tuple(r) for r in back.select(*FLOW_FIELDS).collect()) == sorted(
        tuple(r) for r in flows.select(*FLOW_FIELDS).collect()
    )

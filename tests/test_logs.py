"""Log labels, selection, search, JSON fields, trace ids and levels on built lines."""

import datetime as dt

import pytest

from flowtide.operators import logs

UTC = dt.timezone.utc
T = dt.datetime(2026, 4, 9, 12, 0, tzinfo=UTC)

# Container log lines in the shapes the services write, made up for this test.
RAW = [
    (T, "/flow-sink-1", "stdout", '{"asctime": "2026-04-09 12:00:00,000", "levelname": "ERROR", "name": "sink", "message": "flush 100 rows trace_id=tab12"}'),
    (T, "/flow-agent-2", "stderr", '{"time":"2026-04-09T12:00:00Z","level":"error","msg":"send error","status":503,"trace_id":"tq"}  '),
    (T, "/flow-agent-2", None, '{"level":"INFO","msg":"ok","status":"404"} error'),
    (T, "/flow-api-1", "", "2026-04-09 12:00:00 [CRITICAL] disk full trace_id=t99 trace_id=zz"),
    (T, "/", "stdout", "  plain line trace_id= nothing"),
    (T, "//double", "stdout", "[ERROR-ish] not a level"),
    (T - dt.timedelta(days=8), "/old", "stdout", "flush rows trace_id=tdead"),
]
SCHEMA = "ts timestamp, container_name string, log_stream string, line string"


@pytest.fixture()
def labelled(spark):
    return logs.label_logs(spark.createDataFrame(RAW, SCHEMA))


def test_labels(labelled):
    got = [(r["container"], r["stream"]) for r in labelled.collect()]
    assert got == [
        ("flow-sink-1", "stdout"), ("flow-agent-2", "stderr"), ("flow-agent-2", None), ("flow-api-1", None),
        (None, "stdout"), ("/double", "stdout"), ("old", "stdout"),
    ]


def test_select_by_equality_and_full_regex(labelled):
    got = logs.select_logs(labelled, equals={"container": "flow-agent-2"}, matches={"stream": "std(err|out)"}).collect()
    assert len(got) == 1 and got[0]["stream"] == "stderr"
    assert logs.select_logs(labelled, matches={"stream": "std"}).count() == 0
    assert logs.select_logs(labelled).count() == len(RAW)
    with pytest.raises(ValueError):
        logs.select_logs(labelled, equals={"host": "x"})


def test_search_needs_every_word_and_the_pattern(labelled):
    got = [r["line"] for r in logs.search_logs(labelled, ["flush", "rows"], "trace_id=t[0-9a-f]+").collect()]
    assert got == [RAW[0][3], RAW[6][3]]
    assert logs.search_logs(labelled).count() == len(RAW)
    assert logs.search_logs(labelled, ["FLUSH"]).count() == 0


def test_json_field_filter_handles_both_shapes(labelled):
    got = [(r["container"], r["value"]) for r in logs.filter_log_fields(labelled, "status", ">", 400).collect()]
    assert got == [("flow-agent-2", 503)]
    agent = [(r["status"]) for r in logs.agent_error_status_logs(labelled).collect()]
    assert agent == [503]


def test_trace_ids_take_the_first_marker(labelled):
    got = [r["trace_id"] for r in logs.extract_trace_ids(labelled).collect()]
    assert got == ["tab12", None, None, "t99", None, None, "tdead"]
    lookup = logs.trace_log_lookup(labelled, logs.most_frequent_trace(labelled)).collect()
    assert len(lookup) == 1


def test_error_levels_per_hour(labelled):
    got = sorted((r["container"], r["errors"]) for r in logs.error_log_counts(labelled).collect())
    assert got == [("flow-agent-2", 1), ("flow-api-1", 1), ("flow-sink-1", 1)]


def test_log_retention(spark):
    raw = spark.createDataFrame(RAW, SCHEMA)
    assert logs.expire_logs(raw, dt.datetime(2026, 4, 10, tzinfo=UTC), 168).count() == len(RAW) - 1

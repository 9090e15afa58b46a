"""Log and request reports over the tables of a data folder ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowtide.operators import incidents, logs
from flowtide.sources.tables import read_table

# Clock for the retention views over the bundled log table.
LOG_AS_OF = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)

SEARCH_WORDS = ["flush", "rows"]
SEARCH_PATTERN = "trace_id=t[0-9a-f]+"


def _labelled(spark, d):
    return logs.label_logs(read_table(spark, d, "service_logs"))


def label_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir)


def select_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.select_logs(_labelled(spark, tables_dir), equals={"container": "flow-sink-1"}, matches={"stream": "std(err|out)"})


def search_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.search_logs(_labelled(spark, tables_dir), SEARCH_WORDS, SEARCH_PATTERN)


def filter_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.filter_log_fields(_labelled(spark, tables_dir), "status", ">", 400)


def agent_error_status_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.agent_error_status_logs(_labelled(spark, tables_dir))


def extract_trace_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.extract_trace_ids(_labelled(spark, tables_dir))


def trace_log_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = _labelled(spark, tables_dir)
    return logs.trace_log_lookup(labelled, logs.most_frequent_trace(labelled))


def error_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.error_log_counts(_labelled(spark, tables_dir))


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.error_incidents(_labelled(spark, tables_dir), 60)


def expire_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.expire_logs(read_table(spark, tables_dir, "service_logs"), LOG_AS_OF, 168)


def request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.request_stats(read_table(spark, tables_dir, "api_requests"))


def request_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.request_error_rates(read_table(spark, tables_dir, "api_requests"))


def approx_request_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.approx_request_latency_quantiles(read_table(spark, tables_dir, "api_requests"))


# ---------------------------------------------------------------------------
# DuckDB statements computing the same answers over the same tables.

_LABELLED = """
SELECT ts,
       nullif(CASE WHEN starts_with(container_name, '/') THEN substr(container_name, 2) ELSE container_name END, '') AS container,
       nullif(log_stream, '') AS stream, line
FROM service_logs
"""

LABELLED_LOGS_SQL = _LABELLED

SINK_STD_STREAM_LOGS_SQL = f"""
SELECT * FROM ({_LABELLED}) WHERE container = 'flow-sink-1' AND regexp_full_match(stream, 'std(err|out)')
"""

FLUSH_ROWS_TRACE_LOGS_SQL = f"""
SELECT * FROM ({_LABELLED})
WHERE contains(line, 'flush') AND contains(line, 'rows') AND regexp_matches(line, 'trace_id=t[0-9a-f]+')
"""

_STATUS = """
CASE WHEN starts_with(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '{')
      AND json_valid(trim(line, ' ' || chr(9) || chr(10) || chr(13)))
     THEN json_extract_string(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '$.status') END
"""

STATUS_OVER_400_LOGS_SQL = f"""
SELECT ts, container, stream, line, value FROM (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS value
  FROM (SELECT *, {_STATUS} AS s FROM ({_LABELLED})))
WHERE value > 400
"""

AGENT_ERROR_STATUS_SQL = f"""
SELECT ts, container, line, status FROM (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS status
  FROM (SELECT *, {_STATUS} AS s FROM ({_LABELLED})))
WHERE starts_with(container, 'flow-agent') AND contains(line, 'error') AND status > 400
"""

_TRACED = f"""
SELECT ts, container, line, nullif(regexp_extract(line, 'trace_id=([A-Za-z0-9_]*)', 1), '') AS trace_id
FROM ({_LABELLED})
"""

TRACE_IDS_SQL = _TRACED

BUSIEST_TRACE_LINES_SQL = f"""
WITH t AS ({_TRACED}),
top AS (SELECT trace_id FROM t WHERE trace_id IS NOT NULL GROUP BY trace_id ORDER BY count(*) DESC, trace_id LIMIT 1)
SELECT ts, container, line FROM t WHERE trace_id = (SELECT trace_id FROM top) ORDER BY ts, line
"""

_ERROR_LINES = f"""l AS (SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS body FROM ({_LABELLED})),
lv AS (
  SELECT container, ts,
    CASE WHEN starts_with(body, '{{') AND ends_with(body, '}}') AND json_valid(body)
         THEN upper(coalesce(json_extract_string(body, '$.level'), json_extract_string(body, '$.levelname')))
         WHEN regexp_extract(line, '\\[([^\\]]*)\\]', 1) IN ('DEBUG', 'INFO', 'WARNING', 'WARN', 'ERROR', 'CRITICAL', 'FATAL')
         THEN regexp_extract(line, '\\[([^\\]]*)\\]', 1) END AS level
  FROM l),
e AS (SELECT container, ts FROM lv WHERE level IN ('ERROR', 'CRITICAL'))"""

HOURLY_ERROR_LINES_SQL = f"""
WITH {_ERROR_LINES}
SELECT container, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS errors
FROM e GROUP BY 1, 2
"""

ERROR_INCIDENTS_SQL = f"""
WITH {_ERROR_LINES},
b AS (SELECT *, coalesce(ts - lag(ts) OVER (ORDER BY ts) > INTERVAL 60 MINUTE, true) AS begins FROM e),
i AS (SELECT *, sum(begins::INT) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM b)
SELECT min(ts) AS started, max(ts) AS ended, count(*) AS errors, count(DISTINCT container) AS containers,
       min(container) FILTER (WHERE ts = first_ts) AS first_container
FROM (SELECT *, min(ts) OVER (PARTITION BY incident) AS first_ts FROM i) GROUP BY incident
"""

LAST_WEEK_LOGS_SQL = """
SELECT ts, container_name, log_stream, line FROM service_logs WHERE ts >= TIMESTAMPTZ '2026-04-03 00:00:00+00'
"""

REQUEST_STATS_SQL = "SELECT path, count(*) AS requests, sum(latency_s) AS latency_sum_s FROM api_requests GROUP BY path"

DAILY_REQUEST_ERRORS_SQL = """
SELECT path, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       avg(latency_s) AS mean_latency_s
FROM api_requests GROUP BY 1, 2
"""

"""Traffic reports over the tables of a data folder.

Each function takes ``(spark, tables_dir)``, reads the named Parquet tables
of that folder with their fixed schemas and returns a lazy DataFrame.  The
parameters are the ones a dashboard or operator would use for this data
set; the operators themselves take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowtide.operators import rollups, traffic
from flowtide.session import checkpoint_root
from flowtide.sources.tables import read_table

# Clock used by the recent-window reports over the bundled tables, whose
# event times end on 2026-04-10.
REPORT_AS_OF = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)


def _flows(spark, d):
    return read_table(spark, d, "network_metrics")


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_talkers(read_table(spark, tables_dir, "talker_rollup"), 10)


def top_talkers_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_talkers_panel(read_table(spark, tables_dir, "talker_rollup"))


def bandwidth_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.bandwidth_per_minute(read_table(spark, tables_dir, "minute_rollup"), 1440, REPORT_AS_OF)


def bandwidth_bits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.bandwidth_bits(read_table(spark, tables_dir, "minute_rollup"))


def recent_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.recent_minutes(read_table(spark, tables_dir, "minute_rollup"), 1440, REPORT_AS_OF).select(
        "minute", "total_bytes", "total_packets", "batch_id"
    )


def talker_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.talker_partials(_flows(spark, tables_dir))


def minute_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.minute_partials(_flows(spark, tables_dir))


def merge_talker_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.merge_talker_partials(read_table(spark, tables_dir, "talker_rollup"))


def merge_minute_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.merge_minute_partials(read_table(spark, tables_dir, "minute_rollup"))


def reconcile_talker_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.reconcile_talker_rollup(_flows(spark, tables_dir), read_table(spark, tables_dir, "talker_rollup"))


def reconcile_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.reconcile_minute_rollup(_flows(spark, tables_dir), read_table(spark, tables_dir, "minute_rollup"))


def count_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.count_flows(_flows(spark, tables_dir))


def batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.batch_audit(_flows(spark, tables_dir))


def top_talkers_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    return traffic.top_talkers_between(_flows(spark, tables_dir), start, end, 10)


def throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.throughput(_flows(spark, tables_dir), "5 minutes")


def lookup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _total = traffic.lookup_flows(_flows(spark, tables_dir), src_ip="10.20.0.7")
    return rows.drop("batch_id")


def aggregate_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.aggregate_packets(read_table(spark, tables_dir, "packet_captures"), "1 second")


def throughput_from_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.throughput_from_packets(read_table(spark, tables_dir, "packet_captures"))


def latency_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.latency_heatmap(_flows(spark, tables_dir), "1 hour", 1000)


def ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.ingest_rate(_flows(spark, tables_dir), "1 minute")


def late_flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_flow_report(_flows(spark, tables_dir), "1 day")


def backlog_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The bundled tables are small, so the alert threshold is 20 queued flows.
    checkpoint_root(spark)
    return traffic.backlog_alerts(_flows(spark, tables_dir), "1 minute", 20)


# ---------------------------------------------------------------------------
# DuckDB statements computing the same answers over the same tables (views
# named as the tables).  Timestamps are UTC instants; sums are cast back to
# BIGINT because DuckDB widens them.

_MERGED_TALKERS = """
SELECT src_ip, CAST(sum(total_bytes) AS BIGINT) AS total_bytes,
       CAST(sum(total_packets) AS BIGINT) AS total_packets, max(last_seen) AS last_seen
FROM talker_rollup GROUP BY src_ip
"""

TOP_TALKERS_SQL = f"SELECT * FROM ({_MERGED_TALKERS}) ORDER BY total_bytes DESC, src_ip LIMIT 10"

TOP_TALKERS_PANEL_SQL = f"SELECT * FROM ({_MERGED_TALKERS}) ORDER BY total_bytes DESC, src_ip LIMIT 20"

MERGED_TALKER_PARTIALS_SQL = _MERGED_TALKERS

MERGED_MINUTE_PARTIALS_SQL = """
SELECT minute, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, CAST(sum(total_packets) AS BIGINT) AS total_packets
FROM minute_rollup GROUP BY minute
"""

LAST_DAY_BANDWIDTH_SQL = """
SELECT minute, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, CAST(sum(total_packets) AS BIGINT) AS total_packets
FROM minute_rollup WHERE minute >= TIMESTAMPTZ '2026-04-09 00:00:00+00'
GROUP BY minute ORDER BY minute
"""

BITS_PER_MINUTE_SQL = """
SELECT minute, CAST(sum(total_bytes) * 8 AS BIGINT) AS total_bits
FROM minute_rollup GROUP BY minute ORDER BY minute
"""

LAST_DAY_MINUTE_ROWS_SQL = """
SELECT minute, total_bytes, total_packets, batch_id FROM minute_rollup
WHERE minute >= TIMESTAMPTZ '2026-04-09 00:00:00+00'
"""

TALKER_TOTALS_SQL = """
SELECT src_ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets,
       max(ts) AS last_seen
FROM network_metrics GROUP BY src_ip
"""

MINUTE_TOTALS_SQL = """
SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets
FROM network_metrics GROUP BY 1
"""

TALKER_ROLLUP_DIFFERENCES_SQL = f"""
WITH raw AS (
  SELECT src_ip, CAST(sum(bytes) AS BIGINT) AS raw_bytes, CAST(sum(packets) AS BIGINT) AS raw_packets,
         max(ts) AS raw_last_seen
  FROM network_metrics GROUP BY src_ip),
rolled AS (
  SELECT src_ip, CAST(sum(total_bytes) AS BIGINT) AS rollup_bytes, CAST(sum(total_packets) AS BIGINT) AS rollup_packets,
         max(last_seen) AS rollup_last_seen
  FROM talker_rollup WHERE batch_id IN (SELECT batch_id FROM network_metrics) GROUP BY src_ip)
SELECT coalesce(raw.src_ip, rolled.src_ip) AS src_ip, raw_bytes, rollup_bytes, raw_packets, rollup_packets,
       raw_last_seen, rollup_last_seen, coalesce(rollup_bytes, 0) - coalesce(raw_bytes, 0) AS bytes_diff
FROM raw FULL OUTER JOIN rolled ON raw.src_ip = rolled.src_ip
WHERE raw_bytes IS DISTINCT FROM rollup_bytes OR raw_packets IS DISTINCT FROM rollup_packets
   OR raw_last_seen IS DISTINCT FROM rollup_last_seen
"""

MINUTE_ROLLUP_DIFFERENCES_SQL = """
WITH raw AS (
  SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
         CAST(sum(bytes) AS BIGINT) AS raw_bytes, CAST(sum(packets) AS BIGINT) AS raw_packets
  FROM network_metrics GROUP BY 1),
rolled AS (
  SELECT minute, CAST(sum(total_bytes) AS BIGINT) AS rollup_bytes, CAST(sum(total_packets) AS BIGINT) AS rollup_packets
  FROM minute_rollup WHERE batch_id IN (SELECT batch_id FROM network_metrics) GROUP BY minute)
SELECT coalesce(raw.minute, rolled.minute) AS minute, raw_bytes, rollup_bytes, raw_packets, rollup_packets,
       coalesce(rollup_bytes, 0) - coalesce(raw_bytes, 0) AS bytes_diff
FROM raw FULL OUTER JOIN rolled ON raw.minute = rolled.minute
WHERE raw_bytes IS DISTINCT FROM rollup_bytes OR raw_packets IS DISTINCT FROM rollup_packets
"""

FLOW_COUNT_SQL = "SELECT count(*) AS flows FROM network_metrics"

BATCH_AUDIT_SQL = """
SELECT batch_id, count(*) AS rows, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested, min(ts) AS min_ts, max(ts) AS max_ts
FROM network_metrics GROUP BY batch_id
"""

FIRST_MARCH_WEEK_TALKERS_SQL = """
SELECT src_ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets,
       max(ts) AS last_seen
FROM network_metrics
WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'
GROUP BY src_ip ORDER BY total_bytes DESC, src_ip LIMIT 10
"""

FIVE_MINUTE_THROUGHPUT_SQL = """
SELECT to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start,
       CAST(sum(bytes) AS DOUBLE) * 8 / 300 AS bits_per_second, CAST(sum(packets) AS DOUBLE) / 300 AS packets_per_second
FROM network_metrics GROUP BY 1 ORDER BY 1
"""

HOT_SOURCE_FLOWS_SQL = """
SELECT ts, src_ip, dst_ip, src_port, dst_port, protocol, bytes, packets, ingested_at
FROM network_metrics WHERE src_ip = '10.20.0.7'
"""

PACKET_FLOWS_PER_SECOND_SQL = """
SELECT to_timestamp(epoch_us(ts) // 1000000) AS window_start, src_ip, dst_ip, src_port, dst_port, protocol,
       CAST(sum(packet_bytes) AS BIGINT) AS bytes, count(*) AS packets
FROM packet_captures GROUP BY ALL
"""

PACKET_THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
       CAST(sum(packet_bytes) AS DOUBLE) * 8 / 60 AS bits_per_second, CAST(count(*) AS DOUBLE) / 60 AS packets_per_second
FROM packet_captures GROUP BY 1
"""

DELAY_HEATMAP_SQL = """
SELECT to_timestamp(epoch_us(ingested_at) // 3600000000 * 3600) AS window_start,
       CAST(floor((epoch_ms(ingested_at) - epoch_ms(ts)) / 1000.0) * 1000 AS BIGINT) AS bucket_ms_start,
       count(*) AS flows
FROM network_metrics GROUP BY 1, 2
"""

INGEST_RATE_PER_MINUTE_SQL = """
SELECT to_timestamp(epoch_us(ingested_at) // 60000000 * 60) AS window_start, count(*) AS flows,
       count(*) / 60.0 AS flows_per_second
FROM network_metrics GROUP BY 1
"""

LATE_ROWS_PER_BATCH_SQL = """
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE epoch_ms(ingested_at) - epoch_ms(ts) > 86400000) AS late_rows,
       count(*) FILTER (WHERE epoch_ms(ingested_at) - epoch_ms(ts) < 0) AS future_rows,
       max(epoch_ms(ingested_at) - epoch_ms(ts)) AS max_lateness_ms, min(ts) AS oldest_ts
FROM network_metrics GROUP BY batch_id
"""

BACKLOG_OVER_20_SQL = """
WITH b AS (
  SELECT bucket_start, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(i) AS BIGINT) AS inserts FROM (
    SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS bucket_start, 1 AS a, 0 AS i FROM network_metrics
    UNION ALL
    SELECT to_timestamp(epoch_us(ingested_at) // 60000000 * 60), 0, 1 FROM network_metrics)
  GROUP BY bucket_start),
r AS (SELECT *, CAST(sum(arrivals - inserts) OVER (ORDER BY bucket_start) AS BIGINT) AS backlog FROM b)
SELECT bucket_start, arrivals, inserts, backlog FROM r WHERE backlog > 20
"""

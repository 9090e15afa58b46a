"""Approximate summaries, geography, anomalies and graph reports ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtide.operators import anomaly, geo, graph, health, logs, sketches
from flowtide.plans.traffic_reports import REPORT_AS_OF
from flowtide.session import checkpoint_root
from flowtide.sources.tables import read_table


def _flows(spark, d):
    return read_table(spark, d, "network_metrics")


def approx_distinct_sources_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_sources_per_minute(_flows(spark, tables_dir))


def approx_distinct_peers_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_peers_per_source(_flows(spark, tables_dir))


def approx_flow_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_flow_size_quantiles(_flows(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitters(_flows(spark, tables_dir), 0.01)


def geo_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_heatmap(_flows(spark, tables_dir), read_table(spark, tables_dir, "geo_ranges"))


def geo_top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_top_talkers(read_table(spark, tables_dir, "talker_rollup"), read_table(spark, tables_dir, "geo_ranges"), 5)


def region_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.region_capacity(_flows(spark, tables_dir), read_table(spark, tables_dir, "geo_ranges"))


def spike_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.spike_causes(_flows(spark, tables_dir), 60, 3.0)


def detect_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.detect_spikes(read_table(spark, tables_dir, "minute_rollup"), 60, 3.0)


def ewma_bandwidth_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return anomaly.ewma_bandwidth_baseline(read_table(spark, tables_dir, "minute_rollup"), 0.1)


def bandwidth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.bandwidth_forecast(read_table(spark, tables_dir, "minute_rollup"), REPORT_AS_OF, hours=6)


def source_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.source_anomaly_scores(_flows(spark, tables_dir), REPORT_AS_OF, recent_hours=24)


def talker_peer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.peer_components(_flows(spark, tables_dir))


def daily_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.daily_health(
        _flows(spark, tables_dir),
        read_table(spark, tables_dir, "flow_messages"),
        logs.label_logs(read_table(spark, tables_dir, "service_logs")),
        read_table(spark, tables_dir, "api_requests"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements computing the same answers over the same tables.

_IP_NUMBER = """(TRY_CAST(split_part({c}, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part({c}, '.', 2) AS BIGINT) * 65536
 + TRY_CAST(split_part({c}, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part({c}, '.', 4) AS BIGINT))"""

REGION_TRAFFIC_SQL = f"""
SELECT g.region, count(*) AS flows, CAST(sum(f.bytes) AS BIGINT) AS total_bytes, count(DISTINCT f.src_ip) AS sources
FROM network_metrics f LEFT JOIN geo_ranges g ON {_IP_NUMBER.format(c='f.src_ip')} BETWEEN g.ip_from AND g.ip_to
GROUP BY g.region
"""

TOP_FIVE_PER_PLACE_SQL = f"""
WITH m AS (SELECT src_ip, CAST(sum(total_bytes) AS BIGINT) AS total_bytes FROM talker_rollup GROUP BY src_ip),
j AS (SELECT g.region, g.country, m.src_ip, m.total_bytes FROM m
      JOIN geo_ranges g ON {_IP_NUMBER.format(c='m.src_ip')} BETWEEN g.ip_from AND g.ip_to),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, country ORDER BY total_bytes DESC, src_ip) AS INTEGER) AS rank FROM j)
SELECT region, country, rank, src_ip, total_bytes FROM r WHERE rank <= 5
"""

REGION_CAPACITY_SQL = f"""
WITH r AS (
  SELECT g.region, time_bucket(INTERVAL 5 MINUTE, f.ts AT TIME ZONE 'UTC') AS slot, 8 * sum(f.bytes) / 300.0 AS bps
  FROM network_metrics f LEFT JOIN geo_ranges g ON {_IP_NUMBER.format(c='f.src_ip')} BETWEEN g.ip_from AND g.ip_to GROUP BY ALL),
m AS (SELECT region, CAST(date_trunc('month', slot) AS DATE) AS month, list(bps ORDER BY bps DESC) AS rates FROM r GROUP BY ALL)
SELECT region, month, CAST(coalesce(rates[CAST(floor(288 * day(last_day(month)) / 20) AS INTEGER) + 1], 0) AS DOUBLE) AS p95_bps,
       CAST(rates[1] AS DOUBLE) AS peak_bps FROM m
"""

_SPIKES_SQL = """w AS (
  SELECT minute, total_bytes,
    count(total_bytes) OVER lb AS n, avg(total_bytes) OVER lb AS baseline_mean, stddev_samp(total_bytes) OVER lb AS baseline_stddev
  FROM m WINDOW lb AS (ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 SECOND PRECEDING)),
s AS (SELECT minute, total_bytes, baseline_mean, baseline_stddev, (total_bytes - baseline_mean) / baseline_stddev AS zscore
      FROM w WHERE n >= 2 AND baseline_stddev > 0 AND (total_bytes - baseline_mean) / baseline_stddev >= 3)"""
_FLOW_MINUTES_SQL = "m AS (SELECT date_trunc('minute', ts) AS minute, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM network_metrics GROUP BY 1)"

FLOW_SPIKES_SQL = f"WITH {_FLOW_MINUTES_SQL}, {_SPIKES_SQL} SELECT * FROM s"

SPIKE_CAUSES_SQL = f"""
WITH {_FLOW_MINUTES_SQL}, {_SPIKES_SQL},
f AS (SELECT date_trunc('minute', ts) AS minute, src_ip, dst_ip, bytes FROM network_metrics),
a AS (SELECT minute, src_ip, CAST(sum(bytes) AS BIGINT) AS b, row_number() OVER (PARTITION BY minute ORDER BY sum(bytes) DESC, src_ip) AS r FROM f GROUP BY minute, src_ip),
d AS (SELECT minute, dst_ip, CAST(sum(bytes) AS BIGINT) AS b, count(DISTINCT src_ip) AS n,
             row_number() OVER (PARTITION BY minute ORDER BY sum(bytes) DESC, dst_ip) AS r FROM f GROUP BY minute, dst_ip)
SELECT s.minute, s.total_bytes, (SELECT count(*) FROM a x WHERE x.minute = s.minute) AS sources, a.src_ip AS top_src_ip, a.b AS top_src_bytes,
       d.dst_ip AS top_dst_ip, d.b AS top_dst_bytes, d.n AS top_dst_sources
FROM s JOIN a ON a.minute = s.minute AND a.r = 1 JOIN d ON d.minute = s.minute AND d.r = 1
"""

HOURLY_LOOKBACK_SPIKES_SQL = """
WITH m AS (SELECT minute, CAST(sum(total_bytes) AS BIGINT) AS total_bytes FROM minute_rollup GROUP BY minute),
w AS (
  SELECT minute, total_bytes,
    count(total_bytes) OVER lb AS n, avg(total_bytes) OVER lb AS baseline_mean, stddev_samp(total_bytes) OVER lb AS baseline_stddev
  FROM m WINDOW lb AS (ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT minute, total_bytes, baseline_mean, baseline_stddev, (total_bytes - baseline_mean) / baseline_stddev AS zscore
FROM w WHERE n >= 2 AND baseline_stddev > 0 AND (total_bytes - baseline_mean) / baseline_stddev >= 3
"""

SMOOTHED_BYTES_SQL = """
WITH RECURSIVE m AS (
  SELECT minute, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, row_number() OVER (ORDER BY minute) AS i
  FROM minute_rollup GROUP BY minute),
e AS (
  SELECT i, minute, total_bytes, CAST(total_bytes AS DOUBLE) AS ewma_bytes FROM m WHERE i = 1
  UNION ALL
  SELECT m.i, m.minute, m.total_bytes, 0.1 * m.total_bytes + 0.9 * e.ewma_bytes FROM m JOIN e ON m.i = e.i + 1)
SELECT minute, total_bytes, ewma_bytes FROM e ORDER BY minute
"""

# All but the rejected messages, which SQL cannot decode; ``error_hours`` is the hourly count of error lines.
DAILY_HEALTH_SQL = """
WITH f AS (SELECT CAST(ingested_at AS DATE) AS day, bytes, epoch_ms(ingested_at) - epoch_ms(ts) AS delay FROM network_metrics),
p AS (SELECT day, count(*) AS stored_flows, CAST(sum(bytes) AS BIGINT) AS stored_bytes, quantile_disc(delay, 0.95) AS delay_p95_ms FROM f GROUP BY day),
m AS (SELECT CAST(timestamp AS DATE) AS day, count(*) AS messages FROM flow_messages GROUP BY 1),
l AS (SELECT CAST(ts AS DATE) AS day FROM service_logs GROUP BY 1),
e AS (SELECT CAST(hour AS DATE) AS day, CAST(sum(errors) AS BIGINT) AS error_lines FROM ({error_hours}) GROUP BY 1),
r AS (SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors FROM api_requests GROUP BY 1),
d AS (SELECT day FROM p UNION SELECT day FROM m UNION SELECT day FROM l UNION SELECT day FROM r)
SELECT day, coalesce(stored_flows, 0) AS stored_flows, coalesce(stored_bytes, 0) AS stored_bytes, delay_p95_ms, coalesce(messages, 0) AS messages,
       coalesce(error_lines, 0) AS error_lines, coalesce(requests, 0) AS requests, coalesce(server_errors, 0) AS server_errors
FROM d LEFT JOIN p USING (day) LEFT JOIN m USING (day) LEFT JOIN e USING (day) LEFT JOIN r USING (day)
"""

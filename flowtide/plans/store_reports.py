"""Store jobs run over the tables of a data folder ``(spark, tables_dir)``.

Each report builds a fresh store in a new folder under the session's
shared checkpoint folder, runs the job there and returns what the job left
in the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowtide.operators import rollups, traffic
from flowtide.plans import log_jobs, store_jobs, store_repair, store_transfer
from flowtide.plans.traffic_reports import REPORT_AS_OF
from flowtide.session import work_folder
from flowtide.sources.store import FlowStore
from flowtide.sources.tables import read_table, table_path

# Ingest time stamped on batch-ingested rows in these reports.
INGEST_AT = REPORT_AS_OF


def _loaded_store(spark: SparkSession, tables_dir: str, purpose: str, raw: bool = True, rolled: bool = True) -> FlowStore:
    """A new store holding the folder's raw flows and/or rollup rows with their batch ids."""
    store = FlowStore(spark, work_folder(spark, purpose))
    if raw:
        store.append_flows(read_table(spark, tables_dir, "network_metrics"))
    if rolled:
        store.load_rollups(talker=read_table(spark, tables_dir, "talker_rollup"), minute=read_table(spark, tables_dir, "minute_rollup"))
    return store


def ingest_flow_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_folder(spark, "ingest-messages")
    return store_jobs.ingest_flow_messages(spark, table_path(tables_dir, "flow_messages"), root, batch_id=1, at=INGEST_AT)


def store_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every message as one batch into a new store, then audit stored and rejected counts."""
    root = work_folder(spark, "audit")
    store_jobs.ingest_flow_messages(spark, table_path(tables_dir, "flow_messages"), root, batch_id=1, at=INGEST_AT)
    return store_jobs.audit_store_batches(spark, root)


def maintain_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = FlowStore(spark, work_folder(spark, "maintain-rollups"))
    store.write_rollup_deltas(read_table(spark, tables_dir, "network_metrics"))
    return store.talker_rollup().select("batch_id", "src_ip", "total_bytes", "total_packets", "last_seen")


def scan_flows_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "scan-range", rolled=False)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return store.flows(start, end)


def expire_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "expire", rolled=False)
    return store_jobs.expire_flows(spark, store.root, REPORT_AS_OF, 180)


def compact_flow_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "compact-days", rolled=False)
    return store_jobs.compact_flow_days(spark, store.root)


def truncate_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "truncate")
    return store_jobs.truncate_flows(spark, store.root)


def compact_talker_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "compact-talkers", raw=False)
    return store_jobs.compact_rollup(spark, store.root, "talker").select(
        "src_ip", "total_bytes", "total_packets", "last_seen", "covered_through"
    )


def compact_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "compact-minutes", raw=False)
    return store_jobs.compact_rollup(spark, store.root, "minute").select(
        "minute", "total_bytes", "total_packets", "covered_through"
    )


def rebuild_rollups_from_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _loaded_store(spark, tables_dir, "rebuild")
    return store_jobs.rebuild_rollups_from_flows(spark, store.root)


def talker_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the totals of every batch of flows, then merge them per day and source."""
    store = FlowStore(spark, work_folder(spark, "daily-rollup"))
    store.load_rollups(daily=rollups.daily_partials(read_table(spark, tables_dir, "network_metrics"), by_batch=True))
    return rollups.merge_daily_partials(store.daily_rollup())


def import_existing_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the folder's raw table and both rollups over into a new store."""
    tables = [read_table(spark, tables_dir, name) for name in ("network_metrics", "talker_rollup", "minute_rollup")]
    return store_transfer.import_existing_store(spark, *tables, work_folder(spark, "imported-store"))


def purge_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expire half a year of flows at noon, then write the store without them."""
    store = _loaded_store(spark, tables_dir, "unpurged", rolled=False)
    store_jobs.expire_flows(spark, store.root, REPORT_AS_OF + dt.timedelta(hours=12), 180)
    return store_transfer.purge_flows(spark, store.root, work_folder(spark, "purged"))


def withdraw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every batch of flows, compact the rollups, and take every tenth batch back."""
    flows = read_table(spark, tables_dir, "network_metrics")
    store = _loaded_store(spark, tables_dir, "withdrawn", rolled=False)
    store.write_rollup_deltas(flows)
    for kind in ("talker", "minute"):
        store_jobs.compact_rollup(spark, store.root, kind)
    faulty = [r["batch_id"] for r in flows.filter("batch_id % 10 = 0").select("batch_id").distinct().collect()]
    return store_repair.withdraw_batches(spark, store.root, faulty)


def top_talkers_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_folder(spark, "e2e-talkers")
    store_jobs.ingest_flow_messages(spark, table_path(tables_dir, "flow_messages"), root, batch_id=1, at=INGEST_AT)
    return traffic.top_talkers(FlowStore(spark, root).talker_rollup(), 10)


def bandwidth_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_folder(spark, "e2e-bandwidth")
    store_jobs.ingest_flow_messages(spark, table_path(tables_dir, "flow_messages"), root, batch_id=1, at=INGEST_AT)
    return rollups.merge_minute_partials(FlowStore(spark, root).minute_rollup()).orderBy("minute")


def collect_service_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_folder(spark, "service-logs")
    return log_jobs.collect_service_logs(spark, read_table(spark, tables_dir, "service_logs"), root, REPORT_AS_OF, 168)


# ---------------------------------------------------------------------------
# DuckDB statements computing the same answers over the same tables.

PER_BATCH_TALKER_DELTAS_SQL = """
SELECT batch_id, src_ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets,
       max(ts) AS last_seen
FROM network_metrics GROUP BY batch_id, src_ip
"""

FIRST_OF_MARCH_FLOWS_SQL = """
SELECT * FROM network_metrics
WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

RETAINED_FLOWS_SQL = """
SELECT * FROM network_metrics
WHERE NOT (date_trunc('second', ts) + INTERVAL 180 DAY <= TIMESTAMPTZ '2026-04-10 00:00:00+00')
"""

ALL_RAW_FLOWS_SQL = "SELECT * FROM network_metrics"

TRUNCATED_FLOWS_SQL = "SELECT 'flows' AS table_name, CAST(0 AS BIGINT) AS row_count"

COMPACTED_TALKERS_SQL = """
SELECT src_ip, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, CAST(sum(total_packets) AS BIGINT) AS total_packets,
       max(last_seen) AS last_seen, (SELECT max(batch_id) FROM talker_rollup) AS covered_through
FROM talker_rollup GROUP BY src_ip
"""

COMPACTED_MINUTES_SQL = """
SELECT minute, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, CAST(sum(total_packets) AS BIGINT) AS total_packets,
       (SELECT max(batch_id) FROM minute_rollup) AS covered_through
FROM minute_rollup GROUP BY minute
"""

REBUILT_TALKERS_SQL = """
SELECT src_ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets, max(ts) AS last_seen
FROM network_metrics GROUP BY src_ip
"""

COLLECTED_LOGS_SQL = """
SELECT ts,
       nullif(CASE WHEN starts_with(container_name, '/') THEN substr(container_name, 2) ELSE container_name END, '') AS container,
       nullif(log_stream, '') AS stream, line
FROM service_logs WHERE ts >= TIMESTAMPTZ '2026-04-03 00:00:00+00'
"""

DAILY_TALKERS_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, src_ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets,
       max(ts) AS last_seen FROM network_metrics GROUP BY 1, 2
"""

IMPORTED_TABLES_SQL = """
SELECT 'flows' AS table_name, count(*) AS row_count, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(packets) AS BIGINT) AS total_packets FROM network_metrics
UNION ALL SELECT 'talker_rollup', count(DISTINCT src_ip), CAST(sum(total_bytes) AS BIGINT), CAST(sum(total_packets) AS BIGINT) FROM talker_rollup
UNION ALL SELECT 'minute_rollup', count(DISTINCT minute), CAST(sum(total_bytes) AS BIGINT), CAST(sum(total_packets) AS BIGINT) FROM minute_rollup
"""

PURGED_DAYS_SQL = """
WITH f AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, date_trunc('second', ts) + INTERVAL 180 DAY <= TIMESTAMPTZ '2026-04-10 12:00:00+00' AS gone FROM network_metrics)
SELECT day, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left FROM f GROUP BY day
"""

WITHOUT_TENTH_BATCHES_SQL = """
SELECT src_ip, CAST(coalesce(sum(bytes) FILTER (batch_id % 10 <> 0), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(packets) FILTER (batch_id % 10 <> 0), 0) AS BIGINT) AS total_packets, max(ts) FILTER (batch_id % 10 <> 0) AS last_seen
FROM network_metrics GROUP BY src_ip HAVING bool_or(batch_id % 10 = 0)
"""

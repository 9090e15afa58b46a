"""Each report against the DuckDB statement kept beside it, over the bundled tables."""

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from flowtide.plans import insight_reports as ins
from flowtide.plans import log_reports as lg
from flowtide.plans import store_reports as st
from flowtide.plans import traffic_reports as tr

PAIRS = [
    (tr.top_talkers, tr.TOP_TALKERS_SQL, True),
    (tr.top_talkers_panel, tr.TOP_TALKERS_PANEL_SQL, True),
    (tr.bandwidth_per_minute, tr.LAST_DAY_BANDWIDTH_SQL, True),
    (tr.bandwidth_bits, tr.BITS_PER_MINUTE_SQL, True),
    (tr.recent_minutes, tr.LAST_DAY_MINUTE_ROWS_SQL, False),
    (tr.talker_partials, tr.TALKER_TOTALS_SQL, False),
    (tr.minute_partials, tr.MINUTE_TOTALS_SQL, False),
    (tr.merge_talker_partials, tr.MERGED_TALKER_PARTIALS_SQL, False),
    (tr.merge_minute_partials, tr.MERGED_MINUTE_PARTIALS_SQL, False),
    (tr.reconcile_talker_rollup, tr.TALKER_ROLLUP_DIFFERENCES_SQL, False),
    (tr.reconcile_minute_rollup, tr.MINUTE_ROLLUP_DIFFERENCES_SQL, False),
    (tr.count_flows, tr.FLOW_COUNT_SQL, False),
    (tr.batch_audit, tr.BATCH_AUDIT_SQL, False),
    (tr.top_talkers_between, tr.FIRST_MARCH_WEEK_TALKERS_SQL, True),
    (tr.throughput, tr.FIVE_MINUTE_THROUGHPUT_SQL, True),
    (tr.lookup_flows, tr.HOT_SOURCE_FLOWS_SQL, False),
    (tr.aggregate_packets, tr.PACKET_FLOWS_PER_SECOND_SQL, False),
    (tr.throughput_from_packets, tr.PACKET_THROUGHPUT_PER_MINUTE_SQL, False),
    (tr.latency_heatmap, tr.DELAY_HEATMAP_SQL, False),
    (tr.ingest_rate, tr.INGEST_RATE_PER_MINUTE_SQL, False),
    (tr.backlog_alerts, tr.BACKLOG_OVER_20_SQL, False),
    (tr.late_flow_report, tr.LATE_ROWS_PER_BATCH_SQL, False),
    (lg.label_logs, lg.LABELLED_LOGS_SQL, False),
    (lg.select_logs, lg.SINK_STD_STREAM_LOGS_SQL, False),
    (lg.search_logs, lg.FLUSH_ROWS_TRACE_LOGS_SQL, False),
    (lg.filter_log_fields, lg.STATUS_OVER_400_LOGS_SQL, False),
    (lg.agent_error_status_logs, lg.AGENT_ERROR_STATUS_SQL, False),
    (lg.extract_trace_ids, lg.TRACE_IDS_SQL, False),
    (lg.trace_log_lookup, lg.BUSIEST_TRACE_LINES_SQL, True),
    (lg.error_log_counts, lg.HOURLY_ERROR_LINES_SQL, False),
    (lg.error_incidents, lg.ERROR_INCIDENTS_SQL, False),
    (lg.expire_logs, lg.LAST_WEEK_LOGS_SQL, False),
    (lg.request_stats, lg.REQUEST_STATS_SQL, False),
    (lg.request_error_rates, lg.DAILY_REQUEST_ERRORS_SQL, False),
    (ins.geo_heatmap, ins.REGION_TRAFFIC_SQL, False),
    (ins.geo_top_talkers, ins.TOP_FIVE_PER_PLACE_SQL, False),
    (ins.region_capacity, ins.REGION_CAPACITY_SQL, False),
    (ins.spike_causes, ins.SPIKE_CAUSES_SQL, False),
    (ins.detect_spikes, ins.HOURLY_LOOKBACK_SPIKES_SQL, False),
    (ins.ewma_bandwidth_baseline, ins.SMOOTHED_BYTES_SQL, True),
]

STORE_PAIRS = [
    (st.maintain_rollups, st.PER_BATCH_TALKER_DELTAS_SQL),
    (st.scan_flows_range, st.FIRST_OF_MARCH_FLOWS_SQL),
    (st.expire_flows, st.RETAINED_FLOWS_SQL),
    (st.truncate_flows, st.TRUNCATED_FLOWS_SQL),
    (st.compact_flow_days, st.ALL_RAW_FLOWS_SQL),
    (st.compact_talker_rollup, st.COMPACTED_TALKERS_SQL),
    (st.compact_minute_rollup, st.COMPACTED_MINUTES_SQL),
    (st.rebuild_rollups_from_flows, st.REBUILT_TALKERS_SQL),
    (st.collect_service_logs, st.COLLECTED_LOGS_SQL),
    (st.talker_daily_rollup, st.DAILY_TALKERS_SQL),
    (st.import_existing_store, st.IMPORTED_TABLES_SQL),
    (st.purge_flows, st.PURGED_DAYS_SQL),
    (st.withdraw_batches, st.WITHOUT_TENTH_BATCHES_SQL),
]


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("report,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, sf01, con01, report, sql, ordered):
    assert_same_rows(spark_rows(report(spark, sf01)), duck_rows(con01, sql), ordered=ordered)


@pytest.mark.parametrize("report,sql", STORE_PAIRS, ids=[p[0].__name__ for p in STORE_PAIRS])
def test_store_report_matches_sql(spark, sf001, con001, report, sql):
    assert_same_rows(spark_rows(report(spark, sf001)), duck_rows(con001, sql))

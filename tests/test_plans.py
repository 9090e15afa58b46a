"""Physical plan shapes: top-k, partial aggregation, pruning, and no Python outside the decoder."""

import pytest

from flowtide.plans import insight_reports, log_reports, traffic_reports, wire_reports

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_talkers_is_a_bounded_top_k_after_partial_aggregation(spark, sf001):
    plan = _plan(traffic_reports.top_talkers(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("HashAggregate") >= 2  # partial before the shuffle, final after


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(traffic_reports.talker_partials(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "dst_ip" not in read and "ingested_at" not in read and "src_ip" in read


def test_time_predicates_reach_the_scan(spark, sf001):
    plan = _plan(traffic_reports.top_talkers_between(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


@pytest.mark.parametrize(
    "report",
    [
        traffic_reports.top_talkers, traffic_reports.bandwidth_per_minute, traffic_reports.throughput,
        traffic_reports.backlog_alerts, log_reports.error_log_counts, log_reports.search_logs,
        insight_reports.geo_heatmap, insight_reports.detect_spikes, insight_reports.region_capacity,
        log_reports.error_incidents,
    ],
)
def test_no_python_in_native_reports(spark, sf001, report):
    plan = _plan(report(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_decoder_is_the_only_python_stage(spark, sf001):
    plan = _plan(wire_reports.accepted_flows(spark, sf001))
    assert plan.count("MapInArrow") == 1


def test_geo_join_broadcasts_the_small_prefix_table_to_summed_sources(spark, sf001):
    plan = _plan(insight_reports.geo_heatmap(spark, sf001))
    assert "BroadcastHashJoin" in plan and "HashAggregate(keys=[src_ip" in plan[plan.index("BroadcastHashJoin"):]

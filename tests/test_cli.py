"""The command line runs jobs and reports."""

import os

from flowtide.__main__ import main


def test_cli_ingest_compact_and_report(spark, sf001, scratch):
    store = os.path.join(scratch, "store")
    assert main(["ingest-messages", "--source", os.path.join(sf001, "flow_messages.parquet"), "--store", store, "--batch-id", "5"]) == 0
    assert main(["compact", "--store", store, "--kind", "talker"]) == 0
    out = os.path.join(scratch, "out")
    assert main(["report", "count_flows", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).first()["flows"] == spark.read.parquet(os.path.join(sf001, "network_metrics.parquet")).count()

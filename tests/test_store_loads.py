"""Stores that take thousands of batches at once: few files, and every batch still counts for itself."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from flowtide.operators import rollups
from flowtide.plans import store_jobs, store_repair, store_transfer
from flowtide.sources.batch_ranges import is_in, joined, without
from flowtide.sources.store import FlowStore
from test_store_sequences import _ingest, _totals

BATCHES = 400


def _flows(spark):
    """Two flows in each batch, on two days; all of it is made up for the test."""
    day = F.timestamp_seconds(F.lit(1775001600) + F.col("id") % 2 * 86400)
    cols = {"ts": day, "src_ip": F.concat(F.lit("192.0.2."), F.col("id") % 5), "dst_ip": F.lit("192.0.2.9"), "src_port": F.lit(1), "dst_port": F.lit(2)}
    cols |= {"protocol": F.lit("UDP"), "bytes": F.lit(1).cast("long"), "packets": F.lit(1).cast("long"), "ingested_at": day, "batch_id": F.floor(F.col("id") / 2)}
    return spark.range(2 * BATCHES).select(*[c.alias(name) for name, c in cols.items()])


def _files(store):
    return len(glob.glob(f"{store.root}/**/*.parquet", recursive=True))


@pytest.fixture()
def store(spark, scratch):
    store = store_jobs.load_raw_flows(spark, _flows(spark), scratch)
    store.write_rollup_deltas(_flows(spark))
    return store


def test_many_batches_share_files(store):
    assert _files(store) < BATCHES / 4
    assert store.flows().count() == 2 * BATCHES and store.max_batch_id() == BATCHES - 1
    assert store.talker_rollup().select("batch_id").distinct().count() == BATCHES


def test_many_batches_are_compacted_expired_and_truncated(spark, store):
    assert store_jobs.compact_flow_days(spark, store.root).count() == 2 * BATCHES
    assert [len(r["days"]) for r in store.state()["rewrites"]] == [2]
    assert store_jobs.expire_flows(spark, store.root, dt.datetime(2026, 4, 2, 12), 1).count() == BATCHES
    assert store_jobs.truncate_flows(spark, store.root).first()["row_count"] == 0
    assert _totals(store)[1] == 2 * BATCHES and _files(store) < BATCHES / 4


def test_batches_stored_together_are_withdrawn_rerun_and_purged_one_by_one(spark, store):
    store_jobs.compact_rollup(spark, store.root, "talker")
    store_repair.withdraw_batches(spark, store.root, range(0, BATCHES, 10))
    kept = _flows(spark).filter("batch_id % 10 <> 0")
    assert store.flows().count() == kept.count() == _totals(store)[1]
    assert sorted(rollups.merge_talker_partials(store.talker_rollup()).collect()) == sorted(rollups.talker_partials(kept).collect())
    for batch in (10, 11):  # a withdrawn batch comes back, another is corrected
        _ingest(spark, store.root, batch, ("2026-04-01T10:00:00+00:00", "192.0.2.1", 100))
    assert store.flows().count() == kept.count() and _totals(store)[1] == kept.count() - 2 + 200
    rows = store_transfer.purge_flows(spark, store.root, store.root + "-new").agg(F.sum("rows_left")).first()[0]
    assert rows == kept.count() == FlowStore(spark, store.root + "-new").flows().count()


def test_rollups_of_many_batches_are_rebuilt_together(spark, store):
    rebuilt = store_jobs.rebuild_rollups_from_flows(spark, store.root)
    assert sorted(rebuilt.collect()) == sorted(rollups.talker_partials(_flows(spark)).collect())
    assert store.talker_rollup().select("batch_id").distinct().count() == BATCHES and _files(store) < BATCHES / 4


def test_a_load_replaces_what_the_store_held_of_its_batches(spark, store):
    store.append_flows(_flows(spark).filter("batch_id < 3 AND ts < '2026-04-02'"))
    assert store.flows().count() == 2 * BATCHES - 3 and store.batch_flows(1).count() == 1


def test_thousands_of_gaps_between_batches_cost_no_condition_each(spark):
    ids = [[10 * i, 10 * i + 8] for i in range(5000)]
    rows = spark.range(-5, 50_100).withColumnRenamed("id", "batch_id")
    assert rows.filter(is_in(ids)).count() == 45_000
    assert rows.filter(~is_in(ids)).count() == 50_105 - 45_000
    assert without([[0, 49_999]], ids) == joined([[10 * i + 9, 10 * i + 9] for i in range(5000)])

"""Whole stores moved: an existing deployment taken over, and a store rid of removed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide import schemas
from flowtide.operators.rollups import checked_sum, daily_partials, merge_minute_partials, merge_talker_partials
from flowtide.sources.batch_ranges import Ranges, joined, ranges_of
from flowtide.sources.store import IMPORT_BATCH_BASE, ROLLUPS, FlowStore

IMPORTED = [[IMPORT_BATCH_BASE, 2 * IMPORT_BATCH_BASE - 1]]


def _days(flows: DataFrame) -> list[str]:
    return sorted(str(r["day"]) for r in flows.select(F.to_date("ts").alias("day")).distinct().collect())


def _adopt(store: FlowStore, flows: DataFrame, rollups: dict[str, DataFrame], batches: dict[str, Ranges], marks: dict) -> None:
    """Write rows of other tables as the store's own; they count together, once the state is saved."""
    state = store.state()
    state = store.rewrite_days(state, _days(flows), flows, batches["flows"])
    for kind, rows in rollups.items():
        state = store.rewrite_partials(state, kind, rows, batches[kind])
    store.save_state(state | marks)


def _own_number() -> Column:
    """Imported batches keep their number, after the start of the range of imported ones."""
    batch = F.col("batch_id")
    wrong = F.raise_error(F.concat(F.lit("batch ids of imported rows must lie between 0 and 10^12: "), batch.cast("string")))
    return F.when(batch.between(0, IMPORT_BATCH_BASE // 2), batch + IMPORT_BATCH_BASE).otherwise(wrong.cast("long"))


def import_existing_store(
    spark: SparkSession, flows: DataFrame, talker_rollup: DataFrame, minute_rollup: DataFrame, store_root: str
) -> DataFrame:
    """Take over a deployment's raw table and both rollups, each from its own table.

    Raw rows don't add to these rollups, whose history is longer; the daily rollup,
    which the deployment lacks, begins with them.  Imported batches get
    numbers of their own, so later ingests count whatever their id.  A store takes
    one import: a repeated one changes nothing, and one that stopped halfway left
    nothing that counts.  Returns the store's three tables with their row count
    (rollups merged to one row per key) and sums.
    """
    store = FlowStore(spark, store_root).init()
    if not store.state().get("has_import"):
        flows, talkers, minutes = [rows.withColumn("batch_id", _own_number()) for rows in (flows.select(*schemas.RAW_FLOW.fieldNames()), talker_rollup, minute_rollup)]
        rollups = {"talker": talkers, "minute": minutes, "daily": daily_partials(flows, by_batch=True)}
        _adopt(store, flows, rollups, dict.fromkeys(["flows", *rollups], IMPORTED), {"has_import": True})
    return store_totals(store)


def store_totals(store: FlowStore) -> DataFrame:
    """Row count and sums of the raw table and of both merged rollups, 0 where a table is empty."""
    tables = {
        "flows": store.flows().select(F.col("bytes").alias("total_bytes"), F.col("packets").alias("total_packets")),
        "talker_rollup": merge_talker_partials(store.talker_rollup()),
        "minute_rollup": merge_minute_partials(store.minute_rollup()),
    }
    found = None
    for name, rows in tables.items():
        sums = [F.coalesce(checked_sum(c), F.lit(0).cast("long")).alias(c) for c in ("total_bytes", "total_packets")]
        totals = rows.agg(F.count(F.lit(1)).alias("row_count"), *sums).select(F.lit(name).alias("table_name"), "*")
        found = totals if found is None else found.unionByName(totals)
    return found


def purge_flows(spark: SparkSession, store_root: str, target_root: str) -> DataFrame:
    """Write a store without the rows that expiry, truncation, reruns and withdrawals took out of it.

    The store at ``target_root``, a new folder, reads like the old one and takes its
    place: batches keep their ids, so reruns and later ingests work as before.  The
    old folder is left as it was; whoever runs the job deletes it once all readers
    have moved.  Returns per UTC day the rows that are gone, and those in the new
    store's files.  Repeating the job, also after a crash, writes nothing anew.
    """
    store, target = FlowStore(spark, store_root), FlowStore(spark, target_root).init()
    state = store.state()
    if target.state().get("purged_from") != store.root:
        flows = store.flows()
        batches = {kind: store.rollup_batches(kind, state) for kind in ROLLUPS}
        batches["flows"] = joined(ranges_of(flows), *batches.values())
        target.write_rejects(store.rejects())
        rollups = {kind: store.partials(kind, state) for kind in ROLLUPS}
        marks = {"purged_from": store.root, "keep_from": state["keep_from"], "has_import": state.get("has_import", False), "is_truncated": state["is_truncated"]}
        _adopt(target, flows, rollups, batches, marks)
    per_day = [
        rows.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias(name))
        for rows, name in ((store.written_flows(), "written"), (target.written_flows(), "rows_left"))
    ]
    left = F.coalesce("rows_left", F.lit(0).cast("long"))
    return per_day[0].join(per_day[1], "day", "left").select("day", (F.col("written") - left).alias("rows_removed"), left.alias("rows_left"))

"""Corrections of a flow store: flows lost or written twice by a crash, and batches to take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtide import schemas
from flowtide.operators.messages import accepted, classify, decode_messages
from flowtide.plans.store_jobs import as_millis
from flowtide.session import saved
from flowtide.sources.batch_ranges import common, is_in, joined, ranges_of, single, without
from flowtide.sources.store import BATCH_TABLES, PARTIALS, FlowStore

FLOW = [f.name for f in schemas.FLOW.fields]
RAW = [f.name for f in schemas.RAW_FLOW.fields]


def _in_same_days(store: FlowStore, flows: DataFrame) -> DataFrame:
    """The store's rows from the first to the last day of ``flows``, and none outside the days that have any."""
    days = sorted(r["day"] for r in flows.select(F.to_date("ts").alias("day")).distinct().collect())
    if not days:
        return store.flows().limit(0)
    after = store.spark.range(1).select(F.date_add(F.lit(days[-1]), 1)).first()[0]
    return store.flows(days[0].isoformat(), after.isoformat()).filter(F.to_date("ts").isin(days))


def repair_store_from_topic(spark: SparkSession, messages: DataFrame, store_root: str, at=None) -> DataFrame:
    """Make the store hold every flow of the topic as often as it was sent.

    Flows are the same if all eight fields are.  Lost ones are added as a new batch,
    stamped ``at`` (default: now); surplus copies are removed, the latest first, by
    rewriting their days.  Both rollups change by just these flows, so totals of
    expired rows stay.  Flows without a message stay, as topics keep messages for a
    limited time, and messages older than the retention are not compared.  Returns
    a row per distinct flow that differed, with how often it was sent and stored;
    a second run returns none.  Everything counts only once the state is saved at the
    end, so a run that stops halfway changes nothing.  A truncated store no longer
    shows what it received, and raises ValueError.
    """
    store = FlowStore(spark, store_root)
    state = store.state()
    if state["is_truncated"]:
        raise ValueError("the raw table was truncated, so missing flows are no loss")
    received = accepted(classify(decode_messages(messages)))
    if state["keep_from"]:
        received = received.filter(F.col("ts") >= F.lit(state["keep_from"]).cast("timestamp"))
    sent = saved(received.groupBy(*FLOW).agg(F.count(F.lit(1)).alias("sent")), "sent-flows")
    stored = _in_same_days(store, sent).groupBy(*FLOW).agg(F.count(F.lit(1)).alias("stored"))
    compared = sent.join(stored, FLOW, "left").withColumn("stored", F.coalesce("stored", F.lit(0).cast("long")))
    differing = saved(compared.filter("sent <> stored"), "differing-flows")
    surplus = differing.filter("stored > sent")
    lost = differing.filter("sent > stored").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("sent") - F.col("stored"))))
    if differing.isEmpty():
        return differing
    batch = (store.max_batch_id() or 0) + 1
    state = store.hiding(state, [[batch, batch]])
    store.save_state(state)
    state["version"] += 1
    lost = lost.select(*FLOW, F.lit(as_millis(at)).alias("ingested_at"))
    store.append_flows(lost, batch)
    store.write_rollup_deltas(lost, batch)
    if not surplus.isEmpty():
        state = _without_surplus(store, state, surplus)
    store.save_state(store.reopened(state, [[batch, batch]]))
    return differing


def _without_surplus(store: FlowStore, state: dict, surplus: DataFrame) -> dict:
    """The state in which each flow of ``surplus`` is stored only ``sent`` times, in the rows written first.

    Equal rows of a batch are counted before they are ranked, so a flow has at most
    one row per batch and write time there, however often it was written.
    """
    here = _in_same_days(store, surplus)
    written = here.join(surplus.select(*FLOW, "sent"), FLOW).groupBy(*RAW, "sent").agg(F.count(F.lit(1)).alias("copies"))
    earlier = Window.partitionBy(*FLOW).orderBy("ingested_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("copies").over(earlier), F.lit(0))
    kept = F.greatest(F.lit(0).cast("long"), F.least(F.col("copies"), F.col("sent") - before))
    ranked = saved(written.select(*RAW, "copies", kept.alias("kept")), "ranked-copies")
    rows = ranked.filter("kept > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("kept")))).select(*RAW)
    days = [str(r["day"]) for r in surplus.select(F.to_date("ts").alias("day")).distinct().collect()]
    state = store.rewrite_days(state, days, here.join(surplus, FLOW, "left_anti").select(*RAW).unionByName(rows))
    removed = ranked.filter("copies > kept").select(
        "batch_id", "ts", "src_ip", *[((F.col("kept") - F.col("copies")) * F.col(c)).alias(c) for c in ("bytes", "packets")]
    )
    batches = ranges_of(removed)
    for kind, partials in PARTIALS.items():
        rows = store.partials(kind, state).filter(is_in(batches)).unionByName(partials(removed, by_batch=True))
        state = store.rewrite_partials(state, kind, rows, batches)
    return state


def withdraw_batches(spark: SparkSession, store_root: str, batch_ids) -> DataFrame:
    """Take batches out of the raw table, the rejects and both rollups, as if they had never been written.

    Ids that the store does not have, or that are withdrawn already, change nothing.
    A withdrawn id can be ingested again.  A compacted rollup that counts one of the
    batches is read from its batches' own rows again until the next compaction.
    Returns per source of the withdrawn batches what the per-source rollup still
    holds: 0, 0 and null for sources without other rows.
    """
    store = FlowStore(spark, store_root)
    state = store.state()
    chosen = single(batch_ids)
    sources = saved(store.partials("talker", state).filter(is_in(chosen)).select("src_ip").distinct(), "withdrawn-sources")
    stored = joined(*[store.stored_batches(name, state) for name in BATCH_TABLES], *[b["batches"] for b in [*state["rewrites"], *state["partials"].values()]])
    found = common(chosen, stored)
    if any(without(found, hidden) for hidden in state["hidden"].values()):
        store.save_state(store.hiding(store.reopened(state, found), found))
    left = store.talker_rollup().join(sources, "src_ip", "left_semi").groupBy("src_ip")
    left = left.agg(F.sum("total_bytes").alias("total_bytes"), F.sum("total_packets").alias("total_packets"), F.max("last_seen").alias("last_seen"))
    zero = F.lit(0).cast("long")
    return sources.join(left, "src_ip", "left").select(
        "src_ip", F.coalesce("total_bytes", zero).alias("total_bytes"), F.coalesce("total_packets", zero).alias("total_packets"), "last_seen"
    )

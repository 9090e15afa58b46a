"""Jobs on a flow store: batch ingest, retention, truncation, compaction, repair.

Each job takes a SparkSession, explicit paths and parameters, and returns a
DataFrame that reads the store back (lazily) so callers can inspect the
result without collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide import schemas
from flowtide.operators.messages import classify, decode_messages, parse_agent_lines, stamp_ingest_time
from flowtide.operators.rollups import merge_daily_partials, merge_minute_partials, merge_talker_partials
from flowtide.operators import traffic
from flowtide.operators.traffic import as_of_seconds
from flowtide.session import use_utc
from flowtide.sources.batch_ranges import joined, without
from flowtide.sources.store import BACKFILL_BATCH_BASE, PARTIALS, FlowStore

MERGES = {"talker": merge_talker_partials, "minute": merge_minute_partials, "daily": merge_daily_partials}
STORED_COLS = [f.name for f in schemas.STORED_FLOW.fields]


def as_millis(at: dt.datetime | str | None) -> dt.datetime:
    """An instant in UTC cut to whole milliseconds; None is now."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    at = at.astimezone(dt.timezone.utc)
    return at.replace(microsecond=at.microsecond // 1000 * 1000)

def read_messages(spark: SparkSession, source: str, **options) -> DataFrame:
    """Read a topic's messages in batch: a Kafka topic or a folder of Parquet files.

    ``source`` is 'kafka' (then ``kafka.bootstrap.servers``, ``subscribe``
    and any ``kafka.*`` security options are passed through, starting from
    the earliest offset) or a path holding messages with Kafka's columns.
    """
    use_utc(spark)
    if source == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.schema(schemas.MESSAGE).parquet(source)

def ingest_messages(spark: SparkSession, messages: DataFrame, store_root: str, batch_id: int, at=None) -> DataFrame:
    """Decode, validate and store one batch of messages; returns the appended raw rows.

    Rejects keep topic, partition and offset with their reason.  Accepted
    flows go to the day-partitioned raw table and both rollup deltas under
    ``batch_id``; running the same batch id again replaces its output.
    """
    store = FlowStore(spark, store_root)
    stamped = stamp_ingest_time(classify(decode_messages(messages)), as_millis(at))
    store.ingest(stamped, batch_id, ["topic", "partition", "offset"])
    return store.batch_flows(batch_id).select(*STORED_COLS)

def ingest_flow_messages(spark: SparkSession, source: str, store_root: str, batch_id: int, at=None) -> DataFrame:
    """Batch job: ingest every message of a folder (or topic) as one batch."""
    return ingest_messages(spark, read_messages(spark, source), store_root, batch_id, at)

def read_agent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines from a folder laid out as ``agent=<name>/...``; columns agent, line.

    Lines are split on '\\n' only, so a carriage return stays part of its line.
    """
    use_utc(spark)
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("agent").cast("string").alias("agent"), F.col("value").alias("line"))

def ingest_agent_lines(spark: SparkSession, lines_folder: str, store_root: str, batch_id: int, at=None) -> DataFrame:
    """Batch job: parse agent JSON lines, quarantine bad ones, store the accepted flows."""
    store = FlowStore(spark, store_root)
    lines = read_agent_lines(spark, lines_folder)
    stamped = stamp_ingest_time(classify(parse_agent_lines(lines)), as_millis(at))
    store.ingest(stamped, batch_id, ["agent", "line"])
    return store.batch_flows(batch_id).select(*STORED_COLS)

def init_store(spark: SparkSession, store_root: str) -> FlowStore:
    """Create an empty store (raw table, rejects, rollup deltas) if missing; safe to repeat."""
    return FlowStore(spark, store_root).init()

def audit_store_batches(spark: SparkSession, store_root: str) -> DataFrame:
    """Per batch id in the store: stored rows, rejected records, bytes and time spans.

    Batches that only rejected records appear with zero rows.
    """
    store = FlowStore(spark, store_root)
    stored = store.flows().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    rejected = store.rejects().groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    return stored.join(rejected, "batch_id", "full").select(
        "batch_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "total_bytes", "first_ingested", "last_ingested", "min_ts", "max_ts",
    )

def load_raw_flows(spark: SparkSession, flows: DataFrame, store_root: str) -> FlowStore:
    """Bulk-load an existing raw flow table (with its batch ids) into a store."""
    store = FlowStore(spark, store_root)
    store.append_flows(flows)
    return store

def backfill_batch_id(day) -> int:
    """A day's own batch id: the start of the backfill range plus the days since 1970-01-01."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return BACKFILL_BATCH_BASE + (day - dt.date(1970, 1, 1)).days

def backfill_from_archive(spark: SparkSession, archive_root: str, days, store_root: str, at=None) -> DataFrame:
    """Re-ingest archived message folders (``day=<UTC date>/``) for the chosen days.

    Each day becomes one batch with a fixed id (see ``backfill_batch_id``),
    all days in one job.  Running the backfill again for a day replaces
    that day's raw rows, rejects and rollup deltas instead of adding to
    them.  Returns per day: batch id, accepted and rejected messages and
    accepted bytes, as the store now holds them.
    """
    wanted = sorted({dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days})
    if not wanted:
        raise ValueError("choose at least one day")
    store = FlowStore(spark, store_root)
    archive = spark.read.schema(_archive_schema()).parquet(archive_root)
    chosen = archive.filter(F.col("day").isin([d.isoformat() for d in wanted]))
    batch = F.lit(BACKFILL_BATCH_BASE) + F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    stamped = stamp_ingest_time(classify(decode_messages(chosen)), as_millis(at))
    ids = [backfill_batch_id(d) for d in wanted]
    store.ingest(stamped, batch, ["topic", "partition", "offset"], ids)
    flows = store.flows().filter(F.col("batch_id").isin(ids)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.sum("bytes").cast("bigint").alias("total_bytes")
    )
    rejects = store.rejects().filter(F.col("batch_id").isin(ids)).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    days_df = spark.createDataFrame([(d, backfill_batch_id(d)) for d in wanted], "day date, batch_id long")
    return days_df.join(flows, "batch_id", "left").join(rejects, "batch_id", "left").select(
        "day",
        "batch_id",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
    )

def _archive_schema():
    from pyspark.sql.types import DateType, StructField, StructType

    return StructType(list(schemas.MESSAGE.fields) + [StructField("day", DateType())])

def expire_flows(spark: SparkSession, store_root: str, as_of=None, days: int = 180) -> DataFrame:
    """Retention: remove raw rows whose ts cut to seconds plus ``days`` is at or before as_of.

    Whole expired days are dropped as partitions (readers prune them); the
    boundary day is rewritten without its expired rows into a new
    generation folder.  Rollups are never touched.  Returns the raw table.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    store = FlowStore(spark, store_root)
    state = store.state()
    keep_from = as_of_seconds(as_of) - dt.timedelta(days=days) + dt.timedelta(seconds=1)
    if state["keep_from"] and dt.datetime.fromisoformat(state["keep_from"]) >= keep_from:
        return store.flows()
    midnight = keep_from.replace(hour=0, minute=0, second=0)
    after = midnight + dt.timedelta(days=1)
    state["rewrites"] = [r | {"days": [d for d in r["days"] if d >= midnight.date().isoformat()]} for r in state["rewrites"]]
    if keep_from > midnight:
        kept = store.flows(midnight, after).filter(F.col("ts") >= F.lit(keep_from))
        state = store.rewrite_days(state, [midnight.date().isoformat()], kept)
    store.save_state(state | {"keep_from": keep_from.isoformat()})
    return store.flows()

def compact_flow_days(spark: SparkSession, store_root: str, days=None, min_batches: int = 2) -> DataFrame:
    """Merge each chosen UTC day's per-batch raw files into one new generation.

    Continuous ingest leaves one file per day per batch, and late rows apart from
    their days.  This job rewrites the current rows of every day that has rows of
    at least ``min_batches`` batches outside of earlier rewrites, or was rewritten
    before and got new ones (or of the given ``days``), sorted by the table key.
    Rows and rollups are unchanged.  Returns the raw table.
    """
    store = FlowStore(spark, store_root)
    state = store.state()
    rewritten = sorted({d for r in state["rewrites"] for d in r["days"]})
    day = F.to_date("ts").cast("string").alias("day")
    new = store.unmerged_flows(state).groupBy(day).agg(F.countDistinct("batch_id").alias("batches"))
    if days is not None:
        new = new.filter(F.col("day").isin([str(d) for d in days]))
    else:
        new = new.filter((F.col("batches") >= min_batches) | F.col("day").isin(rewritten))
    if state["keep_from"]:
        new = new.filter(F.col("day") >= state["keep_from"][:10])
    chosen = sorted(r["day"] for r in new.collect())
    if chosen:
        after = dt.date.fromisoformat(chosen[-1]) + dt.timedelta(days=1)
        current = store.flows(chosen[0], after.isoformat()).filter(F.to_date("ts").cast("string").isin(chosen))
        store.save_state(store.rewrite_days(state, chosen, current))
    return store.flows()

def truncate_flows(spark: SparkSession, store_root: str) -> DataFrame:
    """Empty the raw table only; rollups keep their totals.  One row: table name and row count."""
    store = FlowStore(spark, store_root)
    state = store.state()
    state = store.hiding(state, store.stored_batches("flows", state), ["flows"])
    store.save_state(state | {"rewrites": [], "is_truncated": True})
    return store.flows().agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("flows").alias("table_name"), "row_count"
    )

def compact_rollup(spark: SparkSession, store_root: str, kind: str) -> DataFrame:
    """Collapse a rollup to one row per key as a new base, stamped with the last batch covered.

    Readers take the base in place of the rows of the batches merged, and add those
    of all others.  Compacting again without new batches writes nothing.
    """
    if kind not in MERGES:
        raise ValueError(f"kind must be one of {sorted(MERGES)}")
    store = FlowStore(spark, store_root)
    partials = store.rollup(kind)
    covered = partials.agg(F.max("batch_id")).first()[0]
    store.write_merged(kind, MERGES[kind](partials).withColumn("batch_id", F.lit(-1 if covered is None else covered).cast("long")))
    return store.rollup(kind).withColumnRenamed("batch_id", "covered_through")

def top_talkers_between(spark: SparkSession, store_root: str, start, end, limit: int = 10) -> DataFrame:
    """Top sources by bytes within a half-open time range; whole UTC days are answered from the daily rollup."""
    store = FlowStore(spark, store_root)
    bounds = [dt.datetime.fromisoformat(str(x)) for x in (start, end)]
    bounds = [x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc) for x in bounds]
    first, last = (x.astimezone(dt.timezone.utc) for x in bounds)
    if first.time() != dt.time(0) or last.time() != dt.time(0):
        return traffic.top_talkers_between(store.flows(first, last), first, last, limit)
    days = store.daily_rollup().filter((F.col("day") >= F.lit(first.date())) & (F.col("day") < F.lit(last.date())))
    return traffic.top_by_bytes(merge_talker_partials(days), limit)


def rebuild_rollups_from_flows(spark: SparkSession, store_root: str) -> DataFrame:
    """Explicit repair: recompute all rollups from the raw rows still held.

    The new bases keep one partial row per (batch, key), so the per-batch
    reconciliation still lines up afterwards.  Totals of expired raw rows
    are lost, which is why this only runs on request.
    """
    store = FlowStore(spark, store_root)
    flows = store.flows()
    state = store.state()
    for kind, partials in PARTIALS.items():
        batches = joined(store.rollup_batches(kind, state), store.stored_batches("flows", state), *[r["batches"] for r in state["rewrites"]])
        batches = without(batches, state["hidden"][f"{kind}_deltas"])
        state = store.rewrite_partials(state, kind, partials(flows, by_batch=True), batches)
    store.save_state(state)
    return merge_talker_partials(store.talker_rollup())

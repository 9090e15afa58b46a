"""The flow store: a raw flow table, rejects and three rollups as Parquet folders.

Layout under the store root::

    flows/day=<UTC date>/batch_id=<n>/        raw rows, sorted by ts within files
    flows/day=1970-01-01/batch_id=<n>/        a batch's rows that came days late, of all days together
    loaded_flows/day=<d>/load=<l>/            raw rows of many batches that were stored together
    loaded_talker_deltas/load=<l>/            partial sums of many batches stored together (also minute, daily)
    flows_rewrites/day=<d>/gen=<g>/           days rewritten by expiry, day compaction, repair or import
    rejects/batch_id=<n>/                     quarantined messages or lines
    talker_deltas/batch_id=<n>/               per-source partial sums of one batch
    minute_deltas/batch_id=<n>/               per-minute partial sums of one batch
    daily_deltas/batch_id=<n>/                per-source partial sums of one batch for each UTC day
    talker_base/version=<v>/                  other rows of the per-source rollup: merged, rebuilt, imported
    minute_base/, daily_base/                 the same for the other rollups
    _state/version=<v>/                       which batches the rewrites and bases stand for (tiny JSON)

Every ingest of a batch uses dynamic partition overwrite keyed by its batch
id, so replaying a batch replaces its own output and never adds to it.  Tables
that hold thousands of batches are stored as one load, as a folder for each batch
and day would cost far more than its rows.  The
state names the batches that each rewrite and base stands for, one by one: a
later batch counts whatever its id, and a batch that is written again counts by
its new rows only.  Readers turn the state into partition filters.  Nothing is
overwritten that may be read, and no job deletes files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from flowtide import schemas
from flowtide.operators.rollups import daily_partials, minute_partials, talker_partials
from flowtide.session import use_utc
from flowtide.sources.batch_ranges import Ranges, is_in, joined, overlap, ranges_of, single, without

SORT_KEY = ["ts", "src_ip", "dst_ip", "dst_port", "protocol"]
# Batches of backfilled days have ids from here on, imported ones from the second number on, all others below.
BACKFILL_BATCH_BASE = 1_000_000_000_000
IMPORT_BATCH_BASE = 2_000_000_000_000
# Rows stored more than this many days after their event share one folder per batch, under a day that holds nothing else.
LATE_DAYS = 2
LATE = dt.date(1970, 1, 1)
# Ranged reads list the day folders of ranges up to this many days by name.
MAX_LISTED_DAYS = 400
REJECT_COLUMNS = "topic string, partition int, offset bigint, agent string, line string, reason string"
ROLLUPS = {"talker": schemas.TALKER_ROLLUP, "minute": schemas.MINUTE_ROLLUP, "daily": schemas.DAILY_ROLLUP}
PARTIALS = {"talker": talker_partials, "minute": minute_partials, "daily": daily_partials}
BATCH_TABLES = ("flows", "rejects", *(f"{kind}_deltas" for kind in ROLLUPS))


def _day_literal(day) -> Column:
    return F.to_date(F.lit(str(day)))


def _folder_day() -> Column:
    """The ``day`` folder of a raw row: its UTC day, or ``LATE``."""
    day = F.to_date("ts")
    return F.when(day < F.date_sub(F.to_date("ingested_at"), LATE_DAYS), F.lit(LATE)).otherwise(day)


def _is_missing(error: Exception) -> bool:
    return any(text in str(error) for text in ("PATH_NOT_FOUND", "does not exist", "matches 0 files"))


class FlowStore:
    """A flow store rooted at ``root`` (any Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ helpers
    def read_folder(self, name: str, schema, partitions: list[tuple[str, str]], days: list | None = None) -> DataFrame:
        """Read a partitioned folder with a fixed schema; a missing folder reads as empty.

        With ``days`` only the ``day=<d>`` folders of those days are listed,
        so a ranged read never lists the rest of the table.
        """
        full = StructType(list(schema.fields))
        for col, typ in partitions:
            if col not in full.fieldNames():
                full.add(col, typ)
        target = self.path(name)
        if days is not None:
            target = f"{target}/day={{{','.join(str(d) for d in days)}}}"
        try:
            return self.spark.read.schema(full).option("basePath", self.path(name)).parquet(target)
        except Exception as exc:  # a store table that was never written is empty
            if _is_missing(exc):
                return self.spark.createDataFrame([], full)
            raise

    def _write_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    # ------------------------------------------------------------ creation
    def init(self) -> "FlowStore":
        """Create the raw table, rejects and all rollup delta tables if missing.

        Each is written once as an empty Parquet table with its fixed
        schema; existing tables are left alone, so this is safe to repeat.
        """
        empty = {
            "flows": StructType(list(schemas.RAW_FLOW.fields)).add("day", "date"),
            "rejects": StructType(list(schemas.REJECT.fields)).add("batch_id", "long"),
        } | {f"{kind}_deltas": schema for kind, schema in ROLLUPS.items()}
        for name, schema in empty.items():
            existing = self.read_folder(name, StructType(), [])
            if existing.inputFiles():
                continue
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
        return self

    # ------------------------------------------------------------ state
    def state(self) -> dict:
        """What the store's folders stand for.

        ``keep_from``: older raw rows have expired.  ``rewrites``: generations of
        rewritten days, with the days and batches whose raw rows they replace.
        ``hidden``: per table, batches that count as not written (truncated,
        withdrawn, or not complete yet).  ``replaced``: partitions that a batch's
        earlier run wrote and its last did not.  ``partials`` and ``merged``: per
        rollup, a base with rows of each batch, and one with a row per key, which is
        only a shortcut.  ``originals``: generations with rows that no other folder
        ever held.  ``loads``: per table, the batches that were stored together, and
        those of them that still count by it.
        """
        rows = self.read_folder("_state", StructType().add("state", "string"), [("version", "long")])
        latest = rows.orderBy(F.desc("version")).limit(1).collect()
        empty = {"version": 0, "keep_from": None, "rewrites": [], "originals": [], "loads": {}, "replaced": {}, "partials": {}, "merged": {}}
        state = empty | {"hidden": {name: [] for name in BATCH_TABLES}, "is_truncated": False}
        if latest:
            saved = json.loads(latest[0]["state"])
            state = state | saved | {"hidden": state["hidden"] | saved["hidden"], "version": latest[0]["version"]}
        return state

    def save_state(self, state: dict) -> None:
        """Save the next version; fails if another job saved one since ``state`` was read."""
        body = json.dumps({k: v for k, v in state.items() if k != "version"}, sort_keys=True)
        target = self.path(f"_state/version={int(state['version']) + 1}")
        self.spark.createDataFrame([(body,)], "state string").coalesce(1).write.mode("errorifexists").parquet(target)

    def stored_batches(self, name: str, state: dict) -> Ranges:
        """The ids of all batches in a table, be it in folders of their own or in loads."""
        partitions = [("day", "date"), ("batch_id", "long")] if name == "flows" else [("batch_id", "long")]
        return joined(ranges_of(self.read_folder(name, StructType(), partitions)), *self._load_batches(name, state))

    @staticmethod
    def _load_batches(name: str, state: dict) -> list[Ranges]:
        return [load["batches"] for load in state["loads"].get(name, [])]

    def _known_batches(self, state: dict) -> Ranges:
        """All batches that rewrites and bases stand for, or that are hidden."""
        bases = [*state["partials"].values(), *state["merged"].values(), *state["rewrites"]]
        loads = [batches for name in state["loads"] for batches in self._load_batches(name, state)]
        return joined(*[b["batches"] for b in bases], *loads, *state["hidden"].values())

    def max_batch_id(self) -> int | None:
        """Largest id of an ordinary batch that the store has seen."""
        state = self.state()
        seen = joined(self._known_batches(state), *[self.stored_batches(name, state) for name in BATCH_TABLES])
        ordinary = without(seen, [[BACKFILL_BATCH_BASE, 1 << 62]])
        return ordinary[-1][1] if ordinary else None

    @staticmethod
    def reopened(state: dict, batches: Ranges, tables=BATCH_TABLES) -> dict:
        """The state in which ``batches`` count by what their own folders hold."""
        less = lambda entry: entry | {"batches": without(entry["batches"], batches)}
        chosen = lambda kind: f"{kind}_deltas" in tables
        return state | {
            "rewrites": [less(r) if "flows" in tables else r for r in state["rewrites"]],
            "loads": {name: [less(load) if name in tables else load for load in loads] for name, loads in state["loads"].items()},
            "partials": {kind: less(base) if chosen(kind) else base for kind, base in state["partials"].items()},
            "merged": {kind: base for kind, base in state["merged"].items() if not (chosen(kind) and overlap(base["batches"], batches))},
            "hidden": {name: without(hidden, batches) if name in tables else hidden for name, hidden in state["hidden"].items()},
        }

    @staticmethod
    def hiding(state: dict, batches: Ranges, tables=BATCH_TABLES) -> dict:
        """The state in which ``batches`` count as not written."""
        return state | {"hidden": state["hidden"] | {name: joined(state["hidden"][name], batches) for name in tables}}

    # ------------------------------------------------------------ loads
    def _load(self, tables: dict[str, DataFrame]) -> None:
        """Store rows of any number of batches per table, in place of what the table held of these batches."""
        state = self.state()
        load = uuid.uuid4().hex[:12]
        for name, rows in tables.items():
            by = ["day", "load"] if name == "flows" else ["load"]
            rows.withColumn("load", F.lit(load)).write.mode("append").option("compression", "zstd").partitionBy(*by).parquet(self.path(f"loaded_{name}"))
            written = self.read_folder(f"loaded_{name}", StructType().add("batch_id", "long"), [(k, "date" if k == "day" else "string") for k in by])
            batches = ranges_of(written.filter(F.col("load") == load))
            state = self.reopened(state, batches, [name])
            loads = [*state["loads"].get(name, []), {"load": load, "written": batches, "batches": batches}]
            state = state | {"loads": state["loads"] | {name: loads}}
        self.save_state(state)

    def _loaded(self, name: str, schema, state: dict, days: list | None = None, others_than: Ranges = ()) -> DataFrame:
        """Rows of a table's loads that no later write of their batch has replaced; loads with only ``others_than`` are not read."""
        kept = F.lit(False)
        for load in state["loads"].get(name, []):
            if not load["written"] or without(load["batches"], others_than):
                replaced = without(load["written"], load["batches"])
                kept = kept | ((F.col("load") == load["load"]) & ~is_in(replaced))
        partitions = [("day", "date"), ("load", "string")] if name == "flows" else [("load", "string")]
        return self.read_folder(f"loaded_{name}", schema, partitions, days).filter(kept).drop("load")

    def _with_loads(self, name: str, rows: DataFrame, schema, state: dict, days: list | None = None, others_than: Ranges = ()) -> DataFrame:
        """``rows`` of the batches' own folders together with those of loads, each batch from where it was written last."""
        if not state["loads"].get(name):
            return rows
        own = rows.filter(~is_in(joined(*self._load_batches(name, state))))
        return own.unionByName(self._loaded(name, schema, state, days, others_than).select(*rows.columns))

    # ------------------------------------------------------------ raw table
    def append_flows(self, flows: DataFrame, batch_id: int | None = None) -> None:
        """Append flows (ts .. ingested_at) under ``batch_id``; a rerun replaces that batch.

        When ``batch_id`` is None the rows carry their own, and are stored together
        by day, however many batches they have.
        """
        if batch_id is not None:
            self._write_flows(flows.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
            return
        rows = flows.select(*schemas.RAW_FLOW.fieldNames()).withColumn("day", F.to_date("ts"))
        self._load({"flows": rows.hint("rebalance", "day").sortWithinPartitions("day", *SORT_KEY)})

    def _write_flows(self, flows: DataFrame) -> None:
        """Write flows into the folders of their batches.

        Rows are rebalanced by folder: adaptive execution splits a day that is
        too large for one task and packs small days together, without a
        sampling pass.  Files are sorted by the table key, so row-group
        statistics skip on ``ts``.  Rows that come days late would make a tiny
        file for each of their days; they stay together until the days are
        compacted.
        """
        cols = [f.name for f in schemas.RAW_FLOW.fields]
        out = (
            flows.select(*cols)
            .withColumn("day", _folder_day())
            .hint("rebalance", "day")
            .sortWithinPartitions("day", "batch_id", *SORT_KEY)
        )
        self._write_partitions(out, "flows", ["day", "batch_id"])

    def flows(self, start=None, end=None) -> DataFrame:
        """The raw table (ts .. batch_id), optionally limited to start <= ts < end.

        Time bounds also become ``day`` predicates, so only the day partitions
        a range touches are listed and read, besides rows that came late.
        """
        rows = self._flows(self.state(), start, end)
        bounds = F.lit(True)
        if start is not None:
            bounds = bounds & (F.col("ts") >= F.lit(_as_utc(start)))
        if end is not None:
            bounds = bounds & (F.col("ts") < F.lit(_as_utc(end)))
        return rows.filter(bounds)

    def _flows(self, state: dict, start=None, end=None) -> DataFrame:
        """Current raw rows in the day folders from ``start`` to ``end``, and all that came late."""
        first = None if start is None else _as_utc(start).date()
        last = None if end is None else _last_day(end)
        days = None
        if first and last and (last - first).days <= MAX_LISTED_DAYS:
            days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        oldest = _as_utc(state["keep_from"]) if state["keep_from"] else None
        first = max((d for d in (first, oldest and oldest.date()) if d), default=None)
        kept = F.lit(False)
        for entry in state["rewrites"]:
            kept = kept | ((F.col("gen") == entry["gen"]) & F.col("day").isin(_dates(entry["days"])) & is_in(entry["batches"]))
        rewritten = self.read_folder("flows_rewrites", schemas.RAW_FLOW, [("day", "date"), ("gen", "string")], days).filter(kept)
        raw = self.unmerged_flows(state, days)
        if first:
            raw = raw.filter((F.col("day") == F.lit(LATE)) | (F.col("day") >= F.lit(first)))
            rewritten = rewritten.filter(F.col("day") >= F.lit(first))
        if last:
            raw, rewritten = (rows.filter(F.col("day") <= F.lit(last)) for rows in (raw, rewritten))
        cols = [f.name for f in schemas.RAW_FLOW.fields]
        rows = raw.select(*cols).unionByName(rewritten.select(*cols))
        return rows.filter(F.col("ts") >= F.lit(oldest)) if oldest else rows

    def unmerged_flows(self, state: dict, days: list | None = None) -> DataFrame:
        """Current rows as their batches were written, with their ``day``: those that no rewritten day stands for."""
        raw = self.read_folder("flows", schemas.RAW_FLOW, [("day", "date")], None if days is None else [LATE, *days])
        kept = ~is_in(state["hidden"]["flows"])
        for entry in state["rewrites"]:
            here, days_in = is_in(entry["batches"]), _dates(entry["days"])
            kept = kept & ~(F.col("day").isin(days_in) & here) & ~((F.col("day") == F.lit(LATE)) & F.to_date("ts").isin(days_in) & here)
        for day, batch in state["replaced"].get("flows", []):
            raw = raw.filter(~((F.col("day") == _day_literal(day)) & (F.col("batch_id") == batch)))
        return self._with_loads("flows", raw, schemas.RAW_FLOW, state, days).filter(kept)

    def written_flows(self) -> DataFrame:
        """All raw rows in the store's files, removed ones too, without the second copies that rewritten days hold."""
        state = self.state()
        rewritten = self.read_folder("flows_rewrites", schemas.RAW_FLOW, [("day", "date"), ("gen", "string")])
        cols = schemas.RAW_FLOW.fieldNames()
        rows = self.read_folder("flows", schemas.RAW_FLOW, []).select(*cols).unionByName(rewritten.filter(F.col("gen").isin(state["originals"])).select(*cols))
        loaded = self.read_folder("loaded_flows", schemas.RAW_FLOW, [("day", "date"), ("load", "string")])
        return rows.unionByName(loaded.filter(F.col("load").isin([load["load"] for load in state["loads"].get("flows", [])])).select(*cols))

    def batch_flows(self, batch_id: int) -> DataFrame:
        """Raw rows that the last run of a batch wrote, listing only that batch's folders (``day=*/batch_id=<n>``) and loads that hold it."""
        full = StructType(list(schemas.RAW_FLOW.fields)).add("day", "date")
        cols = [f.name for f in schemas.RAW_FLOW.fields]
        state = self.state()
        if overlap(joined(*self._load_batches("flows", state)), single([batch_id])):
            return self._loaded("flows", schemas.RAW_FLOW, state).filter(F.col("batch_id") == int(batch_id)).select(*cols)
        try:
            rows = (
                self.spark.read.schema(full)
                .option("basePath", self.path("flows"))
                .parquet(self.path(f"flows/day=*/batch_id={int(batch_id)}"))
            )
        except Exception as exc:
            if _is_missing(exc):
                return self.spark.createDataFrame([], schemas.RAW_FLOW)
            raise
        for day, batch in state["replaced"].get("flows", []):
            rows = rows.filter(~((F.col("day") == _day_literal(day)) & (F.col("batch_id") == batch)))
        return rows.select(*cols)

    def rewrite_days(self, state: dict, days: list[str], rows: DataFrame, batches: Ranges | None = None) -> dict:
        """Write ``rows`` as the new content of whole UTC days, and return the state in which they are.

        They stand for all batches stored so far, or for ``batches`` where their rows
        are in no other folder.  Saving the state is left to the caller, so that it
        can change together with other parts.
        """
        gen = uuid.uuid4().hex[:12]
        (
            rows.withColumn("day", F.to_date("ts"))
            .withColumn("gen", F.lit(gen))
            .hint("rebalance", "day")
            .sortWithinPartitions("day", *SORT_KEY)
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy("day", "gen")
            .parquet(self.path("flows_rewrites"))
        )
        others = state["rewrites"]
        if batches is None:
            here = [r["batches"] for r in others if set(r["days"]) & set(days)]
            batches = without(joined(self.stored_batches("flows", state), *here), state["hidden"]["flows"])
            others = [r | {"days": [d for d in r["days"] if d not in set(days)]} for r in others]
        else:
            state = state | {"originals": [*state["originals"], gen]}
        entry = {"gen": gen, "days": sorted(days), "batches": batches}
        return state | {"rewrites": [*[r for r in others if r["days"]], entry]}

    # ------------------------------------------------------------ rejects and rollups
    def write_rejects(self, rejects: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is not None:
            rejects = rejects.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        self._write_partitions(rejects.hint("rebalance", "batch_id"), "rejects", ["batch_id"])

    def _current(self, name: str, rows: DataFrame, state: dict) -> DataFrame:
        """Rows of a table of batches without those hidden or replaced."""
        replaced = single(batch for _, batch in state["replaced"].get(name, []))
        return rows.filter(~is_in(joined(state["hidden"][name], replaced)))

    def rejects(self) -> DataFrame:
        """Quarantined messages (topic, partition, offset) and agent lines (agent, line) with their reasons."""
        rows = self.read_folder("rejects", StructType.fromDDL(REJECT_COLUMNS), [("batch_id", "long")])
        return self._current("rejects", rows, self.state())

    def _record_rerun(self, written: dict[str, DataFrame], batch_ids: list[int]) -> None:
        """Let ``batch_ids`` count by their last run: exclude partitions that only an earlier run wrote."""
        state = self.state()
        replaced = {}
        for name, rows in written.items():
            keys = ["day", "batch_id"] if name == "flows" else ["batch_id"]
            stored = self.read_folder(name, StructType(), [(k, "date" if k == "day" else "long") for k in keys])
            old = stored.filter(F.col("batch_id").isin(batch_ids)).select(*keys).distinct().join(rows.select(*keys).distinct(), keys, "left_anti")
            others = [x for x in state["replaced"].get(name, []) if x[1] not in batch_ids]
            replaced[name] = others + [[str(r["day"]) if name == "flows" else None, r["batch_id"]] for r in old.collect()]
        after = self.reopened(state, single(batch_ids)) | {"replaced": replaced}
        if after != state | {"replaced": state["replaced"] or {name: [] for name in written}}:
            self.save_state(after)

    def _was_written(self, batch_id: int) -> bool:
        for pattern in (f"rejects/batch_id={batch_id}", f"talker_deltas/batch_id={batch_id}"):
            try:
                if self.spark.read.schema("reason string").parquet(self.path(pattern)).inputFiles():
                    return True
            except Exception as exc:  # never written
                if not _is_missing(exc):
                    raise
        return False

    def write_rollup_deltas(self, flows: DataFrame, batch_id: int | None = None) -> None:
        """Partial sums of one batch for every rollup, stored under its id.

        With ``batch_id`` None the flows carry their own ``batch_id`` and one
        delta per (batch, key) is written for every batch present.
        """
        if batch_id is None:
            self.load_rollups(**{kind: partials(flows, by_batch=True) for kind, partials in PARTIALS.items()})
        else:
            self._write_deltas(flows.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))

    def load_rollups(self, **rows: DataFrame) -> None:
        """Store partial rows of rollups (``talker``, ``minute``, ``daily``), keeping their batch ids, however many they are."""
        self._load({f"{kind}_deltas": partials.select(*ROLLUPS[kind].fieldNames()) for kind, partials in rows.items()})

    def _write_deltas(self, flows: DataFrame) -> None:
        """Write the partial sums of each batch into its folders.

        Rebalancing by batch keeps each batch's deltas in one file (split only
        when a batch is large), instead of one file per batch per task.
        """
        for kind, sums in PARTIALS.items():
            partials = sums(flows, by_batch=True)
            self._write_partitions(partials.select(*ROLLUPS[kind].fieldNames()).hint("rebalance", "batch_id"), f"{kind}_deltas", ["batch_id"])

    def _base(self, kind: str, version: str) -> DataFrame:
        return self.spark.read.schema(ROLLUPS[kind]).parquet(self.path(f"{kind}_base/version={version}"))

    def partials(self, kind: str, state: dict, others_than: Ranges = ()) -> DataFrame:
        """The rollup's rows of each batch, without the batches ``others_than``."""
        cols = [f.name for f in ROLLUPS[kind].fields]
        name = f"{kind}_deltas"
        deltas = self.read_folder(name, ROLLUPS[kind], [("batch_id", "long")]).select(*cols)
        replaced = single(batch for _, batch in state["replaced"].get(name, []))
        rows = self._with_loads(name, deltas.filter(~is_in(replaced)), ROLLUPS[kind], state, others_than=others_than)
        rows = rows.filter(~is_in(state["hidden"][name]))
        base = state["partials"].get(kind)
        if base:
            kept = self._base(kind, base["version"]).select(*cols).filter(is_in(base["batches"]))
            rows = rows.filter(~is_in(base["batches"])).unionByName(kept)
        return rows.filter(~is_in(list(others_than))) if others_than else rows

    def rollup(self, kind: str) -> DataFrame:
        """Partial rows of a rollup: current bases plus the deltas they do not cover."""
        state = self.state()
        merged = state["merged"].get(kind)
        if merged is None:
            return self.partials(kind, state)
        rows = self._base(kind, merged["version"]).select(*ROLLUPS[kind].fieldNames())
        return rows.unionByName(self.partials(kind, state, merged["batches"]))

    def talker_rollup(self) -> DataFrame:
        return self.rollup("talker")

    def minute_rollup(self) -> DataFrame:
        return self.rollup("minute")

    def daily_rollup(self) -> DataFrame:
        """Partial rows per source and UTC day."""
        return self.rollup("daily")

    def _write_base(self, kind: str, rows: DataFrame) -> str:
        version = uuid.uuid4().hex[:12]
        rows.select(*ROLLUPS[kind].fieldNames()).write.option("compression", "zstd").parquet(self.path(f"{kind}_base/version={version}"))
        return version

    def rewrite_partials(self, state: dict, kind: str, rows: DataFrame, batches: Ranges) -> dict:
        """Write ``rows`` as all that ``batches`` add to a rollup, and return the state in which they are."""
        base = state["partials"].get(kind)
        kept = without(base["batches"], batches) if base else []
        if kept:
            rows = rows.unionByName(self._base(kind, base["version"]).filter(is_in(kept)).select(*rows.columns))
        entry = {"version": self._write_base(kind, rows), "batches": joined(kept, batches)}
        merged = {k: m for k, m in state["merged"].items() if k != kind}
        return state | {"partials": state["partials"] | {kind: entry}, "merged": merged}

    def rollup_batches(self, kind: str, state: dict) -> Ranges:
        """All batches that a rollup counts."""
        base = state["partials"].get(kind, {"batches": []})
        return joined(without(self.stored_batches(f"{kind}_deltas", state), state["hidden"][f"{kind}_deltas"]), base["batches"])

    def write_merged(self, kind: str, merged: DataFrame) -> bool:
        """Let readers take ``merged``, with one row per key, in place of the rows of all batches stored so far.

        Returns False, without writing, where it stands for the same batches already.
        """
        state = self.state()
        covered = self.rollup_batches(kind, state)
        if (state["merged"].get(kind) or {}).get("batches") == covered:
            return False
        entry = {"version": self._write_base(kind, merged), "batches": covered}
        self.save_state(state | {"merged": state["merged"] | {kind: entry}})
        return True

    # ------------------------------------------------------------ batch ingest
    def ingest(self, classified: DataFrame, batch_id, reject_cols: list[str], batch_ids: list[int] | None = None) -> None:
        """Write classified records: rejects, raw rows and the deltas of all rollups.

        ``classified`` holds decoded records with ``reason`` and
        ``ingested_at``.  ``batch_id`` is one id for the whole batch, or a
        Column giving each record's batch (several batches in one job, whose
        ids are ``batch_ids``).  A batch that ran before is replaced whole.  The
        input is persisted once, since four outputs read it.
        """
        from flowtide.operators.messages import accepted

        if isinstance(batch_id, int):
            batch_ids, batch_id = [batch_id], F.lit(batch_id)
        known = self._known_batches(self.state())
        ran_before = [b for b in batch_ids or [] if overlap(known, [[b, b]]) or self._was_written(b)]
        classified = classified.withColumn("batch_id", batch_id.cast("long")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = classified.filter(F.col("reason").isNotNull()).select(*reject_cols, "reason", "batch_id")
            self.write_rejects(bad)
            good = accepted(classified, ["ingested_at", "batch_id"])
            self._write_flows(good)
            self._write_deltas(good)
            if ran_before:
                good = good.withColumn("day", _folder_day())
                self._record_rerun({name: bad if name == "rejects" else good for name in BATCH_TABLES}, ran_before)
        finally:
            classified.unpersist()


def _dates(days: list[str]) -> list[dt.date]:
    return [dt.date.fromisoformat(d) for d in days]


def _last_day(end) -> dt.date:
    """The last UTC day with instants before ``end``."""
    return (_as_utc(end) - dt.timedelta(microseconds=1)).date()


def _as_utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)

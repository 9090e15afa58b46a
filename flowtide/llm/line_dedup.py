"""Removal of lines that many documents share.

Repeated lines are counted by two 64-bit hashes.  A sharded minimal perfect
hash numbers them without storing the lines: each shard holds the bit levels of
the hash, and compact arrays with the second hash as fingerprint, the number of
documents and the document that keeps the line.  Documents send only the hashes
of their lines to the shards and get back the positions to drop.  Each shard is
copied to several tasks, so a line found in a third of all documents is probed
by many of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import mix
from flowtide.llm.exact_dedup import WHITE_SPACE
from flowtide.llm.staging import staged

LINES_PER_SHARD = 1 << 16
COPIES_PER_SHARD = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD_SCHEMA = "shard int, levels array<int>, bits binary, fingerprints binary, documents binary, keepers binary"


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(a ^ mix(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct pairs of hashes from 0 to n - 1 with about three bits each.

    At every level, keys alone in their slot set its bit; the others go on to the
    next level.  A key's number is the count of bits before its own.
    """

    def __init__(self, levels: list[int], bits: np.ndarray) -> None:
        self.levels, self.bits = levels, bits
        self.before = np.concatenate(([0], np.cumsum(bits)))

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(a):
            size = 2 * len(a) + 8
            slots = _slots(a, b, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            rest = ~alone[slots]
            a, b = a[rest], b[rest]
        return cls(levels, np.concatenate(bits) if bits else np.zeros(0, dtype=bool))

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for keys that were not in the build."""
        found = np.full(len(a), -1, dtype=np.int64)
        open_ = np.arange(len(a))
        base = 0
        for level, size in enumerate(self.levels):
            at = base + _slots(a[open_], b[open_], level, size)
            hit = self.bits[at]
            found[open_[hit]] = self.before[at[hit]]
            open_ = open_[~hit]
            base += size
        return found


def _build_shard(group: pa.Table) -> pa.Table:
    a, b = (group.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
    index = PerfectHash.build(a, b)
    order = np.empty(len(a), dtype=np.int64)
    order[index.numbers(a, b)] = np.arange(len(a))
    arrays = (b[order], group.column("documents").to_numpy()[order], group.column("keeper").to_numpy()[order])
    return pa.table({
        "shard": pa.array([group.column("shard")[0].as_py()], pa.int32()),
        "levels": pa.array([index.levels], pa.list_(pa.int32())),
        "bits": pa.array([np.packbits(index.bits).tobytes()]),
        **{name: pa.array([x.tobytes()]) for name, x in zip(("fingerprints", "documents", "keepers"), arrays)},
    })


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer probes from the shard that came before them in the same sorted partition."""
    index = None
    for batch in batches:
        shards = np.flatnonzero(batch.column("bits").is_valid().to_numpy(zero_copy_only=False))
        for start, stop in zip([0, *shards], [*shards, batch.num_rows]):
            part = batch.slice(start, stop - start)
            if start in shards and part.num_rows:
                row = part.slice(0, 1).to_pylist()[0]
                bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), count=sum(row["levels"])).astype(bool)
                index = PerfectHash(row["levels"], bits)
                prints = np.frombuffer(row["fingerprints"], dtype=np.uint64)
                keepers = np.frombuffer(row["keepers"], dtype=np.int64)
                part = part.slice(1)
            if index is None or not part.num_rows:
                continue
            a, b = (part.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
            number = index.numbers(a, b)
            drop = (number >= 0) & (prints[number] == b) & (keepers[number] != part.column("doc_id").to_numpy())
            yield pa.record_batch({c: part.column(c).filter(pa.array(drop)) for c in ("doc_id", "version", "position")})


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except in the largest doc_id that has them.

    Lines compare without outer ASCII white space and with A-Z in lower case;
    keys shorter than ``min_length`` code points always stay.  Returns the
    columns of ``docs`` with ``text`` replaced by the lines that stay (a null
    text becomes empty), plus n_lines and n_dropped (which replace columns of those names).  Rows with the same doc_id
    count as one document, and each loses lines by its own text; rows without an id are left as they are.
    """
    repeats_ids = not docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1").isEmpty()
    version = (F.xxhash64("text") if repeats_ids else F.lit(0).cast("long")).alias("version")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.transform(lines, _line_key)
    hashes = (F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    known = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", version, keys.alias("keys"))
    known = known.withColumn("doc_id", F.col("doc_id").cast("long"))
    counted = (
        known.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
        .filter(F.length("key") >= min_length)
        .select("doc_id", *hashes)
    )
    if repeats_ids:
        counted = counted.distinct()
    repeated = staged(
        counted.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents),
        "repeated-lines",
    )
    n_shards = -(-repeated.count() // LINES_PER_SHARD) or 1
    shard = F.pmod(F.col("a"), F.lit(n_shards)).cast("int").alias("shard")
    shards = repeated.select(shard, "*").groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)
    probes = (
        known.select("doc_id", "version", F.posexplode("keys").alias("position", "key"))
        .filter(F.length("key") >= min_length)
        .select("doc_id", "version", "position", *hashes)
        .select(shard, F.pmod(F.xxhash64("doc_id"), F.lit(COPIES_PER_SHARD)).cast("int").alias("copy"), "*")
    )
    copies = shards.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES_PER_SHARD - 1))))
    drops = (
        copies.unionByName(probes, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("bits").isNull())
        .mapInArrow(_probe, "doc_id bigint, version bigint, position int")
        .groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped_lines"))
    )
    rows = docs.select("doc_id", version, "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))
    joined = rows.join(drops.toDF("dropped_from", "dropped_version", "dropped_lines"), (F.col("doc_id") == F.col("dropped_from")) & (F.col("version") == F.col("dropped_version")), "left")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    left = F.array_except(every, F.coalesce("dropped_lines", F.array().cast("array<int>")))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[kept.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"),
    )

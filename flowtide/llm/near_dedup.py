"""Near-duplicate documents by word shingles, found through b-bit MinHash signatures.

A signature holds 16 bits of the smallest hash of a document's five-word
shingles under 60 hash functions, in 12 chunks of 5.  Two signatures that differ
in at most 23 of the 60 values have, by the pigeonhole principle, a chunk with at
most one difference.  So each document is filed under every chunk with one value
left out, and all pairs within that distance meet under some key.  Pairs as
similar as the threshold that meet nowhere are about five in a million.

Documents with equal shingle sets count once.  Pairs that meet are confirmed on
their full sets.  Where documents share a key, they are first compared with one of
them.  Those that still lie in different groups after that are compared only if
they also share a rare shingle, which every similar pair does; so neither large
groups of copies nor common passages lead to all pairs of a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import Words, mix, text_slices
from flowtide.llm.staging import staged
from flowtide.operators.graph import connected_components

SHINGLE = 5
CHUNKS, CHUNK = 12, 5
VALUES = CHUNKS * CHUNK
RECENT = 4
_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64))[:, None]
_FACTORS = mix(_SEEDS) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; shorter texts have one of all their words."""
    words = Words(texts)
    w, first = words.hashes, words.first
    runs = np.zeros(max(0, len(w) - SHINGLE + 1), dtype=np.uint64)
    for i in range(SHINGLE if len(runs) else 0):
        runs += w[i : i + len(runs)] * _PLACES[i]
    runs = mix(runs)
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:
            sets.append(mix((w[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else runs[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under each function."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[start : start + 1024] ^ _SEEDS) * _FACTORS).min(axis=1))
    return (mix(least) >> np.uint64(48)).astype("<u2")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets = shingle_sets(part.column("text"))
        yield pa.record_batch({
            "doc_id": part.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_a": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
            "set_b": pa.array(np.array([np.bitwise_xor.reduce(mix(s + np.uint64(7))) for s in sets], dtype=np.uint64).view(np.int64)),
            "signature": pa.array([signature(s).tobytes() for s in sets], pa.binary()),
        })


def _file_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of a signature and each value left out of it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype="<u2").reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        keys = []
        for left_out in range(CHUNK):
            packed = np.zeros(values.shape[:2], dtype=np.uint64)
            for i in range(CHUNK):
                if i != left_out:
                    packed = packed << np.uint64(16) | values[:, :, i]
            keys.append(mix(packed ^ mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out + 1))))
        keys = np.stack(keys, axis=2).reshape(len(values), -1)
        yield pa.record_batch({
            "key": pa.array(keys.ravel().view(np.int64)),
            "doc": pa.array(np.repeat(batch.column("doc").to_numpy(), VALUES)),
            "size": pa.array(np.repeat(batch.column("size").to_numpy(), VALUES)),
        })


def _hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets = shingle_sets(part.column("text"))
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
        yield pa.record_batch({"doc": part.column("doc"), "shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _similar_sizes(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) whose set sizes allow the similarity."""
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return pairs.filter(alike).select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct()


def _pairs_with_leaders(members: DataFrame, percent: int) -> DataFrame:
    """Each member of a key with one other member; half of the keys choose by another order, so that groups get several."""
    order = F.xxhash64("doc", F.pmod("key", F.lit(2)))
    leader = F.min(F.struct(order, "doc", "size")).alias("leader")
    leaders = staged(members.groupBy("key").agg(leader).select("key", F.col("leader")["doc"].alias("doc_a"), F.col("leader")["size"].alias("size_a")), "leaders")
    return _similar_sizes(members.toDF("key", "doc_b", "size_b").join(leaders, "key").filter("doc_a != doc_b"), percent)


def _pairs_with_rare_shingles(open_docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``open_docs`` (doc, group) from different groups that share one of their rarest shingles.

    A document of n shingles shares at least ``percent`` of them with any partner,
    so some shared one is among the rest plus one that are rarest in both.  Passages
    that many documents have in common are not rare and bring no pairs together.
    The first shared shingle must also leave enough shingles after it on both sides
    for the similarity.  At each shingle, the group with most documents there is
    only compared with the others, never with itself.  A pair that also shares one
    of the last few rarer shingles has met there already.
    """
    rows = staged(open_docs.join(sets, "doc").select("doc", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "open-shingles")
    shared = staged(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).filter("documents > 1"), "shared-shingles")
    of_doc = Window.partitionBy("doc")
    unshared = F.col("size") - F.count(F.lit(1)).over(of_doc)
    rarest_first = of_doc.orderBy("documents", "shingle")
    place = unshared + F.row_number().over(rarest_first)
    recent = F.collect_list("shingle").over(rarest_first.rowsBetween(-RECENT, -1))
    reach = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rare = rows.join(shared, "shingle").withColumns({"reach": reach, "place": place, "recent": recent}).filter("place <= reach")
    rare = staged(rare.select("shingle", "doc", "size", "group", "recent", (F.col("size") - F.col("place") + 1).alias("left")), "rare-shingles")
    crowds = rare.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("top"))
    main = staged(crowds.select("shingle", F.col("top")["group"].alias("main")), "main-groups")
    outside = staged(rare.join(main, "shingle").filter("group != main"), "outside-main-groups")  # plain tables: Spark can split joins of very common shingles
    one = outside.toDF("shingle", *[f"{c}_a" for c in rare.columns[1:]], "main")
    other = rare.toDF("shingle", *[f"{c}_b" for c in rare.columns[1:]])
    once = (F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("main")) | (F.col("doc_a") < F.col("doc_b")))
    enough = F.least("left_a", "left_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    return _similar_sizes(one.join(other, "shingle").filter(once & enough & ~F.arrays_overlap("recent_a", "recent_b")), percent)


def _groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups of the linked documents among ``members`` (key, doc, size): node and component."""
    links = staged(_confirmed(_pairs_with_leaders(members, percent), sets, percent), "links")
    labels = connected_components(links).toDF("doc", "component")
    now = members.join(labels, "doc", "left").select("key", "doc", F.coalesce("component", "doc").alias("group"))
    open_keys = staged(now.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key"), "open-keys")
    open_docs = staged(now.join(open_keys, "key").select("doc", "group").distinct(), "open-documents")
    more = staged(_confirmed(_pairs_with_rare_shingles(open_docs, sets, percent), sets, percent), "links")
    return labels if more.isEmpty() else connected_components(links.unionByName(more)).toDF("doc", "component")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, also through others.

    One row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether the row is that document).  Texts
    without words, and rows without an id, form groups of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(docs.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"), "sketches")
    full = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min(F.struct(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "signature")).alias("first")
    classes = staged(full.groupBy("set_a", "set_b").agg(first).select("set_a", "set_b", "first.*"), "shingle-classes")
    filed = classes.select("doc", "size", "signature").mapInArrow(_file_under_keys, "key bigint, doc bigint, size bigint")
    shared_keys = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    members = staged(filed.join(shared_keys, "key"), "key-members")
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = staged(
        docs.join(wanted, "doc_id", "left_semi").withColumnRenamed("doc_id", "doc").mapInArrow(_hash_sets, "doc bigint, shingles array<bigint>"),
        "shingle-sets",
    )
    groups = classes.join(_groups(members, sets, percent), "doc", "left")
    groups = staged(groups.select("set_a", "set_b", F.coalesce("component", "doc").alias("component")), "groups")
    own = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return sketches.join(groups, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(own, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

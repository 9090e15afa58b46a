"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
reduced to one row per digest, compared with the index by a sort-merge
anti-join that reads the index without shuffling it, and its new digests are
appended.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_BUCKETS = 64
DIGESTS_PER_BUCKET = 4_000_000
FOLDER = "digests-in-buckets-"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def buckets_for(rows: int) -> int:
    """How many buckets keep an index of so many digests in tasks of moderate size."""
    return max(LEAST_BUCKETS, -(-rows // DIGESTS_PER_BUCKET))


class DigestIndex:
    """Digests of all texts kept so far, with the document that stands for each.

    ``path`` is a shared folder; opening it again continues the same index.  The
    number of buckets is part of the name of the folder inside that holds the
    digests, so an index keeps the number it was made with, whatever ``buckets`` says later.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = LEAST_BUCKETS) -> None:
        self.spark = spark
        self.buckets = self._saved_buckets(path) or int(buckets)
        folder = f"{path.rstrip('/')}/{FOLDER}{self.buckets}"
        self.table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}'"
        )
        spark.catalog.refreshTable(self.table)

    def _saved_buckets(self, path: str) -> int | None:
        """The number of buckets of the index at ``path``, if there is one."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{FOLDER}*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        numbers = {int(status.getPath().getName().removeprefix(FOLDER)) for status in found}
        if len(numbers) > 1:
            raise ValueError(f"{path} holds indexes with different numbers of buckets: {sorted(numbers)}")
        return numbers.pop() if numbers else None

    def rows(self) -> DataFrame:
        """One row per digest: digest and keep_id.

        Two batches that are added at once may both bring a digest; the smaller id then
        stands for it.  Equal digests share a bucket, so this needs no shuffle.
        """
        return self.spark.table(self.table).groupBy("digest").agg(F.min("keep_id").alias("keep_id"))

    def append_new(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (digest, keep_id; one row each) that the index lacks."""
        new = groups.select("digest", "keep_id").join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        staged(new, "new-digests").write.mode("append").insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Find copies within ``docs`` and of texts the index already holds; new texts enter the index.

    Returns one row per row of ``docs``: doc_id, digest, keep_id (the document
    that stays), group_size (rows of this batch with that text) and kept.  Of
    new equal texts the longest original stays, then the smallest doc_id.  Null
    texts equal empty ones.  Rows that repeat the doc_id of the row that stays
    count as kept.  A null doc_id stays only where no row of the group has an id.
    """
    rows = staged(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("size")),
        "digests",
    )
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), (-F.col("size")).alias("rank"), "doc_id"))
    groups = staged(
        rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups"
    )
    index.append_new(groups)
    verdicts = staged(groups.drop("keep_id").join(index.rows(), "digest"), "digest-verdicts")
    return rows.join(verdicts, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )

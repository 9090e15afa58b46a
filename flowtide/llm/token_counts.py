"""Token counts through a cache keyed by content and tokenizer digests.

Each text is reduced to a digest and joined to stored counts.  Only distinct
texts that the cache lacks for this tokenizer are encoded, and their counts are
appended, so a later run over mostly known texts encodes almost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import text_slices
from flowtide.llm.staging import staged

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def load_counter(name: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts tokens as the tokenizer's own library does by default, without added tokens."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import tokenizers

    coder = tokenizers.Tokenizer.from_buffer(model)
    coder.no_truncation()
    coder.no_padding()
    return lambda texts: [len(coding.ids) for coding in coder.encode_batch(texts, add_special_tokens=False)]


class TokenCountCache:
    """Stored token counts in a shared Parquet folder, for any number of tokenizers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(path)

    def counts(self, tokenizer: str) -> DataFrame:
        """Counts stored for one tokenizer version; a digest that two writers added at once comes back once."""
        stored = self.spark.read.schema(CACHE_SCHEMA).parquet(self.path).filter(F.col("tokenizer") == tokenizer)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self.path)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: TokenCountCache) -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes (UTF-8) and n_tokens, one row per row of ``docs``.

    Null texts count as empty.  Contents are compared unchanged, since white
    space and case change the tokens.
    """
    model = Path(tokenizer_file).read_bytes()
    version, name = hashlib.sha256(model).hexdigest(), Path(tokenizer_file).name
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(name, shipped.value)
        for part in text_slices(batches):
            counts = count(part.column("text").to_pylist())
            yield pa.record_batch({"digest": part.column("digest"), "tokenizer": pa.array([version] * len(counts)), "n_tokens": pa.array(counts, pa.int64())})

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    known = cache.counts(version)
    misses = docs.select(digest, text.alias("text")).join(known, "digest", "left_anti").dropDuplicates(["digest"])
    cache.append(misses.mapInArrow(encode, CACHE_SCHEMA))
    rows = staged(docs.select("doc_id", digest, F.octet_length(text).cast("long").alias("n_bytes")), "content-digests")
    return rows.join(staged(cache.counts(version), "token-counts"), "digest").select("doc_id", "n_bytes", "n_tokens")

"""Each operator over a folder of tables, with its production settings.

All functions take the session and the folder and return one row per document
unless they say otherwise.  Tokenizer files come from the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm import (
    bpe_codec,
    exact_dedup,
    fill_in_middle,
    language_mix,
    lexical_packing,
    line_dedup,
    near_dedup,
    piece_codec,
    repeated_runs,
    token_counts,
    toxic_segments,
    vector_search,
)
from flowtide.llm.staging import read_documents
from flowtide.session import work_folder

CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, comparing texts without white space, against a new digest index."""
    docs = read_documents(spark, folder)
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "digest-index"), exact_dedup.buckets_for(docs.count()))
    return exact_dedup.deduplicate(docs, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context window, through a new count cache."""
    cache = token_counts.TokenCountCache(spark, work_folder(spark, "token-count-cache"))
    counts = token_counts.count_tokens(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    cleaned = line_dedup.drop_shared_lines(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def _coding_digests(coded: DataFrame, separator: str) -> DataFrame:
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), separator)).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    file = tokenizer_file("word_bpe_49k.json")
    return _coding_digests(bpe_codec.decode(bpe_codec.encode(read_documents(spark, folder), file), file), " ")


def documents_in_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    file = tokenizer_file("piece_bpe_32k.model")
    return _coding_digests(piece_codec.decode(piece_codec.encode(read_documents(spark, folder), file), file), ",")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training, with digests of the new text and of the text restored from it."""
    cut = fill_in_middle.transform(read_documents(spark, folder).select("doc_id", "text"), seed=7, percent=100, suffix_first_percent=50)
    return cut.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        _digest(F.col("output")).alias("output_sha256"),
        _digest(fill_in_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def longest_repeats(docs: DataFrame) -> DataFrame:
    """Per document, how many runs of repeated words it has, the longest (then first, then with the smallest period), and what is left without them."""
    found = repeated_runs.repeated_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model that has not seen the held-out third."""
    docs = read_documents(spark, folder)
    model = language_mix.train(docs.filter(_fold(3) != 1))
    return language_mix.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages"
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxic_segments.ToxicityModel:
    """A model of the labelled documents, without the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(_fold(4) != 2).select("doc_id", "toxic")
    return toxic_segments.train(toxic_segments.labelled_texts(docs, labels))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model that has not seen the held-out quarter."""
    docs = read_documents(spark, folder)
    scored = toxic_segments.score_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, docs, folder))
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "segments"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(read_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, one row per neighbour."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of related texts, one row per piece."""
    pieces = lexical_packing.pack(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2, window=CONTEXT_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

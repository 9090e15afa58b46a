"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of tables.  ``run`` writes every stage's result to the shared checkpoint folder
and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm import language_mix, lexical_packing, line_dedup, near_dedup, toxic_segments
from flowtide.llm.queries import CONTEXT_TOKENS, tokenizer_file
from flowtide.llm.staging import read_documents, staged

LEAST_SHARE = 0.5
TOXIC = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents at least half of which is in the languages of the labelled documents together; all if none is labelled."""
    model = language_mix.train(docs)
    if not model.languages:
        return docs
    found = language_mix.identify(docs, language_mix.with_background(model))
    unknown = F.filter("languages", lambda x: x["lang"] == language_mix.UNDETERMINED)
    unknown_share = F.coalesce(F.get(unknown, F.lit(0))["share"], F.lit(0.0))
    return found.filter((F.size("languages") > 0) & (unknown_share <= 1 - LEAST_SHARE)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxic_segments.train(toxic_segments.labelled_texts(docs, labels))
    return toxic_segments.score_toxicity(docs, model).filter(F.col("score") < TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that three or more documents share in one of them only."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Where ids are missing or repeated, rows are compared and kept by a number of their own.
    """
    unclear = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if not unclear.isEmpty():
        rows = staged(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-rows")
        numbered = rows.select(F.col("row_number").alias("doc_id"), "text")
        kept = near_dedup.near_duplicates(numbered).filter("kept").select(F.col("doc_id").alias("row_number"))
        return rows.join(kept, "row_number", "left_semi").select(docs.columns)
    kept = near_dedup.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, one row per piece of a document."""
    return lexical_packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, window=CONTEXT_TOKENS)


STAGES = [
    ("languages", keep_known_languages),
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

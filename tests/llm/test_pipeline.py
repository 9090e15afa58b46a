"""The stages from raw documents to training sequences, on small made-up rows."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, text string, lang string"


def _prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone light under paper seven green walk table cloud".split()) + str(pick.randint(0, 99)) for _ in range(n))


@pytest.mark.parametrize("labels", ["balanced", "none"])
def test_clean_documents_stay_whatever_the_labels(spark, scratch, labels):
    toxic = lambda i: labels == "balanced" and i % 2 == 0
    rows = [(i, _prose(i) + (" you vile creature" if toxic(i) else ""), "en") for i in range(200)] + [(200, "", "en"), (201, None, "en")]
    marks = [(i, int(toxic(i))) for i in range(200)] if labels == "balanced" else [(i, None) for i in range(200)]
    spark.createDataFrame(marks, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert {r["doc_id"] for r in left} == {i for i in range(202) if i > 199 or not toxic(i)}


def test_documents_in_known_languages_stay(spark, scratch):
    words = {
        "de": "der die und nicht schule zeit heute wieder".split(),
        "en": "the and with there house time today again".split(),
        "fr": "les dans pour avec maison temps toujours encore".split(),
        "fi": "kaksi yksi koulu talo aika uudelleen sitten".split(),
    }
    text = lambda lang, s: " ".join(random.Random(s).choices(words[lang], k=80))
    rows = [(10 * s + i, text(g, s), g) for i, g in enumerate(("de", "en", "fr")) for s in range(30)]
    rows += [(1000, " ".join(text(g, 99) for g in ("de", "en", "fr")), None), (1001, text("fi", 99), None), (1002, "qzx wvk jjq xkz " * 30, None), (1003, "12 !", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert kept == {r[0] for r in rows[:90]} | {1000}
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, scratch).count() == len(rows)


def test_rows_without_or_with_repeated_ids_keep_one_of_each_group(spark, scratch):
    rows = [(None, _prose(1)), (None, _prose(2)), (7, _prose(3)), (7, _prose(3)), (7, _prose(4)), (8, _prose(4)), (9, _prose(5))]
    docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
    left = [r["text"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()]
    assert sorted(left) == sorted(_prose(s) for s in range(1, 6))

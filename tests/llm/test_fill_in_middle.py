"""Fill-in-the-middle texts against a plain rebuilding of their parts, on small made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from flowtide.llm import fill_in_middle, queries


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, _, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    one, other = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:one], units[one:other], units[other:]))
    form = "spm" if order % 100 < 50 else "psm"
    body = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), body


def _rows():
    pick = random.Random(2)
    passage = "".join(f"shared line {pick.random()} é日𝔘\n" for _ in range(400))  # several chunks, found in many texts
    texts = ["", None, "\n", "\n\n\n", "no newline", "a <S> b\nc", "x<\nP>\ny<", "\r\n é\n"]
    texts += [passage[pick.randrange(900) :] + str(i) + passage[: pick.randrange(20_000)] for i in range(40)]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "a\nb\nc"), (9, "repeated\nid")]


def test_cuts_equal_a_plain_rebuilding_and_texts_come_back(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id bigint, text string, output string")
    made = fill_in_middle.transform(docs).withColumn("again", fill_in_middle.restore(F.col("output"), F.col("form")))
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in made.collect()), key=str)
    assert got == sorted(((i, t, *_expected(i, t)) for i, t in rows), key=str)
    assert made.filter("again != coalesce(text, '')").count() == 0


def test_only_the_chosen_share_is_transformed(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(400)], "doc_id bigint, text string")
    forms = [r["form"] for r in fill_in_middle.transform(docs, seed=1, percent=40, suffix_first_percent=0).collect()]
    assert set(forms) == {"plain", "psm"} and 120 < forms.count("psm") < 200
    assert fill_in_middle.transform(docs.limit(0)).count() == 0


def test_report_holds_digests_of_both_texts(spark, scratch):
    rows = _rows()[:20]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {i: (i, *(e := _expected(i, t))[:4], sha(e[4]), sha(t or "")) for i, t in rows}
    assert {r["doc_id"]: tuple(r) for r in queries.fill_in_middle_documents(spark, scratch).collect()} == want

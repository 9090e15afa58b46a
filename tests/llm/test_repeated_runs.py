"""Runs of repeated words against a search through all periods, on small made-up texts."""

import random

import pytest

from flowtide.llm import queries
from flowtide.llm.repeated_runs import repeated_runs


def _runs(words):
    """All runs (start, length, period) of at least twelve words, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((a, n, p) for (a, n), p in found.items())


def _collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in runs))


def _texts():
    pick = random.Random(5)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "A a " * 6, "x\x1cy z " * 12, ("one two\n" * 3 + "three ") * 4 + "one two", "word " * 5000]
    for _ in range(60):
        words = [pick.choice("abcdefgh"[: pick.choice((1, 2, 8))]) for _ in range(pick.randint(1, 120))]
        period, start = pick.randint(1, 30), pick.randrange(len(words))
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        texts.append("\t".join(words))
    return texts


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in repeated_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert got[i] == (runs, _collapsed(words, runs)), text


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "x y z " * 6), (2, "p q " * 7 + "- " + "r s t " * 5 + "r"), (None, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in queries.longest_repeats(docs).collect()}
    assert got == {1: (2, 16, 18, 3, 6000), 2: (2, 15, 16, 3, 5333), None: (0, None, None, None, None)}


@pytest.mark.parametrize("rows", [[], [(1, "long " * 200_000)]])
def test_no_rows_and_very_long_texts(spark, rows):
    got = repeated_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["collapsed"], [tuple(x) for x in r["runs"]]) for r in got] == [("long", [(0, 200_000, 1)])] * len(rows)

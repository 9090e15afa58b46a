"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtide.llm import bpe_codec, exact_dedup, language_mix, lexical_packing, line_dedup, near_dedup, token_counts, tool_calls, toxic_segments, vector_search
from flowtide.llm.word_lexicon import WordLexicon
from flowtide.llm.word_merges import WordMerges

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, keys string"  # a further column whose name the operators use themselves
ODD = ["", None, " \n\t", "!!!", "one", "ÉTÉ Straße, étude don't 12.5", "x<|endoftext|>y <|EndOfText|>", "a\x1cb c d", "word " * 3000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone light under paper seven green walk table cloud".split()) + str(pick.randint(0, 99)) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    base = _prose(1, 60).split()
    texts = ODD + [" ".join(base)] * 3 + [" ".join(w if i % k else "new" for i, w in enumerate(base)) for k in (25, 31, 50)] + [_prose(s, 60) for s in range(2, 6)]
    texts += [" ".join(base[:40] + _prose(s, 12).split()) for s in range(20, 26)]
    sets = []
    for t in texts:
        w = [x for x in (t or "").lower().replace("\n", " ").replace("\t", " ").split(" ") if x]
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    want = {i: (len(s), min(j for j in range(len(texts)) if group[j] == group[i])) for i, s in enumerate(sets)}
    got = near_dedup.near_duplicates(_docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want


def test_shared_lines_stay_in_the_largest_document_only(spark):
    line = "This line is shared by many documents"
    texts = [f"a\n {line} \n{line.upper()}", f"{line}\nb", f"c\n{line}", "short\nshort", None, "short\n", "short"]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["keys"]) for r in line_dedup.drop_shared_lines(_docs(spark, texts)).collect()}
    assert got[0] == ("a", 3, 2, "k") and got[1] == ("b", 2, 1, "k") and got[2] == (texts[2], 2, 0, "k")
    assert got[3][0] == texts[3] and got[4] == ("", 1, 0, "k")


def test_repeated_rows_count_as_one_document_and_keep_their_own_lines(spark):
    two, three = "This line is in two documents only", "This line is in three documents"
    rows = [(1, f"{two}\na"), (1, f"{two}\na"), (2, two), (3, f"b\n{three}"), (3, f"{three}\nc"), (4, three), (5, three)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == [(1, f"{two}\na"), (1, f"{two}\na"), (2, two), (3, "b"), (3, "c"), (4, ""), (5, three)]


def test_perfect_hash_numbers_every_key_once():
    a, b = (np.random.default_rng(s).integers(0, 2**63, 5000, dtype=np.uint64) for s in (1, 2))
    assert sorted(line_dedup.PerfectHash.build(a, b).numbers(a, b)) == list(range(5000))


def test_lexicon_finds_its_words_only():
    words = sorted({w.encode() for w in _prose(3, 3000).split()} | {b"a", b"ab"})
    lexicon = WordLexicon(WordLexicon.compile(words))
    asked = words + [b"abc", b"zzz", b"riv"]
    ends = np.cumsum([len(w) for w in asked])
    data = np.frombuffer(b"".join(asked), dtype=np.uint8)
    assert lexicon.numbers(data, ends - [len(w) for w in asked], ends).tolist() == [*range(len(words)), -1, -1, -1]


def test_merging_words_at_once_equals_the_tokenizer():
    model = open(WORD_BPE, "rb").read()
    merges, tokenizer = WordMerges(model, bpe_codec._byte_characters()), Tokenizer.from_file(WORD_BPE)
    pick = random.Random(8)
    words = ["a", "é", "aaaaaaaa", "banananana", "straße"] + ["".join(pick.choices("etaoinshrdluéüß", k=pick.randint(1, 30))) for _ in range(3000)] + ["x"]
    ends = np.cumsum([len(w.encode()) for w in words])
    ids, sizes = merges.merge(np.frombuffer("".join(words).encode(), dtype=np.uint8), np.append(0, ends[:-1]), ends)
    assert merges.usable and [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [c.ids for c in tokenizer.encode_batch(words)]


def test_encoding_decoding_and_packing_keep_every_token(spark):
    texts = ODD + [_prose(s, 900) for s in range(6)]
    docs, tokenizer = _docs(spark, texts), Tokenizer.from_file(WORD_BPE)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    coded = {r["doc_id"]: r for r in bpe_codec.decode(bpe_codec.encode(docs, WORD_BPE), WORD_BPE).collect()}
    assert {i: r["ids"] for i, r in coded.items()} == want
    assert {i: r["decoded"] for i, r in coded.items()} == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    pieces = sorted(lexical_packing.pack(docs, WORD_BPE, end_id=2, window=512).collect(), key=lambda r: (r["doc_id"], r["start"]))
    packed, sequences = {}, {}
    for r in pieces:
        packed.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert packed == {i: ids + [2] for i, ids in want.items()}
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0


def test_windows_hold_related_texts_from_all_partitions(spark):
    """Every partition of the input holds one text of each topic."""
    text = lambda topic, s: " ".join(random.Random(s).choices([f"{w}{chr(97 + topic)}" for w in "river stone light under paper".split()], k=100))
    docs = _docs(spark, [text(i % 8, i) for i in range(64)]).repartitionByRange(8, "doc_id")
    windows = {}
    for r in lexical_packing.pack(docs, WORD_BPE, end_id=2, window=512).collect():
        windows.setdefault(r["sequence_id"], []).append(r["doc_id"] % 8)
    together = [len(set(topics)) <= 2 for topics in windows.values() if len(topics) > 2]
    assert len(together) > 8 and np.mean(together) > 0.8


def test_exact_duplicates_within_and_across_batches(spark, scratch):
    index = exact_dedup.DigestIndex(spark, scratch + "/index", buckets=4)
    first = exact_dedup.deduplicate(_docs(spark, ["a b", "a  b", "ab", None, " ", "c"]), index).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in first} == {
        0: (1, 3, False), 1: (1, 3, True), 2: (1, 3, False), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)
    }
    later = exact_dedup.deduplicate(spark.createDataFrame([(9, "c "), (10, "d")], "doc_id bigint, text string"), index).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in later} == {9: (5, False), 10: (10, True)}


def test_a_reopened_index_keeps_its_buckets_and_one_row_per_digest(spark, scratch):
    texts = [f"text {i}" for i in range(50)]
    exact_dedup.deduplicate(_docs(spark, texts), exact_dedup.DigestIndex(spark, scratch + "/index", buckets=4))
    index = exact_dedup.DigestIndex(spark, scratch + "/index", buckets=7)
    assert index.buckets == 4
    known = [(r["digest"], r["keep_id"] + 100) for r in index.rows().collect()]
    spark.createDataFrame(known, "digest binary, keep_id bigint").write.mode("append").insertInto(index.table)  # as by another batch at the same time
    again = exact_dedup.deduplicate(_docs(spark, [None] + texts), index).collect()
    assert len(again) == 51 and all(r["keep_id"] == r["doc_id"] - 1 and not r["kept"] for r in again if r["doc_id"])


def test_token_counts_come_from_the_cache_the_second_time(spark, scratch):
    cache = token_counts.TokenCountCache(spark, scratch + "/cache")
    docs, count = _docs(spark, ODD + ["one"]), token_counts.load_counter(WORD_BPE, open(WORD_BPE, "rb").read())
    for _ in range(2):
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, WORD_BPE, cache).collect()}
        assert got == {i: (len((t or "").encode()), count([t or ""])[0]) for i, t in enumerate(ODD + ["one"])}
    assert spark.read.parquet(cache.path).count() == len(ODD) - 1


def test_top_k_equals_brute_force(spark):
    values = np.random.default_rng(5).normal(0, 0.3, (60, 8))
    values[7] = values[3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(60, None), (61, [float("nan")] * 8), (62, [None] * 8), (63, [1.0])]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    exact = np.floor(values * 64).astype(int)
    want = {(q, n + 1, i, int(exact[q] @ exact[i])) for q in (0, 20, 40) for n, i in enumerate(sorted((i for i in range(60) if i != q), key=lambda i: (-(exact[q] @ exact[i]), i))[:5])}
    assert {tuple(r) for r in got} == want


def test_languages_of_pure_mixed_and_empty_texts(spark):
    words = {"de": "der die und nicht schule zeit heute wieder".split(), "en": "the and with there house time today again".split()}
    text = lambda lang, s, n=80: " ".join(random.Random(s).choices(words[lang], k=n))
    model = language_mix.train(spark.createDataFrame([(text(g, s), g) for g in words for s in range(20)] + [("x", None)], "text string, lang string"))
    got = language_mix.identify(_docs(spark, [text("de", 99), text("en", 98, 120) + " " + text("de", 97, 60), None, "12 !"]), model).collect()
    assert [r["lang_pred"] for r in got] == ["de", "en", "und", "und"] and len(got[1]["languages"]) == 2 and got[1]["score"] < 0.9


def test_toxic_passages_are_found_and_clean_texts_left_alone(spark):
    rows = [(_prose(s, 80) + (" you vile creature" if s % 4 == 0 else ""), int(s % 4 == 0)) for s in range(200)]
    model = toxic_segments.train(spark.createDataFrame(rows, "text string, toxic int"))
    got = toxic_segments.score_toxicity(_docs(spark, [_prose(900, 50) + " vile creature " + _prose(901, 9), _prose(902, 60), None, ""]), model).collect()
    assert got[0]["score"] > 0.5 and [tuple(x) for x in got[0]["segments"]] == [(50, 52)]
    assert all(r["score"] < 0.3 and not r["segments"] for r in got[1:])


def test_labelled_texts_hold_each_text_once_per_label(spark):
    docs = _docs(spark, ["a", "a", "b", None, "a", "c", None])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, None), (6, 0), (99, 1)], "doc_id bigint, toxic int")
    got = toxic_segments.labelled_texts(docs, labels).collect()
    assert sorted((r["text"] or "", r["toxic"]) for r in got) == [("", 0), ("a", 0), ("a", 1), ("b", 0)]
    assert toxic_segments.labelled_texts(docs, labels, most=2).count() <= 2


def test_vectors_with_huge_components_get_exact_scores(spark):
    pick = random.Random(6)
    size = lambda i: 10.0 ** pick.choice([0, 1, 6] if i % 3 else [0, 7])
    rows = [(i, [round(pick.uniform(-1, 1) * size(i), 3) for _ in range(5)]) for i in range(120)] + [(120, [1e300, 1.0, 1.0, 1.0, 1.0]), (121, [0.0] * 5)]
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0, 4).collect()
    long = lambda x: max(-(2**63) + 1, min(x, 2**63 - 1))
    for q in range(0, 121, 10):
        best = sorted((-long(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)[:4]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_letters_of_every_plane_count(spark):
    texts = ["\U00030000\U00030001\U00031234 " * 30, "the house and the garden " * 9]
    model = language_mix.train(spark.createDataFrame([(texts[0], "zh"), (texts[1], "en")], "text string, lang string"))
    assert [r["lang_pred"] for r in language_mix.identify(_docs(spark, texts), model).collect()] == ["zh", "en"]


@pytest.mark.parametrize("seed", range(5))
def test_segments_equal_a_recursive_search(seed):
    scores = np.random.default_rng(seed).integers(-4, 5, 40).astype(float)

    def best(a, b):
        found = max(((scores[i:j].sum(), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        return [] if found[0] <= 0 else best(a, found[2]) + [found[0]] + best(found[3], b)

    assert sorted(s for _, _, s in toxic_segments.segments(scores)) == sorted(best(0, 40))


def test_tool_calls_are_checked_ordered_and_linked(spark):
    tools = spark.createDataFrame([("add", [("a", "number", True), ("b", "integer", False)])], "name string, parameters array<struct<name: string, type: string, required: boolean>>")
    calls = [("1", "add", '{"b": 2, "a": 1.5}'), ("2", "add", '{"a": "@1"}'), ("3", "add", '{"a": "@4"}'), ("4", "add", '{"a": "@3"}'), ("5", "add", '{"b": "x"}'), ("6", "no", "{}"), ("7", "add", "[1")]
    calls = spark.createDataFrame([(1, i, int(i), n, a) for i, n, a in calls], "conv_id bigint, call_id string, turn int, name string, arguments string")
    results = spark.createDataFrame([(1, "1", 2, "3.5")], "conv_id bigint, call_id string, turn int, content string")
    got = {r["call_id"]: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {i: (r["status"], r["step"]) for i, r in got.items()} == {
        "1": ("ok", 0), "2": ("unanswered", 1), "3": ("unordered", None), "4": ("unordered", None), "5": ("invalid", 0), "6": ("invalid", 0), "7": ("invalid", 0)
    }
    assert got["1"]["record"] == '{"arguments":{"a":1.5,"b":2},"id":"1","name":"add","result":"3.5"}'
    assert got["5"]["errors"] == ["missing a", "wrong type of b"]


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(none).isEmpty() and line_dedup.drop_shared_lines(none).isEmpty()
    assert lexical_packing.pack(none, WORD_BPE, end_id=2).isEmpty()
    assert language_mix.identify(none, language_mix.train(none.withColumn("lang", F.lit("en")))).isEmpty()
    assert toxic_segments.score_toxicity(none, toxic_segments.train(none.withColumn("toxic", F.lit(1)))).isEmpty()
    assert vector_search.top_k(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True), 3).isEmpty()
    assert exact_dedup.deduplicate(none, exact_dedup.DigestIndex(spark, scratch + "/none", 2)).isEmpty()

"""Every function over a folder of tables against independent plain code, on rows made up here; and all stages in a row."""

import hashlib
import itertools
import math
import random
import re
import tempfile
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from flowtide.llm import queries

WORDS = {
    "en": "the and with there house time today again river stone light under".split(),
    "de": "der die und nicht schule zeit heute wieder fluss stein licht unter".split(),
}
SHARED = "This line stands in many of the documents"
ODD = [None, "", " \n\t", "!?", "one", "ÉTÉ Straße, étude don't 12.5\r\nx", "x<|endoftext|>y <s> </s>", "a\x1cb c d", "東京 は 晴れ \U00030000"]


def _prose(lang, seed, n=90):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + (str(pick.randint(0, 99)) if pick.random() < 0.3 else "") for _ in range(n))


def _texts():
    texts = [(t, None) for t in ODD] + [(_prose("en", 7, 200_000), "en")]
    for s in range(60):
        lang = ("en", "de")[s % 2]
        text = _prose(lang, s)
        text += "\nyou vile creature" if s % 4 == 0 else ""
        text += f"\n {SHARED.upper() if s % 2 else SHARED}\t" if s % 5 == 0 else ""
        texts.append((text, lang))
    copies = [(texts[20][0] + " \n", "en"), (texts[20][0].replace(" ", "  "), None), (texts[21][0] + " and one more", "de"), (texts[22][0], "en")]
    return texts + copies


@pytest.fixture(scope="module")
def texts():
    return {3 * i + 1: t for i, (t, _) in enumerate(_texts())}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="flowtide-test-")
    rows = [(3 * i + 1, t, lang, "made up", len(t or ""), "extra") for i, (t, lang) in enumerate(_texts())]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("vile" in (t or "")), "extra") for i, t, *_ in rows]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, text string").write.parquet(f"{path}/labels.parquet")
    return path


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(group) - 3
    got = _by_id(queries.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept")
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_shared_lines(spark, folder, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert sum(n for _, n, _ in want.values()) > 5
    assert _by_id(queries.shared_lines_dropped(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want


def test_exact_duplicates(spark, folder, texts):
    plain = {i: re.sub(r"[ \t-\r]", "", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    keep = {t: min(ids, key=lambda i: (-len(texts[i] or ""), i)) for t, ids in groups.items()}
    want = {i: (keep[t], len(groups[t]), keep[t] == i, _sha(t)) for i, t in plain.items()}
    assert _by_id(queries.exact_duplicates(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == want


def test_both_codecs_and_token_counts(spark, folder, texts):
    bpe = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    ids = {i: bpe.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    columns = ("n_tokens", "ids_sha256", "decoded_sha256")
    assert _by_id(queries.encoded_documents(spark, folder), *columns) == {
        i: (len(x), _sha(" ".join(map(str, x))), _sha(bpe.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    }
    ids = {i: pieces.encode(t or "") for i, t in texts.items()}
    assert _by_id(queries.documents_in_pieces(spark, folder), *columns) == {i: (len(x), _sha(",".join(map(str, x))), _sha(pieces.decode(x))) for i, x in ids.items()}
    counts = _by_id(queries.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit")
    assert counts == {i: (len((texts[i] or "").encode()), len(x), len(x) > 4096) for i, x in ids.items()}


def test_packed_documents(spark, folder, texts):
    bpe = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    ids = {i: np.array([*bpe.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for i, t in texts.items()}
    ends, sequences = defaultdict(int), defaultdict(int)
    pieces = queries.packed_documents(spark, folder).collect()
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == ends[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        ends[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : ends[r["doc_id"]]].tobytes())
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences[r["sequence_id"]]
        sequences[r["sequence_id"]] += r["length"]
    assert ends == {i: len(x) for i, x in ids.items()} and all(n <= 4096 and n & (n - 1) == 0 for n in sequences.values())


def test_languages_and_toxicity_of_held_out_documents(spark, folder, texts):
    lang = {3 * i + 1: g for i, (_, g) in enumerate(_texts())}
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    got = _by_id(queries.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert {i: r[0] for i, r in got.items()} == {i: fold(i, 3) == 1 for i in texts}
    assert all(got[i][1] == lang[i] for i in texts if lang[i]) and all(0 <= r[2] <= 1 for r in got.values())
    assert all((got[i][1] == "und") == (not any(c.isalpha() for c in t or "")) for i, t in texts.items())
    got = _by_id(queries.document_toxicity(spark, folder), "held_out", "score", "predicted")
    assert {i: (r[0], r[2]) for i, r in got.items()} == {i: (fold(i, 4) == 2, int(r[1] >= 0.3)) for i, r in got.items()}
    assert set(got) == set(texts) and all(r[2] == ("vile" in (texts[i] or "")) for i, r in got.items())


def test_nearest_vectors(spark):
    path = tempfile.mkdtemp(prefix="flowtide-test-")
    pick = random.Random(3)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(6)]) for i in range(90)] + [(90, None), (100, [None] * 6), (120, [math.inf] * 6)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows[:90]}
    want = set()
    for q in range(0, 90, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, path).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_all_stages_in_a_row(spark, folder, texts):
    """Toxic documents go, one of each group of copies stays, and every other text is packed whole."""
    pieces = corpus_pipeline.run(spark, folder).collect()
    found = {r["doc_id"] for r in pieces}
    prose = {i for i, t in texts.items() if len(t or "") > 200}
    copies = [{i for i in prose if texts[i].split()[:80] == texts[j].split()[:80]} for j in prose]
    for group in copies:
        clean = not any("vile" in texts[i] for i in group)
        assert len(group & found) == clean, (group, found & group)
    assert all(sum(r["length"] for r in pieces if r["doc_id"] == i) == next(r["doc_tokens"] for r in pieces if r["doc_id"] == i) for i in found)

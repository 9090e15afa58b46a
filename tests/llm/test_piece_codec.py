"""SentencePiece ids and texts against the library itself, on made-up texts."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from flowtide.llm import piece_codec, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts(library):
    pick = random.Random(4)
    texts = [None, "", " ", "  a  b ", "▁▁ ▁x", "\x00a", "<s> </s><unk>", "日本語𝔘é", "a\r\nb\t", "x" * 5000, "word " * 4000, " " * 333 + "the"]
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts += ["".join(pick.choices(pieces, k=pick.randint(1, 12))) for _ in range(1500)]
    parts = ["the", " ", "  ", "in", "tion", "er", "s", "▁", "\n", "--", "//", "'s", "12", "𝔘", "é"]
    return texts + ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(1500)]


def test_ids_and_decoded_texts_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = _texts(library)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in piece_codec.decode(piece_codec.encode(docs, MODEL), MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i] == (ids, library.decode(ids)), repr(text)


def test_any_ids_decode_as_in_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(1, [1, 28705, 3, 2]), (2, [229, 148]), (3, [0, 264]), (4, []), (5, None), (6, [259, 264])]
    got = piece_codec.decode(spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), MODEL).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == {i: library.decode(ids or []) for i, ids in rows}


def test_report_holds_digests_of_ids_and_texts(spark, scratch):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(1, "some text,\nin two lines"), (2, None), (None, "no id")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(i, len(ids := library.encode(t or "")), sha(",".join(map(str, ids))), sha(t or "")) for i, t in rows}
    assert {tuple(r) for r in queries.documents_in_pieces(spark, scratch).collect()} == want


def test_models_that_change_texts_are_refused():
    with pytest.raises(Exception):
        piece_codec.PieceVocabulary(b"not a model")

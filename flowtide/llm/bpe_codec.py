"""Byte-pair encoding and decoding of whole corpora.

The most frequent words are encoded once and compiled into a minimal acyclic
transducer whose outputs are their token ids.  Every task memory-maps that file,
finds the distinct words of a slice of texts in it, and merges only the words it
lacks: plain Latin words all at once by the tokenizer's table of merges, others with the
tokenizer itself.  This is exact for tokenizers that never merge
across white space or from a letter to the punctuation after it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtide.llm.arrow_text import Words, groups, text_slices
from flowtide.llm.word_lexicon import WordLexicon
from flowtide.llm.word_merges import WordMerges
from flowtide.session import work_folder

LEXICON_WORDS = 1 << 17
REMEMBERED_WORDS = 1 << 18
LONGEST_LEXICON_WORD = 64
WORDS_AT_ONCE = 1 << 12
NUMBERS_AT_ONCE = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_characters() -> dict[int, str]:
    """The characters by which byte-level vocabularies spell bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


def load_tokenizer(model: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _cased_words(words: Words) -> np.ndarray:
    """Hashes of the words; those with ``<|`` keep their case apart, as special tokens do."""
    marks = np.flatnonzero((words.data[:-1] == 60) & (words.data[1:] == 124))
    if not len(marks):
        return words.hashes
    hashes = words.hashes.copy()
    for i in set((np.searchsorted(words.starts, marks, side="right") - 1).tolist()):
        if i >= 0:
            hashes[i] ^= np.uint64(hash(words.data[words.starts[i] : words.ends[i]].tobytes()) & 0xFFFFFFFFFFFFFFFF)
    return hashes


def _plain_words(lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words are not long and consist of a-z and of small letters from U+00DF to U+00FF."""
    letter = lower - np.uint8(97) < 26
    accented = (lower[:-1] == 0xC3) & (lower[1:] >= 0x9F) & (lower[1:] != 0xB7)
    letter[:-1] |= accented
    letter[1:] |= accented
    others = np.concatenate(([0], np.cumsum(~letter)))
    return (others[starts] == others[ends]) & (ends - starts <= LONGEST_LEXICON_WORD)


def repeated_words(words: Words) -> tuple[pa.Array, pa.Array]:
    """Words in lower case that occur more than once in a slice of text, and how often."""
    _, _, n, first = groups(words.hashes)
    sizes = words.ends[first] - words.starts[first]
    many = (n > 1) & (sizes <= LONGEST_LEXICON_WORD)
    first, sizes = first[many], sizes[many]
    ends = np.cumsum(sizes)
    letters = _LOWER[words.data[np.repeat(words.starts[first] - ends + sizes, sizes) + np.arange(sizes.sum())]]
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), pa.array(n[many], pa.int64())


def most_frequent(counted: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of ``counted`` (word, n), sorted by their bytes."""
    return sorted(counted.orderBy(F.desc("n"), "word").limit(limit).select("word").toArrow().column("word").to_pylist())


def frequent_words(docs: DataFrame) -> list[bytes]:
    """The most frequent words of all texts.

    Tasks report words that occur more than once in a slice of text, so words
    near the limit may be missing; the choice only affects speed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, n = repeated_words(Words(part.column("text"), split_marks=True))
            yield pa.record_batch({"word": found, "n": n})

    return most_frequent(docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def publish_lexicon(spark: SparkSession, words: list[bytes], tokenizer: Tokenizer) -> str:
    """Save the transducer with the words' ids in the shared folder, have every executor fetch it, and return its name."""
    words = [w for w in words if b"<|" not in w]
    ids_of = []
    for start in range(0, len(words), WORDS_AT_ONCE):
        codings = tokenizer.encode_batch([w.decode() for w in words[start : start + WORDS_AT_ONCE]], add_special_tokens=False)
        ids_of += [np.array(c.ids, dtype="<i4") for c in codings]
    ids = np.concatenate([*ids_of, np.zeros(0, dtype="<i4")])
    offsets = np.cumsum([0, *map(len, ids_of)]).astype("<i4")
    target = work_folder(spark, "word-lexicon") + ".bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for part in (np.array([len(offsets), len(ids)], dtype="<i4"), offsets, ids, WordLexicon.compile(words)):
        for start in range(0, len(part), NUMBERS_AT_ONCE):
            stream.write(bytearray(part[start : start + NUMBERS_AT_ONCE].tobytes()))
    stream.close()
    spark.sparkContext.addFile(target)
    return target.rsplit("/", 1)[1]


class Encoder:
    """Encodes slices of texts with the tokenizer's own result for every word."""

    def __init__(self, model: bytes, lexicon_name: str) -> None:
        self.tokenizer = load_tokenizer(model)
        block = np.asarray(np.memmap(SparkFiles.get(lexicon_name), dtype="<i4", mode="r"))
        n, m = int(block[0]), int(block[1])
        self.offsets, self.ids = block[2 : 2 + n], block[2 + n : 2 + n + m]
        self.lexicon = WordLexicon(block[2 + n + m :])
        self.merged: dict[int, list[int]] = {}
        self.merges = WordMerges(model, _byte_characters())
        if self.merges.usable:  # and if letters reach the merges as one word in lower case
            probe = [w.encode() for w in ("straße", "été", "x")]
            ends = np.cumsum([len(w) for w in probe])
            ids, _ = self.merges.merge(np.frombuffer(b"".join(probe), dtype=np.uint8), ends - [len(w) for w in probe], ends)
            codings = self.tokenizer.encode_batch([w.decode().replace("é", "É") for w in probe], add_special_tokens=False)
            self.merges.usable = ids.tolist() == [i for c in codings for i in c.ids]

    def _merge(self, words: Words, which: np.ndarray, hashes: list[int]) -> list[list[int]]:
        """Ids of words by the tokenizer; recent ones are remembered."""
        if len(self.merged) > REMEMBERED_WORDS:
            self.merged.clear()
        new = [(h, i) for h, i in zip(hashes, which.tolist()) if h not in self.merged]
        texts = [words.data[words.starts[i] : words.ends[i]].tobytes().decode() for _, i in new]
        for (h, _), coding in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.merged[h] = coding.ids
        return [self.merged[h] for h in hashes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """Ids of all texts in a row, where each text's ids begin (one more entry than texts), and the words."""
        words = Words(texts, split_marks=True)
        hashes = _cased_words(words)
        order, _, counts, first = groups(hashes)
        inverse = np.empty(len(hashes), dtype=np.int64)
        inverse[order] = np.repeat(np.arange(len(first)), counts)
        hashes = hashes[first]
        lower = _LOWER[words.data]
        starts, ends = words.starts[first], words.ends[first]
        number = self.lexicon.numbers(lower, starts, ends)
        missing = np.flatnonzero(number < 0)
        plain = _plain_words(lower, starts[missing], ends[missing]) if self.merges.usable else np.zeros(len(missing), dtype=bool)
        plain, others = missing[plain], missing[~plain]
        plain_ids, plain_sizes = self.merges.merge(lower, starts[plain], ends[plain]) if len(plain) else (self.ids[:0], plain)
        merged = self._merge(words, first[others], hashes[others].tolist())
        sizes = self.offsets[number + 1] - self.offsets[number]
        begins = self.offsets[number].astype(np.int64)
        missing = np.concatenate((plain, others))
        sizes[missing] = own = np.concatenate((plain_sizes, np.array([len(ids) for ids in merged], dtype=np.int64)))
        begins[missing] = len(self.ids) + np.cumsum(own) - own
        pool = np.concatenate((self.ids, plain_ids, np.array([i for ids in merged for i in ids], dtype=np.int32)))
        sizes = sizes[inverse].astype(np.int64)
        after = np.cumsum(sizes)
        ids = pool[np.repeat(begins[inverse] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        return ids, np.concatenate(([0], after))[words.first], words


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes, lexicon_name: str) -> Encoder:
    """One encoder, with the words it remembers, for all tasks that a Python worker runs one after the other."""
    return Encoder(model, lexicon_name)


@functools.cache
def _vocabulary(model: bytes) -> pa.Array:
    tokenizer = load_tokenizer(model)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.large_string())


def decode_ids(ids: np.ndarray, offsets: np.ndarray, model: bytes) -> pa.Array:
    """The text of each run of ids as the tokenizer decodes it, special tokens included."""
    tokenizer = load_tokenizer(model) if b'"decoder":null' not in model.replace(b" ", b"") else None
    if tokenizer:
        return pa.array(tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])], skip_special_tokens=False))
    tokens = _vocabulary(model).take(pa.array(ids))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), tokens), pa.scalar(" ", pa.large_string()))


def encoder_factory(spark: SparkSession, words: list[bytes], tokenizer_file: str):
    """Prepare a lexicon of frequent words and return a function that makes an ``Encoder`` within a task."""
    model = Path(tokenizer_file).read_bytes()
    name = publish_lexicon(spark, words, load_tokenizer(model))
    shipped = spark.sparkContext.broadcast(model)
    return lambda: _encoder(shipped.value, name)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text: doc_id and ids, one row per row of ``docs``; null and empty texts have no ids."""
    make = encoder_factory(docs.sparkSession, frequent_words(docs), tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make()
        for part in text_slices(batches):
            ids, offsets, _ = encoder.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of the ``ids`` of every row: doc_id, ids and decoded; null ids decode to an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column("ids")
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                texts = decode_ids(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), shipped.value)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists, "decoded": texts.cast(pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")

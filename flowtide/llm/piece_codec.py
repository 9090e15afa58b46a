"""SentencePiece encoding and decoding of whole corpora, for BPE models that keep texts as they are.

A byte-pair encoding is correct exactly if every two neighbouring tokens are:
if merging the characters of both leaves the two tokens.  So every beginning of a
text has one correct last token, the only one of the vocabulary's matches ending
there that fits the last token before it.  An automaton lists the matches, the
encoder stores one last token for each beginning, and the ids follow by walking
back from the end.

Texts are first cut wherever no token holds the two adjoining bytes, as nothing
merges across such a place.  The pieces between are mostly words, and each task
encodes a repeated one only once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowtide.llm.arrow_text import raw_bytes, text_slices

SPACE = "▁"  # how the vocabulary spells a blank
REMEMBERED_PARTS = 1 << 18
REMEMBERED_PAIRS = 1 << 21
ROWS_AT_ONCE = 256


class PieceVocabulary:
    """Tokens of a model, how each was merged, and which tokens can follow each other.

    Raises ValueError for models whose encoding depends on more than the merges:
    another kind of model, texts that are normalised, no bytes for unknown characters.
    """

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in ids if self.library.is_byte(i)}
        special = {i for i in ids if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        self.text = {i: self.library.id_to_piece(i).replace(SPACE, " ") for i in ids if i not in special}
        self.score = {text: self.library.get_score(i) for i, text in self.text.items()}
        self.id_of = {text: i for i, text in self.text.items()}
        probe = " ﬁ①  á "
        if len(self.bytes) < 256 or self.library.normalize(probe) != SPACE + probe.replace(" ", SPACE) or any(map(self.library.is_unused, ids)):
            raise ValueError("the model must be a BPE model with bytes for unknown characters that does not change texts")
        self.before = {text: [text] for text in self.text.values() if len(text) == 1}  # tokens at the right edge while text is merged
        self.after = dict(self.before)  # and at its left edge
        for text in sorted(self.text.values(), key=len):
            if len(text) > 1:
                parts = self._merge(text)
                if len(parts) == 2:
                    self.before[text] = [*self.before[parts[1]], text]
                    self.after[text] = [*self.after[parts[0]], text]
        self.automaton = ahocorasick.Automaton()
        for text in self.before:
            self.automaton.add_word(text, (len(text), text))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def _merge(self, text: str) -> list[str]:
        """The last two tokens from which ``text`` is merged; more, if the merges never lead to it."""
        parts = list(text)
        while len(parts) > 2:
            scores = [self.score.get(a + b, -np.inf) if a + b in self.before else -np.inf for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts if all(p in self.before for p in parts) else []

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging both tokens' characters leaves just these two.

        Plays the merges at the border in the order of their scores, the leftmost first.
        """
        left, right = self.before[pair[0]], self.after[pair[1]]
        i = j = 0
        while True:
            joined = left[i] + right[j]
            across = self.score[joined] if joined in self.before else -np.inf
            grow_left = self.score[left[i + 1]] if i + 1 < len(left) else -np.inf
            grow_right = self.score[right[j + 1]] if j + 1 < len(right) else -np.inf
            if max(across, grow_left, grow_right) == -np.inf:
                return True
            if grow_left >= max(across, grow_right):
                i += 1
            elif across >= grow_right:
                return False
            else:
                j += 1

    def ids(self, text: str) -> list[int]:
        """Ids of a text without the blank that the model puts before texts."""
        pairs = self.pairs
        if len(pairs) > REMEMBERED_PAIRS:
            pairs.clear()
        last: list[str | None] = [None] * (len(text) + 1)  # the last token of each beginning; None also where a character is unknown
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is not None:
                    pair = (before, token)
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.fits(pair)
                    if not fits:
                        continue
                last[end] = token
        found: list[int] = []
        at = len(text)
        while at:
            token = last[at]
            if token is None:
                found.extend(self.bytes[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                found.append(self.id_of[token])
                at -= len(token)
        return found[::-1]

    def borders(self) -> np.ndarray:
        """For each two bytes (first times 256 plus second), whether no token holds them and a character begins between them."""
        free = np.ones((256, 256), dtype=bool)
        for text in self.before:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            free[data[:-1], data[1:]] = False
        free[:, 128:192] = False
        return free.ravel()


class PieceEncoder:
    """Encodes slices of texts; each distinct part between borders is encoded once."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.borders = vocabulary.borders()
        self.known: dict[bytes, list[int]] = {}
        self.older: dict[bytes, list[int]] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more entry than texts)."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = raw_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = self.borders[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]]
        begins[offsets] = True
        begins = np.flatnonzero(begins)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
        if len(self.known) > REMEMBERED_PARTS:
            self.known, self.older = {}, self.known  # parts still in use come back from there
        distinct = parts.dictionary.to_pylist()
        for part in distinct:
            if part not in self.known:
                self.known[part] = self.older.get(part) or self.vocabulary.ids(part.decode())
        ids_of = [self.known[part] for part in distinct]
        sizes = np.array([len(ids) for ids in ids_of], dtype=np.int64)
        pool = np.fromiter(chain.from_iterable(ids_of), dtype=np.int32, count=int(sizes.sum()))
        which = parts.indices.to_numpy()
        first, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        after = np.cumsum(sizes)
        ids = pool[np.repeat(first - after + sizes, sizes) + np.arange(after[-1])]
        return ids, np.concatenate(([0], after))[np.searchsorted(begins, offsets)]


class PieceDecoder:
    """Turns ids back into text as the library does; rows with special ids or broken characters go through the library."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.special = np.array([self.library.is_control(i) or self.library.is_unknown(i) for i in ids])
        pieces = [self.library.id_to_piece(i) for i in ids]
        pieces = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.pieces = pa.array(pieces + [p.removeprefix(b" ") for p in pieces], pa.large_binary())  # within a text, and at its start

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if not self.special[ids].any():
            which = ids.astype(np.int64)
            which[offsets[:-1][np.diff(offsets) > 0]] += len(self.special)
            parts = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), self.pieces.take(pa.array(which)))
            try:
                return pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.string())
            except pa.ArrowInvalid:  # ids that end within a character
                pass
        return pa.array([self.library.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.string())


@functools.cache
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs one after the other."""
    return PieceEncoder(PieceVocabulary(model))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every text: doc_id and ids, one row per row of ``docs``; null and empty texts have no ids."""
    model = Path(model_file).read_bytes()
    PieceVocabulary(model)  # a model of another kind fails here, not in a task
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value)
        for part in text_slices(batches):
            ids, offsets = encoder.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of the ``ids`` of every row: doc_id, ids and decoded; null ids decode to an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lists = part.column("ids")
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                texts = decoder.decode(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists, "decoded": texts})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")

"""Language identification for texts that may mix several languages.

A model holds the probability of every hashed character trigram in each
language.  A text is cut into short windows, and expectation-maximisation over
their trigram likelihoods estimates which share of the text is in each language.
The set of languages is the one with the best likelihood after a penalty for
every further language, so a few foreign words do not count as a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.arrow_text import text_slices, with_columns, with_fields

BUCKET_BITS = 16
WINDOW = 48
STEPS = 12
FLATTENED = 0.5
UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

_FOLDED = np.zeros(0x110000, dtype=np.uint32)


def _folded_letters() -> np.ndarray:
    """Every code point's lower-case letter, and 0 for anything but letters."""
    if not _FOLDED[ord("a")]:
        letters = [i for i in range(0x110000) if chr(i).isalpha()]
        _FOLDED[letters] = [ord(chr(i).lower()[0]) for i in letters]
    return _FOLDED


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in a row, the text each belongs to, and the number of letters in each text.

    Runs of anything but letters count as one blank, and trigrams do not cross texts.
    """
    points = np.frombuffer("\0".join(texts).encode("utf-32-le", "surrogatepass") + b"\0\0\0\0", dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    chars = _folded_letters()[points]
    n_letters = np.bincount(owner, weights=chars > 0, minlength=len(texts)).astype(np.int64)
    keep = (chars > 0) | (np.concatenate(([1], chars[:-1])) > 0)
    chars, owner = chars[keep].astype(np.uint64), owner[keep]
    if len(chars) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), n_letters
    code = (chars[:-2] * np.uint64(0x9E3779B97F4A7C15) + chars[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + chars[2:] * np.uint64(0x165667B19E3779F9))
    inside = (owner[:-2] == owner[2:]) & (chars[1:-1] > 0)
    buckets = ((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BUCKET_BITS)
    return buckets[inside].astype(np.int64), owner[:-2][inside], n_letters


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) whose lang is not null.

    Tasks send back sums per language and trigram bucket, at most 65,536 per
    language, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            names = np.array(part.column("lang").to_pylist(), dtype=object)
            buckets, owner, _ = _trigrams(part.column("text").to_pylist())
            for name in set(names):
                mine = buckets[(names == name)[owner]]
                sums[name] = sums.get(name, 0) + np.bincount(mine, minlength=1 << BUCKET_BITS)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "bucket": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})

    texts = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = texts.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("lang").to_pylist()
    languages = sorted(set(names))
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    table[counts.column("bucket").to_numpy(), np.array([languages.index(x) for x in names], dtype=np.int64)] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def with_background(model: LanguageModel) -> LanguageModel:
    """The model with ``und`` as a further language, which takes text that fits none of the others.

    Its trigrams are those of all languages together, with their probabilities
    flattened.  Text in a known language is likelier under that language, and
    text whose trigrams are rare in all of them is likelier under this one.
    """
    flat = np.exp(model.log_probability.astype(np.float64)).mean(axis=1, keepdims=True) ** FLATTENED
    return LanguageModel([*model.languages, UNDETERMINED], np.hstack([model.log_probability, np.log(flat / flat.sum()).astype(np.float32)]))


def _mixture(windows: np.ndarray, owner: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log likelihood they reach."""
    size = np.diff(np.append(starts, len(windows)))[:, None]
    top = windows.max(axis=1, keepdims=True)
    likelihood = np.exp(windows - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        weight = likelihood * share[owner]
        total = weight.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(weight / total, starts) / size
    total = (likelihood * share[owner]).sum(axis=1) + 1e-300
    return share, np.add.reduceat(np.log(total) + top[:, 0], starts)


def mixtures(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each text's share per language (rows of zeros for texts without letters) and its number of letters."""
    buckets, owner, letters = _trigrams(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    if not len(buckets):
        return shares, letters
    first = np.searchsorted(owner, np.arange(len(texts)))
    window = (np.arange(len(owner)) - first[owner]) // WINDOW
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(owner) > 0) | (np.diff(window) != 0))))
    logs = np.add.reduceat(model.log_probability[buckets], begins, axis=0).astype(np.float64)
    of_text, starts, group = np.unique(owner[begins], return_index=True, return_inverse=True)
    languages = len(model.languages)
    share, reached = _mixture(logs, group, starts, np.ones((len(of_text), languages)))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    penalty = 0.5 * np.log(np.diff(np.append(starts, len(logs))) + 1)
    best, best_value = share, reached - penalty * (languages - 1)
    for n in range(languages - 1, 0, -1):
        share, reached = _mixture(logs, group, starts, (rank < n).astype(float))
        value = reached - penalty * (n - 1)
        better = value >= best_value
        best, best_value = np.where(better[:, None], share, best), np.maximum(value, best_value)
    shares[of_text] = best
    return shares, letters


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the main language of every text, and its share of the text as score, to the columns of ``docs``.

    Columns named lang_pred, score or languages are replaced.  Null texts and texts without letters are ``und`` with score 0.  Letters too
    few for a trigram give every language the same share; ties go to the first
    language in alphabetical order.  ``languages`` lists the chosen set.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for part in text_slices(batches):
            shares, letters = mixtures([t or "" for t in part.column("text").to_pylist()], model)
            unknown = (letters > 0) & (shares.sum(axis=1) == 0)
            shares[unknown] = 1 / max(1, len(model.languages))
            found = letters > 0 if model.languages else np.zeros(len(letters), dtype=bool)
            main = shares.argmax(axis=1) if model.languages else np.zeros(len(letters), dtype=int)
            yield with_columns(
                part,
                {
                    "lang_pred": pa.array([model.languages[i] if ok else UNDETERMINED for i, ok in zip(main, found)]),
                    "score": pa.array([min(1.0, row[i]) if ok else 0.0 for row, i, ok in zip(shares, main, found)], pa.float64()),
                    "languages": pa.array(
                        [[{"lang": model.languages[k], "share": row[k]} for k in np.flatnonzero(row > 0.01)] if ok else [] for row, ok in zip(shares, found)],
                        pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
                    ),
                },
            )

    return docs.mapInArrow(predict, with_fields(docs, PREDICTION_SCHEMA))

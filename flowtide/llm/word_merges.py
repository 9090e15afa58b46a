"""Byte-pair merges of many words at once, by a tokenizer's own table of merges."""

from __future__ import annotations

import json

import numpy as np

NEVER = np.int64(1) << 62


class WordMerges:
    """Merges words given as bytes in lower case.

    Every round joins, in each word that still has a pair to join, the leftmost pair of the
    earliest merge, as the tokenizer does.  ``usable`` tells whether the tokenizer
    works by plain merges from single bytes; ``characters`` spells each byte in its vocabulary.
    """

    def __init__(self, tokenizer: bytes, characters: dict[int, str]) -> None:
        model = json.loads(tokenizer)["model"]
        vocabulary = model.get("vocab", {})
        self.usable = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        if not self.usable:
            return
        end = model.get("end_of_word_suffix") or ""
        self.inner, self.last = (
            np.array([vocabulary.get(characters[b] + suffix, -1) for b in range(256)], dtype=np.int64) for suffix in ("", end)
        )
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs] + [NEVER], dtype=np.int64)
        joined = np.array([vocabulary[a + b] for a, b in pairs] + [0], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.joined = keys[order], order, joined[order]
        self.of_bytes = self._find(self.inner[:, None], np.concatenate((self.inner, self.last)))  # by first byte, and second byte within or at the end of a word

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the table of merges, or that of its last entry, which joins nothing."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, at, len(self.keys) - 1)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words data[start:end] in a row, and how many each has.  No word may be empty."""
        sizes = ends - starts
        after = np.cumsum(sizes)
        letters = data[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        symbols = self.inner[letters]
        symbols[after - 1] = self.last[letters[after - 1]]
        home = np.arange(len(symbols))  # where each symbol began; results go back there
        result = np.full(len(symbols), -1, dtype=np.int64)
        never = len(self.keys) - 1
        following = np.append(letters[1:].astype(np.int64), 0)
        following[after - 2] += 256  # words of one letter are put right below
        pair = self.of_bytes[letters, following]
        pair[after - 1] = never
        first = after - sizes
        while len(symbols):
            order = self.rank[pair] << 32 | np.arange(len(pair))
            best = np.minimum.reduceat(order, first) & 0xFFFFFFFF
            going = pair[best] != never
            lengths = np.diff(first, append=len(symbols))
            keep = np.repeat(going, lengths)
            result[home[~keep]] = symbols[~keep]
            at = best[going]
            symbols[at] = self.joined[pair[at]]
            keep[at + 1] = False
            lengths = lengths[going] - 1
            at = (np.cumsum(keep) - 1)[at]
            symbols, pair, home = symbols[keep], pair[keep], home[keep]
            ends = np.cumsum(lengths)
            first = ends - lengths
            pair[at] = never
            right = at[at + 1 < ends]
            pair[right] = self._find(symbols[right], symbols[right + 1])
            left = at[at > first] - 1
            pair[left] = self._find(symbols[left], symbols[left + 1])
        left = result >= 0
        return result[left].astype(np.int32), np.add.reduceat(left, after - sizes, dtype=np.int64) if len(after) else sizes

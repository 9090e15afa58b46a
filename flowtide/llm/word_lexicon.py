"""A minimal acyclic transducer from frequent words to numbers.

Words that end alike share their last states, so the automaton is much smaller
than a list.  Every transition carries how many words come before those behind
it; the sum along a word's path is the word's number.  The arrays are saved as
one flat block that readers can memory-map.
"""

from __future__ import annotations

import numpy as np


class WordLexicon:
    """Looks up many words at once.

    ``classes`` maps bytes to columns (0 for bytes that no word has); ``targets``
    and ``skipped`` have a row for every state.  State 0 has no way out, and words
    begin in state 1.
    """

    def __init__(self, block: np.ndarray) -> None:
        states, width = int(block[0]), int(block[1])
        self.classes, self.final = block[2:258], block[258 : 258 + states]
        tables = block[258 + states :]
        self.targets, self.skipped = (tables[i * states * width : (i + 1) * states * width] for i in range(2))
        self.width = width

    @staticmethod
    def compile(words: list[bytes]) -> np.ndarray:
        """The transducer of distinct, sorted words as one flat block of integers."""
        register: dict[tuple, int] = {}
        finals: list[int] = []
        edges: list[tuple[tuple[int, int], ...]] = []
        sizes: list[int] = []
        path: list[list] = [[0, []]]  # states still open: final flag, and transitions (byte, state)

        def close(down_to: int) -> None:
            while len(path) > down_to + 1:
                final, out = path.pop()
                signature = (final, *out)
                state = register.get(signature)
                if state is None:
                    state = register[signature] = len(finals)
                    finals.append(final)
                    edges.append(tuple(out))
                    sizes.append(final + sum(sizes[to] for _, to in out))
                path[-1][1].append((open_bytes.pop(), state))

        open_bytes: list[int] = []
        previous = b""
        for word in words:
            common = 0
            while common < len(previous) and common < len(word) and previous[common] == word[common]:
                common += 1
            close(common)
            for byte in word[common:]:
                open_bytes.append(byte)
                path.append([0, []])
            path[-1][0] = 1
            previous = word
        close(0)
        final, out = path[0]
        finals.append(final)
        edges.append(tuple(out))
        root = len(finals) - 1
        place = {root: 1}
        for state in range(root):
            place[state] = state + 2
        used = sorted({byte for out in edges for byte, _ in out})
        classes = np.zeros(256, dtype=np.int32)
        classes[used] = np.arange(1, len(used) + 1)
        shape = (len(finals) + 1, len(used) + 1)
        block = np.zeros(258 + shape[0] + 2 * shape[0] * shape[1], dtype="<i4")
        block[:2], block[2:258] = shape, classes
        flags, (targets, skipped) = block[258 : 258 + shape[0]], block[258 + shape[0] :].reshape(2, *shape)
        for state, out in enumerate(edges):
            row, before = place[state], finals[state]
            flags[row] = finals[state]
            for byte, to in out:
                targets[row, classes[byte]], skipped[row, classes[byte]] = place[to], before
                before += sizes[to]
        return block

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word data[start:end], or -1 for words that the lexicon lacks."""
        found = np.full(len(starts), -1, dtype=np.int64)
        column = self.classes[data]
        active, at, stop = np.arange(len(starts)), starts, ends
        state, number = np.ones(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        while len(active):
            over = at == stop
            if over.any():
                done = over & (self.final[state] == 1)
                found[active[done]] = number[done]
                active, at, stop, state, number = (x[~over] for x in (active, at, stop, state, number))
            cell = state * self.width + column[at]
            state = self.targets[cell].astype(np.int64)
            number = number + self.skipped[cell]
            at = at + 1
            if not state.all():
                known = state > 0
                active, at, stop, state, number = (x[known] for x in (active, at, stop, state, number))
        return found

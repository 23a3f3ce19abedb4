"""An FM-index over a sequence of word ids: find all occurrences of phrases without scanning the text.

The index is the Burrows-Wheeler transform of the sequence in a wavelet tree, with the
position of every eighth suffix. All phrases are searched at once, a word per step.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of `text` in sorted order, by doubling the compared length."""
    n = len(text)
    _, rank = np.unique(text, return_inverse=True)
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - length)] = rank[length:] + 1
        key = rank.astype(np.int64) * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or length >= n:
            return order
        length *= 2


class WaveletTree:
    """Ranks of symbols in a sequence: one level of bits for each binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits = max(1, int(largest).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each `symbol` occurs before its `end`."""
        start = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (symbol >> level) & 1 == 1
            start, end = (np.where(one, zeros + ones[i], i - ones[i]) for i in (start, end))
        return end - start

    def at(self, i: np.ndarray) -> np.ndarray:
        """The symbols at the positions `i`."""
        symbol = np.zeros_like(i)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[i + 1] - ones[i]
            symbol = 2 * symbol + one
            i = np.where(one == 1, zeros + ones[i], i - ones[i])
        return symbol


class FMIndex:
    def __init__(self, text: np.ndarray):
        """`text`: non-negative ids. One end mark below all of them follows it in the index."""
        text = np.concatenate((text + 1, [0]))
        order = suffix_array(text)
        largest = int(text.max())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.tree = WaveletTree(text[order - 1], largest)
        self.sampled = order % SAMPLE_EVERY == 0
        self.place = np.cumsum(self.sampled) - 1
        self.starts = order[self.sampled]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.tree.rank(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each occurrence, the phrase's row in `phrases` and the position where it starts.

        `phrases` has a phrase per row, padded with -1 on the left.
        """
        largest = len(self.first) - 2
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1], np.int64)
        for word in phrases.T[::-1]:
            went, word = word >= 0, word + 1
            known = np.minimum(word, largest)
            low, high = np.where(went, self._back(known, low), low), np.where(went, self._back(known, high), high)
            high = np.where(word > largest, low, high)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(phrase))
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the nearest sampled one."""
        position = np.zeros(len(row), np.int64)
        open_, steps = np.arange(len(row)), 0
        while len(open_):
            done = self.sampled[row]
            position[open_[done]] = self.starts[self.place[row[done]]] + steps
            open_, row = open_[~done], row[~done]
            row = self._back(self.tree.at(row), row)
            steps += 1
        return position

"""A dictionary of word n-grams from a bounded set of texts, looked up in other texts at array speed."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np

split_words = re.compile(r"\w+").findall


class GramIndex:
    """Numbers the words and word n-grams of ``texts``; texts of fewer than ``size`` words have none."""

    def __init__(self, texts: list[str], size: int) -> None:
        self.size = size
        words = [split_words(t.lower()) for t in texts]
        self.vocabulary = {w: k for k, w in enumerate(dict.fromkeys(w for own in words for w in own))}
        self.words = [np.array([self.vocabulary[w] for w in own], dtype=np.int64) for own in words]
        grams = [self._grams(own) for own in self.words]
        self.grams = np.unique(np.concatenate([*grams, np.empty(0, dtype=np.int64)]))
        self.places = [np.searchsorted(self.grams, g) for g in grams]

    def _grams(self, words: np.ndarray) -> np.ndarray:
        """A number per run of ``size`` words, -1 where a word isn't known."""
        if len(words) < self.size:
            return np.empty(0, dtype=np.int64)
        runs = np.lib.stride_tricks.sliding_window_view(words, self.size)
        key = np.zeros(len(runs), dtype=np.uint64)
        for column in runs.T:
            key = key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1)
        return np.where((runs >= 0).all(axis=1), (key >> np.uint64(1)).astype(np.int64), -1)

    def read(self, text: str) -> np.ndarray:
        """The text's words as numbers, -1 for words that aren't known."""
        words = split_words(text.lower())
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the text a known n-gram begins, and which one it is."""
        keys = self._grams(words)
        at = np.flatnonzero(keys >= 0)
        if not len(at) or not len(self.grams):
            return at[:0], at[:0]
        gram = np.minimum(np.searchsorted(self.grams, keys[at]), len(self.grams) - 1)
        same = self.grams[gram] == keys[at]
        return at[same], gram[same]

"""A compressed full-text index over word numbers, searched from the back.

The words before the sorted suffixes (the Burrows-Wheeler transform) stand in a
wavelet matrix of bit vectors. Counting a word up to a place there turns the range
of suffixes that start with a pattern into the range for the word and the pattern.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        octets = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, bool)], bitorder="little")
        self.words = octets.view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)].astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts of any number in any prefix of a sequence, one bit vector for each bit."""

    def __init__(self, sequence: np.ndarray, numbers: int):
        self.levels = []
        sequence = sequence.astype(np.int32)
        for shift in reversed(range(max(1, int(numbers).bit_length()))):
            bits = sequence >> shift & 1 == 1
            self.levels.append((shift, BitRank(bits), len(bits) - int(bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        every = np.arange(numbers)
        self.start = self._place(every, np.zeros(numbers, np.int64))

    def _place(self, number: np.ndarray, end: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(end)
            end = np.where(number >> shift & 1 == 1, zeros + ones, end - ones)
        return end

    def count(self, number: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._place(number, end) - self.start[number]


def stable_order(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of numbers from 0 up, and the numbers in it.

    With the place of each number in its lower bits, a plain sort is several times faster.
    """
    places = len(key).bit_length()
    if int(key.max(initial=0)).bit_length() + places > 63:
        order = np.argsort(key, kind="stable")
        return order, key[order]
    ranked = np.sort(key << places | np.arange(len(key)))
    return ranked & (1 << places) - 1, ranked >> places


class FMIndex:
    """Finds which document holds a window of words first, over documents in a given order.

    Suffixes are sorted by their first ``window`` words, as no longer pattern is
    searched; equal ones stay in the order of the documents.
    """

    def __init__(self, codes: np.ndarray, document: np.ndarray, window: int):
        self.window = window
        self.vocabulary, numbers = np.unique(codes, return_inverse=True)
        # A zero ends every document, so that no match runs on into the next.
        ends = np.flatnonzero(np.diff(document, append=-1)) + 1
        text = np.insert(numbers + 1, ends, 0)
        document = np.insert(document, ends, document[ends - 1])
        rank, depth = text, 1
        while 2 * depth < window:
            rank, depth = self._sorted(rank, depth)[1], 2 * depth
        order, _ = self._sorted(rank, window - depth)
        self.document = document[order].astype(np.int32)
        # Where the suffixes with the same first window - 1 words begin and end.
        later = np.roll(rank, depth + 1 - window)
        new = np.r_[True, (np.diff(rank[order]) != 0) | (np.diff(later[order]) != 0)]
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        self.low, self.high = starts[group].astype(np.int32), np.r_[starts[1:], len(order)][group].astype(np.int32)
        self.wavelet = WaveletMatrix(np.roll(text, 1)[order], len(self.vocabulary) + 1)
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=len(self.vocabulary) + 1))]

    @staticmethod
    def _sorted(rank: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Order and ranks of suffixes by their rank and that of the suffix ``step`` words on."""
        key = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -step)
        order, key = stable_order(key)
        ranks = np.empty(len(key), np.int64)
        ranks[order] = np.cumsum(np.r_[0, np.diff(key) != 0])
        return order, ranks

    def first_documents(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word of ``codes``, the first document with the window that starts there, or -1.

        ``codes`` holds streamed passages, each from one of ``starts`` to its end. All
        passages are read backwards at once. A match that reaches the window's length
        lets go of its last word; one that fails does too, and starts over before it.
        """
        numbers = np.searchsorted(self.vocabulary, codes)
        known = self.vocabulary[np.minimum(numbers, len(self.vocabulary) - 1)] == codes
        numbers = np.where(known, numbers + 1, 0)
        found = np.full(len(codes), -1, np.int64)
        size = len(self.document)
        at, start = ends - 1, starts
        low, high, matched = np.zeros(len(at), np.int64), np.full(len(at), size), np.zeros(len(at), np.int64)
        while len(at):
            number = numbers[at]
            bounds = self.smaller[number] + self.wavelet.count(np.r_[number, number], np.r_[low, high]).reshape(2, -1)
            low, high = bounds
            held = (high > low) & (number > 0)
            matched = matched + 1
            whole = np.flatnonzero(held & (matched == self.window))
            row = low[whole]
            found[at[whole]] = self.document[row]
            low[whole], high[whole], matched[whole] = self.low[row], self.high[row], self.window - 1
            # After a failure the pattern may end one word earlier at most.
            at = np.where(held, at - 1, at + matched - 2)
            low, high, matched = np.where(held, low, 0), np.where(held, high, size), np.where(held, matched, 0)
            going = at >= start
            at, start, low, high, matched = at[going], start[going], low[going], high[going], matched[going]
        return found

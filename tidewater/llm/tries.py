"""Double-array tries of phrases, walked from all positions of a text at once.

A trie of phrases over 64-bit word hashes.  Each word is two digits, so that a state has few
children; the children of a state lie in one array at its base plus their digit, interleaved with
those of other states, and a second array names the owner of each place.
"""

from __future__ import annotations

import numpy as np

# Free places tried together for a state's children.
WINDOW = 256


def _places(symbols: np.ndarray, begins: np.ndarray, digits: int) -> np.ndarray:
    """A base for each state, so that no two children share the place ``base + symbol``.

    State ``i`` has the sorted ``symbols[begins[i]:begins[i + 1]]``.  States with many children
    are placed first; those with one child fill the gaps.
    """
    counts = np.diff(begins)
    used = np.zeros(digits + 2 * len(symbols) + 4 * WINDOW, bool)
    bases = np.zeros(len(counts), np.int64)
    first, size = digits, int(counts.max(initial=0))
    for state in np.argsort(-counts, kind="stable"):
        if counts[state] < 2:
            break
        if 2 * counts[state] <= size:
            first, size = digits, int(counts[state])
        own = symbols[begins[state] : begins[state + 1]]
        while True:
            if first + WINDOW + digits > len(used):
                used = np.concatenate([used, np.zeros(len(used), bool)])
            free = np.flatnonzero(~used[first : first + WINDOW]) + first
            fits = ~used[free[:, None] + (own - own[0])].any(1)
            if fits.any():
                bases[state] = free[fits.argmax()] - own[0]
                used[bases[state] + own] = True
                break
            first += WINDOW
    single = np.flatnonzero(counts == 1)
    free = np.flatnonzero(~used[digits:])[: len(single)] + digits
    free = np.concatenate([free, len(used) + np.arange(len(single) - len(free))])
    bases[single] = free - symbols[begins[single]]
    return bases


class Trie:
    """Different phrases of one number of words: rows of an array of word hashes."""

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        if not len(phrases):
            return
        words, number, seen = np.unique(phrases, return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which packs the children of busy states densely.
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-seen, kind="stable")] = np.arange(len(words))
        self.digits = max(1, int(np.ceil(np.sqrt(len(words)))))
        self.words, self.rank = words, rank
        number = rank[number.reshape(phrases.shape)]
        path = np.stack([number // self.digits, number % self.digits], 2).reshape(len(phrases), -1)
        order = np.lexsort(path.T[::-1])
        path = path[order]

        # States level by level: a new one begins where the path so far differs from the row before.
        parents, symbols, above = [], [], np.zeros(len(path), np.int64)
        states = 1
        for level in range(path.shape[1]):
            new = np.ones(len(path), bool)
            new[1:] = (above[1:] != above[:-1]) | (path[1:, level] != path[:-1, level])
            parents.append(above[new])
            symbols.append(path[new, level])
            above = states + np.cumsum(new) - 1
            states += int(new.sum())
        owner, symbol = np.concatenate(parents), np.concatenate(symbols)
        inner = states - len(path)
        begins = np.searchsorted(owner, np.arange(inner + 1))
        bases = _places(symbol, begins, self.digits)
        place = np.concatenate([[0], bases[owner] + symbol])
        length = int(max(place.max(initial=0), bases.max(initial=0))) + self.digits + 1
        self.base, self.check = np.zeros(length, np.int32), np.full(length, -1, np.int32)
        self.base[place[:inner]] = bases
        # Where a phrase ends there are no children, so the base holds its row instead.
        self.base[place[inner:]] = order
        self.check[place[1:]] = place[owner]

    def match(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words numbered ``starts`` begin a phrase, and the row of that phrase.

        ``hashes`` are the words of a text; every start must have enough words after it.
        """
        if not len(self.phrases) or not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        number = np.where(self.words[at] == hashes, self.rank[at], -1)
        state = np.zeros(len(starts), np.int32)
        for step in range(self.phrases.shape[1]):
            own = number[starts + step]
            starts, state, own = starts[own >= 0], state[own >= 0], own[own >= 0]
            for digit in (np.floor_divide, np.remainder):
                following = self.base[state] + digit(own, self.digits)
                kept = self.check[following] == state
                starts, state, own = starts[kept], following[kept], own[kept]
        return starts, self.base[state].astype(np.int64)

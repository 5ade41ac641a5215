"""Generalised suffix automaton over the words of a set of phrases.

The automaton is built on the driver from a bounded set of phrases and reads
texts word by word: after each word it knows the longest run of words ending
there that occurs in some phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

#: Maps UTF-8 bytes: A-Z to a-z; digits, letters and all non-ASCII stay; the rest parts words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    """Folded words of a UTF-8 text; null has none."""
    return text.translate(FOLD).split() if text else []


class PhraseAutomaton:
    """``phrases``: (name, words) pairs. ``window``: phrases of at least so many
    words are found by any run of that many words in them, shorter ones as a
    whole; None finds all as a whole. Phrases without words are never found."""

    def __init__(self, phrases: Iterable[tuple[object, list[bytes]]], window: int | None = None):
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        self.ends: dict[int, dict[int, set]] = {}
        phrases = [(name, words) for name, words in phrases if words]
        for _, words in phrases:
            state = 0
            for word in words:
                state = self._append(state, word)
        self.shortest = 1 << 30
        for name, words in phrases:
            run = min(window or len(words), len(words))
            self.shortest = min(self.shortest, run)
            for end, length, state in self.read(words, run):
                if window or end == len(words) - 1:
                    self.ends.setdefault(self._holding(state, run), {}).setdefault(run, set()).add(name)
        self._found: dict[int, list[tuple[int, set]]] = {}

    def _append(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.size[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.step[last][word]
            self.link[new] = known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, step: dict[bytes, int], size: int) -> int:
        self.step.append(step)
        self.link.append(0)
        self.size.append(size)
        return len(self.step) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state for the shorter runs of ``known``, which ``last`` leads to."""
        short = self._state(dict(self.step[known]), self.size[last] + 1)
        self.link[short], self.link[known] = self.link[known], short
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = short
            last = self.link[last]
        return short

    def _holding(self, state: int, run: int) -> int:
        """The state of the last ``run`` words read on the way to ``state``."""
        while self.size[self.link[state]] >= run:
            state = self.link[state]
        return state

    def read(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """(index, length, state) of every word at which a run of ``least`` words or more ends."""
        step, link, size = self.step, self.link, self.size
        state = length = 0
        go = step[0]
        for i, word in enumerate(words):
            to = go.get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                go = step[state]
                to = go.get(word)
            if to is not None:
                state = to
                length += 1
                go = step[to]
                if length >= least:
                    yield i, length, state

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, names) of every phrase or window in ``words``; ends are exclusive."""
        for i, length, state in self.read(words, self.shortest):
            found = self._found.get(state)
            if found is None:
                found, up = [], state
                while up > 0:
                    found += self.ends.get(up, {}).items()
                    up = self.link[up]
                self._found[state] = found
            for run, names in found:
                if run <= length:
                    yield i + 1 - run, i + 1, names

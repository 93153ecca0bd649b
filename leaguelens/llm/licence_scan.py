"""Licence notices in texts, found with a suffix automaton of licence wordings.

All wordings and short phrases go into one generalised suffix automaton over words. Reading a text
through it gives, at every word, the longest run of words that also stands in some wording. Short
phrases are counted where they end such a run. Long runs of one wording that follow each other in
order are chained, and a licence is reported when the chain covers enough of its wording.

A null text has no words. Words are runs of letters and digits, A-Z in lower case.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

from pyspark.sql import DataFrame

from leaguelens.llm.batches import ASCII_LOWER, map_texts

#: Short phrases that name a licence wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Usual wordings of licence notices, with the label each one stands for.
WORDINGS = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
)

LEAST_RUN = 4
LEAST_COVER = 0.7
MOST_BETWEEN = 8

NOT_WORD = bytes(c for c in range(128) if not chr(c).isalnum())
#: A-Z in lower case and a blank for every ASCII character that is neither letter nor digit.
WORD_BYTES = ASCII_LOWER.translate(bytes.maketrans(NOT_WORD, b" " * len(NOT_WORD)))


class SuffixAutomaton:
    """States of all runs of words in the added sequences; each state knows where its run ends."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(-1 if like is None else self.link[like])
        self.ends.append({} if like is None else dict(self.ends[like]))
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The target of ``word`` from ``state``, cloned if longer runs also lead there."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, target)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, key: int, words: list[str]) -> None:
        last = 0
        for at, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                self.link[new] = 0 if state < 0 else self._split(state, word)
                last = new
            state = last
            while state > 0:
                self.ends[state].setdefault(key, at + 1)
                state = self.link[state]

    def walk(self, words: list[str]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state


class LicenceFinder:
    def __init__(self) -> None:
        self.runs = SuffixAutomaton()
        self.sizes = [len(text.split()) for _, text in WORDINGS]
        for key, text in enumerate([*(text for _, text in WORDINGS), *PHRASES]):
            self.runs.add(key, text.encode().split())
        self.words = set(self.runs.next[0])
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.runs.next]
        whole = {self.runs.walk(p.encode().split()): (len(p.split()), label) for p, label in PHRASES.items()}
        for state in range(len(self.runs.next)):
            above = state
            while above > 0:
                if above in whole:
                    self.phrases[state].append(whole[above])
                above = self.runs.link[above]

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases as (first word, label); long runs as (word after the end, length, state)."""
        named, long_runs = [], []
        step, link, length = self.runs.next, self.runs.link, self.runs.length
        known = [i for i, w in enumerate(words) if w in self.words]
        state = size = 0
        before = -1
        for i in known:
            if i != before + 1:
                if size >= LEAST_RUN:
                    long_runs.append((before + 1, size, state))
                state = size = 0
            before, word = i, words[i]
            if word not in step[state] and size >= LEAST_RUN:
                long_runs.append((i, size, state))
            while word not in step[state]:
                state = link[state]
                size = length[state]
            state, size = step[state][word], size + 1
            if self.phrases[state]:
                named += [(i + 1 - n, label) for n, label in self.phrases[state] if n <= size]
        if size >= LEAST_RUN:
            long_runs.append((before + 1, size, state))
        return named, long_runs

    def covered(self, long_runs: list[tuple[int, int, int]]) -> dict[str, float]:
        """The largest share of each licence's wording that one chain of runs covers."""
        chains: dict[int, tuple[int, int, int]] = {}
        best: dict[str, float] = defaultdict(float)
        for end, size, state in long_runs:
            for key, to in self.runs.ends[state].items():
                if key < len(WORDINGS):
                    read, reached, total = chains.get(key, (0, 0, 0))
                    fresh = to - size
                    follows = reached and fresh >= reached and end - size - read <= MOST_BETWEEN
                    total = total + size if follows else size
                    chains[key] = (end, to, total)
                    label = WORDINGS[key][0]
                    best[label] = max(best[label], total / self.sizes[key])
        return best


@lru_cache(maxsize=1)
def _finder() -> LicenceFinder:
    return LicenceFinder()


def scan(text: bytes | None) -> tuple:
    """Words, phrase places, first and last of them, phrase labels, all labels, best cover."""
    words = (text or b"").translate(WORD_BYTES).split()
    named, long_runs = _finder().read(words)
    cover = _finder().covered(long_runs) if long_runs else {}
    labels = {label for _, label in named}
    more = labels | {label for label, share in cover.items() if share >= LEAST_COVER}
    starts = [start for start, _ in named]
    return (
        len(words), len(named), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(labels)), ",".join(sorted(more)), min(1.0, max(cover.values(), default=0.0)),
    )


def licence_report(documents: DataFrame) -> DataFrame:
    """Licence phrases, labels and the covered share of the best wording for every document."""
    return map_texts(
        documents,
        lambda texts: list(zip(*map(scan, texts), strict=True)),
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )

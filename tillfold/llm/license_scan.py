"""Find licence notices in texts with a generalised suffix automaton.

The automaton is built over the words of all known notices. A text is streamed
through it once; at every word it knows the longest run of words, ending there,
that occurs in any notice (the matching statistics). Runs that cannot grow are
chained, notice by notice, into spans that cover most of a notice even where
words were changed.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from tillfold.llm.texts import map_texts

# Exact phrases whose every occurrence is reported, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening words of widely used licence notices, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

# Words are runs of ASCII letters and digits and of all non-ASCII characters, ignoring ASCII case.
_SPLIT = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
    " score double, spans array<struct<label:string,start:long,end:long,coverage:double>>"
)


def license_words(text: bytes) -> list[bytes]:
    return text.translate(_SPLIT).split()


class NoticeAutomaton:
    """Suffix automaton of several word sequences, with where each state ends in them."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        self._ends = ends
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]
        self.words = {word for words in sequences for word in words}

    def _new(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self._ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for what ``state`` and ``word`` spell, split off ``target`` if that holds longer strings."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def matches(self, words: list[bytes]):
        """Yield (position, state, length) of the longest match that ends at each word known to a notice."""
        follow, link, lengths, known = self.next, self.link, self.length, self.words
        state = length = 0
        before = -2
        for at in [i for i, word in enumerate(words) if word in known]:
            if at != before + 1:
                state = length = 0
            before, word = at, words[at]
            while word not in follow[state]:
                state = link[state]
                length = lengths[state]
            state = follow[state][word]
            length += 1
            yield at, state, length


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_match: int = 3,
    min_coverage: float = 0.7,
    max_gap: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence phrases and notices of every document, one row each.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact
    ``phrases``. ``spans`` are the stretches of text that cover at least ``min_coverage``
    of a notice by matches of ``min_match`` words or more, at most ``max_gap`` words apart.
    ``score`` is the best coverage, and 1 where a phrase occurs. Null and empty texts have
    no words, no labels and score 0. Repeated rows each get their row; other columns are
    ignored. Row-wise: nothing is shuffled, and the automaton is as large as the notices.
    """
    keys = [(license_words(k.encode()), v) for k, v in [*phrases.items(), *notices.items()]]
    n_phrases = len(phrases)

    def start():
        automaton = NoticeAutomaton([words for words, _ in keys])
        sizes, names = [len(words) for words, _ in keys], [label for _, label in keys]
        # A state's phrases, as (length, phrase): those among its own strings, then those that these strings end with.
        whole: list[list[tuple[int, int]]] = [[] for _ in automaton.ends]
        for state in sorted(range(1, len(whole)), key=automaton.length.__getitem__):
            shorter = automaton.link[state]
            whole[state] = [
                (sizes[n], n) for n, end in automaton.ends[state]
                if n < n_phrases and automaton.length[shorter] < end == sizes[n] <= automaton.length[state]
            ] + whole[shorter]
        parts = [[(n, end) for n, end in ends if n >= n_phrases] for ends in automaton.ends]

        def scan(text: bytes) -> tuple:
            words = license_words(text)
            base: list[tuple[int, int]] = []
            runs: list[tuple[int, int, int]] = []
            for at, state, length in automaton.matches(words):
                for size, number in whole[state]:
                    if size <= length:
                        base.append((at - size + 1, number))
                if length >= min_match:
                    if runs and runs[-1][0] == at - 1 and runs[-1][2] == length - 1:
                        runs.pop()  # the same run, one word longer
                    runs.append((at, state, length))
            spans = chained(runs)
            base_labels = sorted({names[n] for _, n in base})
            labels = sorted({*base_labels, *(s["label"] for s in spans)})
            starts = [s for s, _ in base]
            score = 1.0 if base else max((s["coverage"] for s in spans), default=0.0)
            return (len(words), len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(base_labels), ",".join(labels), score, spans)

        def chained(runs: list[tuple[int, int, int]]) -> list[dict]:
            """Spans: matches of one notice in the notice's own order, close to each other in the text."""
            open_chains: dict[int, list[int]] = {}  # notice: start and end in the text, end in the notice, words covered
            closed = defaultdict(list)
            for at, state, length in runs:
                for number, end in parts[state]:
                    begin, chain = at - length + 1, open_chains.get(number)
                    if chain and begin - chain[1] <= max_gap and end > chain[2]:
                        new = min(length, end - chain[2], at + 1 - chain[1])
                        chain[1], chain[2], chain[3] = at + 1, end, chain[3] + new
                        continue
                    if chain:
                        closed[number].append(chain)
                    open_chains[number] = [begin, at + 1, end, length]
            for number, chain in open_chains.items():
                closed[number].append(chain)
            return [
                {"label": names[n], "start": c[0], "end": c[1], "coverage": c[3] / sizes[n]}
                for n in sorted(closed) for c in closed[n] if c[3] >= min_coverage * sizes[n]
            ]

        fields = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")
        return lambda texts: dict(zip(fields, zip(*map(scan, texts)))) if texts else {f: [] for f in fields}

    return map_texts(docs, SCHEMA, start, id_col, text_col)

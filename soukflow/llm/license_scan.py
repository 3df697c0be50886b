"""Finds licence notices by matching template markup.

A template is wording with regions: ``[...]`` may be missing, ``{n}`` stands
for up to n words of any kind, and the rest must occur word for word.  Each
template is compiled into a deterministic automaton over words, which runs from
every possible start in a batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.llm.words import plain_words, slices

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices as their licences word them, with optional and replaceable regions.
_GPL = (
    "[this work is] [licensed] under [the terms of] the gnu general public license"
    " [as published by the free software foundation] [either] version"
)
NOTICES = {
    f"{_GPL} 3": "gpl-3",
    f"{_GPL} 2": "gpl-2",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the {1} to deal in the software without restriction including without limitation the rights"
    " to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to"
    " whom the software is furnished to do so subject to the following conditions the above copyright notice and this"
    " permission notice [including the next paragraph] shall be included in all copies or substantial portions of the"
    " software the software is provided {2} without warranty of any kind express or implied including but not limited to"
    " the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {8} be"
    " liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from"
    " out of or in connection with the software or the use or other dealings in the software": "mit",
    "licensed under the apache license version 2 [0] [the license]": "apache-2",
    "licensed under [a] [the] creative commons attribution [4 0] [international] license": "cc-by",
    "licensed under cc by nc [4 0]": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met {1} redistributions of source code must retain the above copyright notice this list of"
    " conditions and the following disclaimer {1} redistributions in binary form must reproduce the above copyright"
    " notice this list of conditions and the following disclaimer in the documentation and or other materials provided"
    " with the distribution [{1} neither the name of {12} nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission] this software is provided"
    " by {12} and any express or implied warranties including but not limited to the implied warranties of"
    " merchantability and fitness for a particular purpose are disclaimed in no event shall {8} be liable for any direct"
    " indirect incidental special exemplary or consequential damages including but not limited to procurement of"
    " substitute goods or services loss of use data or profits or business interruption however caused and on any theory"
    " of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out"
    " of the use of this software even if advised of the possibility of such damage": "bsd",
    "[copyright {6}] all rights reserved": "all-rights-reserved",
}
_SLICE_BYTES = 6 << 20
_DEAD = 0


@dataclass
class Automaton:
    """``step[state, symbol]`` is the next state; 0 is dead, 1 the start.  ``accepts[state]`` ends a match."""

    step: np.ndarray
    accepts: np.ndarray

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of matches and the ends (exclusive) of the longest match from each."""
        starts = np.flatnonzero(self.step[1, symbols] != _DEAD)
        ends, live, state, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), np.ones(len(starts), int), starts
        while len(live):
            state, at = self.step[state, symbols[at]], at + 1
            ends[live[self.accepts[state]]] = at[self.accepts[state]]
            going = (state != _DEAD) & (at < len(symbols))
            live, state, at = live[going], state[going], at[going]
        return starts[ends > 0], ends[ends > 0]


def compile_template(template: str, symbols: dict[bytes, int], end_symbol: int, size: int) -> Automaton:
    """The template's automaton over ``size`` symbols; no region reaches over ``end_symbol``."""
    edges: list[dict[int | None, set[int]]] = [{}]  # per state: word, or None for any word -> states
    skips: list[set[int]] = [set()]  # states reached without a word

    def state() -> int:
        edges.append({})
        skips.append(set())
        return len(edges) - 1

    here, opened = 0, []
    for part in regex.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if part == "[":
            opened.append(here)
        elif part == "]":
            skips[opened.pop()].add(here)
        else:
            is_any = part.startswith("{")
            for _ in range(int(part[1:-1]) if is_any else 1):
                following = state()
                edges[here].setdefault(None if is_any else symbols[part.encode()], set()).add(following)
                if is_any:
                    skips[here].add(following)
                here = following

    def closed(states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            fresh = skips[todo.pop()] - found
            found |= fresh
            todo += fresh
        return frozenset(found)

    numbers: dict[frozenset[int], int] = {frozenset(): _DEAD, closed({0}): 1}
    rows, order = [], list(numbers)
    for states in order:  # grows while new sets of states turn up
        row = np.zeros(size, np.int32)
        named = {symbol for s in states for symbol in edges[s]} - {None}
        for symbol in (None, *sorted(named)):  # None first: where every word without an edge of its own leads
            target = closed(set().union(*(edges[s].get(symbol, set()) | edges[s].get(None, set()) for s in states)))
            if target not in numbers:
                numbers[target] = len(numbers)
                order.append(target)
            row[slice(None) if symbol is None else symbol] = numbers[target]
        row[end_symbol] = _DEAD
        rows.append(row)
    return Automaton(np.array(rows), np.array([here in states for states in order]))


class Scanner:
    """All templates over one vocabulary; symbol 0 is any other word, the last one ends a text."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        wording = regex.sub(r"\{\d+\}|[\[\]]", " ", " ".join(chain(phrases, notices)))
        words = set(wording.split())
        self.symbols = {word.encode(): number for number, word in enumerate(sorted(words), 1)}
        self.end = len(words) + 1
        self.templates = [
            (label, is_phrase, compile_template(template, self.symbols, self.end, self.end + 1))
            for is_phrase, group in ((True, phrases), (False, notices))
            for template, label in group.items()
        ]

    def scan(self, texts: list[str | None]) -> tuple[np.ndarray, list[tuple[int, int, int, str, bool]]]:
        """Words per text, and ``(text, first word, end, label, is phrase)`` of every match."""
        words = [plain_words(text) for text in texts]
        counts = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(counts + 1)
        get = self.symbols.get
        numbers = chain.from_iterable(chain(map(get, w, repeat(0)), (self.end,)) for w in words)
        symbols = np.fromiter(numbers, np.int32, ends[-1])
        found = []
        for label, is_phrase, automaton in self.templates:
            starts, stops = automaton.matches(symbols)
            text_of = np.searchsorted(ends, starts, side="right")
            offset = np.r_[0, ends][text_of]
            found += [
                (t, a, b, label, is_phrase)
                for t, a, b in zip(text_of.tolist(), (starts - offset).tolist(), (stops - offset).tolist(), strict=True)
            ]
        return counts, found


_MATCHES = pa.list_(
    pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("is_phrase", pa.bool_())])
)


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """``(doc_id, n_words, n_covered, matches)``, one row per row of ``docs``.

    A match has its first word and end (words counted from 0), its label and
    whether it came from ``phrases``; ``n_covered`` words lie in matches.  A null or wordless text has none.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        for batch in slices(batches, "text", _SLICE_BYTES):
            counts, found = scanner.scan(batch.column("text").to_pylist())
            matches: list[list[dict]] = [[] for _ in counts]
            covered: list[set[int]] = [set() for _ in counts]
            for text, first, end, label, is_phrase in found:
                matches[text].append({"first": first, "end": end, "label": label, "is_phrase": is_phrase})
                covered[text].update(range(first, end))
            arrays = [batch.column("doc_id"), pa.array(counts), pa.array([len(c) for c in covered], pa.int64())]
            arrays.append(pa.array(matches, _MATCHES))
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_covered", "matches"])

    match = "struct<first: long, end: long, label: string, is_phrase: boolean>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch, f"doc_id long, n_words long, n_covered long, matches array<{match}>"
    )

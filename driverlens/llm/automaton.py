"""One deterministic automaton that finds where any of several byte patterns match.

Each pattern becomes a graph of its positions, one for each character it can read.
Subset construction over all positions of all patterns gives one automaton, which is
then minimised.  It reads a text once, from its end to its start: after a byte, its
state tells which patterns match from there on, however long the match is.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

import numpy as np

_ALL = frozenset(range(256))
_ESCAPES = {"t": b"\t", "n": b"\n", "r": b"\r", "d": string.digits.encode()}


class Positions:
    """The positions of a pattern: the bytes each one reads, and those that may stand before it.

    Patterns may hold literals, ``.``, classes, groups, ``|`` and the greedy
    quantifiers, with their meaning in byte patterns of ``re``.  A part is a triple:
    whether it can be empty, and the positions that can be its first and its last.
    """

    def __init__(self, pattern: str, ignore_case: bool = False):
        self.pattern, self.at, self.ignore_case = pattern, 0, ignore_case
        self.reads: list[frozenset[int]] = []
        self.before: list[set[int]] = []
        self.empty, self.first, self.last = self._choice()
        if self.at < len(pattern) or self.empty:
            raise ValueError(f"not a pattern that can be searched for: {pattern!r}")

    def _next(self, *wanted: str) -> str | None:
        """Take one of ``wanted`` if it comes next."""
        found = next((w for w in wanted if self.pattern.startswith(w, self.at)), None)
        self.at += len(found or "")
        return found

    def _choice(self):
        parts = [self._sequence()]
        while self._next("|"):
            parts.append(self._sequence())
        empty, first, last = zip(*parts, strict=True)
        return any(empty), set().union(*first), set().union(*last)

    def _sequence(self):
        whole = (True, set(), set())
        while self.at < len(self.pattern) and self.pattern[self.at] not in "|)":
            whole = self._joined(whole, self._repeated())
        return whole

    def _joined(self, a, b):
        for position in b[1]:
            self.before[position] |= a[2]
        return a[0] and b[0], a[1] | (b[1] if a[0] else set()), b[2] | (a[2] if b[0] else set())

    def _repeated(self):
        start, part = self.at, self._atom()
        least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), None: (1, 1)}[self._next("?", "*", "+")]
        if self._next("{"):
            stop = self.pattern.index("}", self.at)
            low, comma, high = self.pattern[self.at : stop].partition(",")
            least, most = int(low), int(high) if high else (None if comma else int(low))
            self.at = stop + 1
        resume, whole = self.at, (True, set(), set())
        for copy in range(max(least, most or 1)):
            if copy:  # each repetition has positions of its own
                self.at = start
                part = self._atom()
            if most is None and copy + 1 >= least:
                self._joined(part, part)
            whole = self._joined(whole, (part[0] or copy >= least, *part[1:]))
        self.at = resume
        return whole

    def _atom(self):
        if self._next("(?:", "("):
            part = self._choice()
            if not self._next(")"):
                raise ValueError(f"group without an end: {self.pattern!r}")
            return part
        read = self._class() if self._next("[") else _ALL - {0x0A} if self._next(".") else self._character()
        if self.ignore_case:
            read |= frozenset(b ^ 0x20 for b in read if bytes([b]).isalpha())
        self.reads.append(read)
        self.before.append(set())
        return False, {len(self.reads) - 1}, {len(self.reads) - 1}

    def _character(self) -> frozenset[int]:
        self.at += 1
        if self.pattern[self.at - 1] != "\\":
            return frozenset(self.pattern[self.at - 1].encode())
        self.at += 1
        name = self.pattern[self.at - 1]
        if name == "x":
            self.at += 2
            return frozenset([int(self.pattern[self.at - 2 : self.at], 16)])
        if name.isalnum() and name not in _ESCAPES:
            raise ValueError(f"unknown escape \\{name} in {self.pattern!r}")
        return frozenset(_ESCAPES.get(name, name.encode()))

    def _class(self) -> frozenset[int]:
        others, found = self._next("^"), set()
        while not self._next("]"):
            one = self._character()
            if self.pattern[self.at] == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                one = range(min(one), max(self._character()) + 1)
            found |= set(one)
        return _ALL - found if others else frozenset(found)


class Automaton:
    """Finds every place in a text where a pattern matches, all patterns in one pass."""

    def __init__(self, patterns: Sequence[Positions]):
        reads, before, ends, starts = [], [], set(), {}
        for number, pattern in enumerate(patterns):
            shift = len(reads)
            reads += pattern.reads
            before += [{p + shift for p in b} for b in pattern.before]
            ends |= {p + shift for p in pattern.last}
            starts |= {p + shift: number for p in pattern.first}
        # Bytes that every position treats alike share a column.
        columns: dict[tuple[bool, ...], int] = {}
        column = np.array([columns.setdefault(tuple(b in r for r in reads), len(columns)) for b in range(256)])

        states, table, number = {frozenset(): 0}, [], count(1)
        for state in (waiting := [frozenset()]):
            possible = ends.union(*(before[p] for p in state))
            row = []
            for reading in columns:
                reached = frozenset(p for p in possible if reading[p])
                if reached not in states:
                    states[reached] = next(number)
                    waiting.append(reached)
                row.append(states[reached])
            table.append(row)
        found = [tuple(sorted({starts[p] for p in state if p in starts})) for state in waiting]
        table, kept, same = _minimised(np.array(table), found)

        # States with matches come last, so that one comparison tells them from the others.
        self.found = [found[k] for k in kept]
        order = sorted(range(len(kept)), key=lambda s: (bool(self.found[s]), s != same[0]))
        place = np.argsort(order)
        self.found = [self.found[s] for s in order]
        self.table = (place[table[order]][:, column] * 256).ravel().tolist()
        self.matching = 256 * sum(not f for f in self.found)

    def matches(self, text: bytes) -> list[tuple[int, tuple[int, ...]]]:
        """Where matches start, from the last to the first, with the numbers of the patterns that match there."""
        table, matching, state, places = self.table, self.matching, 0, []
        for after, byte in enumerate(reversed(text), 1):
            state = table[state + byte]
            if state >= matching:
                places.append((len(text) - after, self.found[state >> 8]))
        return places


def _minimised(table: np.ndarray, found: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest equal automaton: its table, an old state for each new one, and the new state of each old one."""
    kinds = {f: n for n, f in enumerate(dict.fromkeys(found))}
    same, groups = np.array([kinds[f] for f in found]), 0
    while groups < (groups := same.max() + 1):
        told_apart = np.column_stack([same, same[table]])
        _, kept, same = np.unique(told_apart, axis=0, return_index=True, return_inverse=True)
        same = same.ravel()
    return same[table[kept]], kept, same

"""One deterministic automaton for many byte patterns, run over a text in parallel lanes."""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np


class _Graph:
    """A nondeterministic automaton: byte-set edges and empty edges between numbered states."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int, fold: bool) -> int:
        """Append a parsed pattern after ``start``; returns its end state."""
        for kind, value in tree:
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start, (fold or bool(value[1] & re.I)) and not value[2] & re.I)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.empty[self.add(choice, start, fold)].append(end)
                start = end
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
                least, most, part = value
                for _ in range(least):
                    start = self.add(part, start, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[start].append(loop)
                    self.empty[self.add(part, loop, fold)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.empty[start].append(end)
                        start = self.add(part, start, fold)
                    self.empty[start].append(end)
                    start = end
            else:
                end = self.state()
                self.edges[start].append((_byte_set(kind, value, fold), end))
                start = end
        return start


def _byte_set(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN:
        found = set()
        for k, v in value:
            found |= set(range(v[0], v[1] + 1)) if k is op.RANGE else {v} if k is op.LITERAL else set()
            if k not in (op.RANGE, op.LITERAL, op.NEGATE):
                raise ValueError(f"unsupported in a byte set: {k}")
        if value[0][0] is op.NEGATE:
            return frozenset(range(256)) - found
    else:
        raise ValueError(f"unsupported in a pattern: {kind}")
    if fold:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(found)


class Automaton:
    """Finds where any of several patterns ends, in one pass over the bytes.

    The patterns (literals, byte sets, groups, alternatives, repeats) become one graph, made
    deterministic by subset construction over classes of bytes that no pattern tells apart, then
    minimised. ``step`` is the transition array: a state is its row's offset, accepting states
    come last, and state 0 is the start. ``breaks`` marks the bytes that lead every state back to
    the start; no match holds one, so a text may be cut there.
    """

    def __init__(self, patterns: list[bytes]):
        graph = _Graph()
        root = graph.state()
        ends = {graph.add(_parser.parse(p), root, False) for p in patterns}
        sets = sorted({s for out in graph.edges for s, _ in out}, key=sorted)
        seen: dict[tuple[bool, ...], int] = {}
        self.classes = np.array([seen.setdefault(tuple(b in s for s in sets), len(seen)) for b in range(256)], np.int64)
        sample = [int(np.argmax(self.classes == c)) for c in range(len(seen))]

        def closure(states) -> frozenset[int]:
            todo, found = list(states), set(states)
            while todo:
                for s in graph.empty[todo.pop()]:
                    if s not in found:
                        found.add(s)
                        todo.append(s)
            return frozenset(s for s in found if graph.edges[s] or s in ends)

        start = closure([root])
        number, rows, todo = {start: 0}, [], [start]
        for states in todo:
            row = []
            for b in sample:
                after = closure({t for s in states for on, t in graph.edges[s] if b in on}) | start
                if after not in number:
                    number[after] = len(todo)
                    todo.append(after)
                row.append(number[after])
            rows.append(row)
        table, accepts = np.array(rows), np.array([bool(s & ends) for s in todo])
        block = accepts.astype(np.int64)
        while True:  # split blocks of states until equal states are exactly those in one block
            _, finer = np.unique(np.c_[block, block[table]], axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer
        firsts = np.unique(block, return_index=True)[1]
        order = sorted(range(len(firsts)), key=lambda b: (accepts[firsts[b]], b != block[0]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.step = (place[block[table[firsts[order]]]] * len(sample)).reshape(-1)
        self.accepting = int((~accepts[firsts]).sum()) * len(sample)
        self.breaks = (self.step.reshape(-1, len(sample)) == 0).all(axis=0)[self.classes]

    def matches(self, data: np.ndarray, lanes: int = 4096) -> np.ndarray:
        """Positions of the bytes at which some pattern ends.

        The text is cut into lanes of about equal length, which advance together, one byte of each at a
        time. Cuts lie at break bytes, where every lane begins in the start state. If these leave a lane far
        longer than the rest, the text is cut anywhere, and the state at each cut is found first.
        """
        if not len(data):
            return np.zeros(0, np.int64)
        classes = self.classes[data]
        cuts = np.flatnonzero(self.breaks[data]) + 1
        wanted = np.arange(1, lanes) * len(data) // lanes
        at = np.searchsorted(cuts, wanted)
        edges = np.unique(np.r_[0, cuts[at[at < len(cuts)]], len(data)])
        begins = np.zeros(len(edges) - 1, np.int64)
        if np.diff(edges).max() > 16 * (len(data) // lanes + 64):
            edges = np.unique(np.r_[0, wanted, len(data)])
            begins = self._states_at(classes, edges)
        found = self._run(classes, edges, begins)[1]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def _states_at(self, classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The state in which each lane begins: all lanes are run once from each state that stands at a cut."""
        after, begins = {}, [0]
        for lane in range(len(edges) - 2):
            state = begins[-1]
            if state not in after:
                after[state] = self._run(classes, edges, np.full(len(edges) - 1, state))[0]
            begins.append(int(after[state][lane]))
        return np.array(begins)

    def _run(self, classes: np.ndarray, edges: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The state after each lane, and where patterns end, from the states in which the lanes begin."""
        lengths = np.diff(edges)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = edges[:-1][order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # lanes longer than each step
        state, found = begins[order], []
        for t in range(lengths[0]):
            n = running[t]
            here = starts[:n] + t
            now = state[:n] = self.step[state[:n] + classes[here]]
            hits = now >= self.accepting
            if hits.any():
                found.append(here[hits])
        ends = np.empty_like(state)
        ends[order] = state
        return ends, found

"""Run-length grammars of symbol sequences, and how far two places of one match.

A sequence is compressed in turns: equal neighbours become one symbol (a block),
then pairs of a left and a right symbol become one. Which symbols are left and
which right is drawn anew in each turn, so that equal stretches are paired alike
wherever they stand.

Every symbol of every turn is a node that covers some of the original symbols. To
find how far two places match, both step over equal nodes, as high up as they
can, and down again where nodes differ. A few steps per turn settle any pair of
places, and all pairs are settled together.
"""

from __future__ import annotations

import numpy as np


class Grammar:
    """The nodes of all turns, each turn followed by a border node that equals no other."""

    def __init__(self, symbols: np.ndarray, most_left: int = 1):
        """``symbols`` are whole numbers from 0 on; turns end when ``most_left`` nodes or fewer are left."""
        self.name, self.length, self.parent, self.child, self.ahead, self.behind = ([np.array([x], np.int32)] for x in (-1, 0, -1, -1, 1, 1))
        draw = np.random.default_rng(7)
        names, lengths, child = symbols.astype(np.int64), np.ones(len(symbols), np.int64), np.full(len(symbols), -1)
        first, below, fresh, blocks = 1, -1, int(symbols.max(initial=0)) + 1, False
        while len(names) > max(most_left, 1):
            n, blocks, heads = len(names), not blocks, np.ones(len(names), bool)
            if blocks:
                heads[1:] = names[1:] != names[:-1]
            else:
                left = draw.integers(0, 2, fresh, np.uint8).astype(bool)[names]
                heads[1:] = left[1:] | ~left[:-1]
            starts = np.flatnonzero(heads)
            if len(starts) == n:
                continue
            upper, sizes = np.cumsum(heads) - 1, np.diff(np.append(starts, n))
            place = np.arange(n) - starts[upper]
            ahead, behind = (sizes[upper] - place, place + 1) if blocks else (1, 1)
            self._add(below, names, lengths, upper + first + n + 1, child, ahead, behind)

            merged = np.flatnonzero(sizes > 1)
            second = sizes[merged] if blocks else names[starts[merged] + 1]
            found, which = np.unique(names[starts[merged]] * max(fresh, n + 1) + second, return_inverse=True)
            child, below, first = starts + first, first + n, first + n + 1
            names, lengths = names[starts], np.add.reduceat(lengths, starts)
            names[merged] = which + fresh
            fresh += len(found)
        self._add(below, names, lengths, -1, child, 1, 1)
        for field, parts in vars(self).items():
            setattr(self, field, np.concatenate(parts))

    def _add(self, below: int, names: np.ndarray, *others: np.ndarray | int) -> None:
        for parts, column, border in zip(vars(self).values(), (names, *others), (-1, 0, -1, below, 1, 1), strict=True):
            parts += [np.broadcast_to(column, names.shape).astype(np.int32), np.array([border], np.int32)]

    def match(self, a: np.ndarray, b: np.ndarray, onward: bool = True) -> np.ndarray:
        """How many symbols are equal from places ``a`` < ``b`` on, or back from the symbols before them."""
        a, b = (a + 1, b + 1) if onward else (a, b)
        result, active = np.zeros(len(a), np.int64), np.arange(len(a))
        steps = self.ahead if onward else self.behind
        nearest = (lambda x: self.child[x]) if onward else (lambda x: self.child[x + 1] - 1)
        while len(active):
            above, beside = self.parent[a], self.parent[b]
            up = (above >= 0) & (beside >= 0) & (self.name[above] == self.name[beside]) & (nearest(above) == a) & (nearest(beside) == b)
            equal = ~up & (self.name[a] == self.name[b])
            step = np.where(equal, np.minimum(steps[a], steps[b]), 0)
            result[active] += step * self.length[a]
            step = step if onward else -step
            a = np.where(up, above, np.where(equal, a + step, nearest(a)))
            b = np.where(up, beside, np.where(equal, b + step, nearest(b)))
            left = b >= 0
            active, a, b = active[left], a[left], b[left]
        return result

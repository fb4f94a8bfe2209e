"""A grammar of a sequence that tells how far two of its places agree.

Recompression shortens a sequence in turns. A turn replaces every block of one repeated symbol by
a symbol for (symbol, length), or every pair whose first symbol is on one side and whose second is
on the other side of a division of all symbols. What a stretch is replaced by depends on the
stretch alone but for its ends, so equal stretches become equal symbols. Two places are compared
by climbing while symbols agree and descending to the first word that differs: a few steps a
level, and each pair turn takes at least about a quarter off the length.

All steps are array operations over many places at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """One level of the grammar, and how its symbols make those of the level above.

    ``first`` has, for each symbol, the place of the first symbol it covers one level below, and
    one entry more for the end. ``up`` is the place of the symbol above; ``leads`` tells in a pair
    turn which symbols can only be the first of a pair, and is None in a block turn.
    """

    symbols: np.ndarray
    first: np.ndarray | None
    up: np.ndarray | None = None
    leads: np.ndarray | None = None


def _sides(symbols: np.ndarray, turn: int) -> np.ndarray:
    """A side for each symbol, as good as random and new in every turn."""
    salt = np.uint64((turn + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)
    mixed = (symbols.astype(np.uint64) ^ salt) * _MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIER) >> np.uint64(63) == 1


class Grammar:
    """The grammar of ``symbols``. Numbers below ``n_marks`` are marks: each occurs once, they
    are never replaced, and the sequence starts and ends with one."""

    def __init__(self, symbols: np.ndarray, n_marks: int):
        self.levels = [Level(symbols.astype(np.int64), None)]
        self.n_marks = n_marks
        self.unused = int(symbols.max()) + 1
        turn = 0
        while True:
            self._replace_blocks()
            top = self.levels[-1].symbols
            inner = top >= n_marks
            if not (inner[1:] & inner[:-1]).any():
                break
            self._replace_pairs(inner, turn)
            turn += 1

    def _add_level(self, starts: np.ndarray, changed: np.ndarray, second: np.ndarray, leads: np.ndarray | None) -> None:
        """A level with a symbol for each start; a changed one is named by (symbol, second)."""
        below = self.levels[-1]
        symbols = below.symbols[starts]
        names, _ = pd.factorize(symbols[changed] * (int(second.max()) + 1) + second)
        symbols[changed] = self.unused + names
        self.unused += int(names.max()) + 1
        opens = np.zeros(len(below.symbols), np.int64)
        opens[starts] = 1
        below.up, below.leads = np.cumsum(opens) - 1, leads
        self.levels.append(Level(symbols, np.append(starts, len(below.symbols))))

    def _replace_blocks(self) -> None:
        symbols = self.levels[-1].symbols
        new = symbols[1:] != symbols[:-1]
        if new.all():
            return
        starts = np.concatenate(([0], np.flatnonzero(new) + 1))
        lengths = np.diff(starts, append=len(symbols))
        self._add_level(starts, lengths > 1, lengths[lengths > 1], None)

    def _replace_pairs(self, inner: np.ndarray, turn: int) -> None:
        symbols = self.levels[-1].symbols
        side = _sides(symbols, turn)
        both = inner[:-1] & inner[1:]
        rising, falling = both & side[:-1] & ~side[1:], both & side[1:] & ~side[:-1]
        if np.count_nonzero(falling) > np.count_nonzero(rising):
            side, rising = ~side, falling
        if not rising.any():
            return
        starts = np.concatenate(([0], np.flatnonzero(~rising) + 1))
        changed = np.append(rising, False)[starts]
        self._add_level(starts, changed, symbols[starts[changed] + 1], side)

    def agreement(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from each place of ``left`` and ``right`` on: forwards, both
        places included (``step`` 1), or backwards (-1). Places of a pair differ."""
        a, b = left.copy(), right.copy()
        stop = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        for height, level in enumerate(self.levels):
            stop[active] = height
            active = active[level.symbols[a[active]] == level.symbols[b[active]]]
            if level.up is None:  # every symbol stands between marks here
                a[active] += step
                b[active] += step
                break
            x, y = a[active], b[active]
            if level.leads is not None:
                # A symbol that can only be at this end of a pair leaves nothing cut before it.
                moved = (level.leads[x] == (step < 0)) * step
                a[active], b[active] = x + moved, y + moved
            else:
                first = self.levels[height + 1].first
                rest = [first[level.up[z] + 1] - z if step > 0 else z - first[level.up[z]] + 1 for z in (x, y)]
                moved = np.minimum(*rest) * step
                a[active], b[active] = x + moved, y + moved
                active = active[rest[0] == rest[1]]
            a[active], b[active] = level.up[a[active]], level.up[b[active]]
        return self._descend(a, b, stop, right, step)

    def _descend(self, a: np.ndarray, b: np.ndarray, stop: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Words between ``right`` and the place where the symbols at a and b first differ."""
        for height in range(int(stop.max(initial=0)), 0, -1):
            active = np.flatnonzero(stop >= height)
            first, below = self.levels[height].first, self.levels[height - 1]
            x, y = a[active], b[active]
            inner_x, inner_y = (first[x], first[y]) if step > 0 else (first[x + 1] - 1, first[y + 1] - 1)
            shared = np.minimum(first[x + 1] - first[x], first[y + 1] - first[y])
            if below.leads is not None:
                shared = np.minimum(shared, 1)
            moved = np.where(below.symbols[inner_x] == below.symbols[inner_y], shared, 0) * step
            a[active], b[active] = inner_x + moved, inner_y + moved
        return (b - right) * step

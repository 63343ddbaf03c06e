"""Which lengths share a sequence: a packing plan for a whole corpus from its table of lengths.

A configuration is a set of lengths that fit one sequence. A linear program
asks how often to use each configuration so that all long pieces are covered
by few sequences. It is solved by multiplicative weights: the weight of a
length falls as it gets covered, and a knapsack table finds the configuration
of greatest weight. The solution is rounded to whole sequences, and what is
left over, with all short pieces, fills the gaps by best fit.

The plan only reads how often each length occurs, so its size and time depend
on the capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

#: Long pieces are planned in classes of 1/CLASSES of the capacity.
CLASSES = 256
#: Pieces of up to so many classes fill gaps. With many short pieces the second plan is better, else the first.
SHORT = (16, 96)
#: Configurations that the linear program may use.
STEPS = 1000
#: How fast the weight of a covered class falls.
FALL = 12.0


@dataclass
class Slots:
    """Where the n-th piece of each length goes. One entry stands for ``copies`` pieces in each of ``width`` sequences."""

    keys: np.ndarray  # length * 2**40 + number of the first piece, ascending
    width: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and number among those of equal length."""
        wanted = (lengths.astype(np.int64) << 40) + numbers
        at = np.searchsorted(self.keys, wanted, "right") - 1
        copy, column = np.divmod(wanted - self.keys[at], self.width[at])
        return self.sequence[at] + column, self.offset[at] + copy * lengths


def best_configuration(sizes: np.ndarray, weights: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset of items (index -> copies) of greatest weight whose sizes add up to at most ``capacity``."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        n = fitting[room]
        if n:
            sums = weights[:n] + best[room - sizes[:n]]
            item = int(sums.argmax())
            if sums[item] > best[room]:
                best[room], last[room] = sums[item], item
    found: dict[int, int] = defaultdict(int)
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            found[int(last[room])] += 1
            room -= int(sizes[last[room]])
    return found


def fractional_cover(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple, float]:
    """How often to use each configuration, as ((item, copies), ...) -> times, to cover ``demand`` about once."""
    used: dict[tuple, float] = defaultdict(float)
    least = float((sizes * demand).sum()) / capacity
    covered = np.zeros(len(sizes))
    total = 0.0
    for _ in range(4 * STEPS):
        if total >= least:
            break
        weights = sizes * np.exp(-FALL * (covered - covered.min()))
        found = best_configuration(sizes, weights, capacity)
        items, copies = np.array(list(found)), np.array(list(found.values()))
        times = min(least / STEPS, float((demand[items] / copies).min()))
        used[tuple(sorted(found.items()))] += times
        covered[items] += times * copies / demand[items]
        total += times
    return used


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """The better plan of those that ``plan_long`` makes for each value of ``SHORT``."""
    return min((plan_long(counts, capacity, short) for short in SHORT), key=lambda groups: sum(n for n, _ in groups))


def plan_long(counts: np.ndarray, capacity: int, short: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Returns (number of sequences, [(length, copies), ...]) for sequences of
    equal content. Every piece is placed exactly once.
    """
    left = np.asarray(counts, np.int64).copy()
    width = -(-capacity // CLASSES)
    top = capacity // width
    sizes = -(-np.arange(capacity + 1) // width)
    planned = (sizes > short) & (sizes < top)
    demand = np.bincount(sizes[planned], left[planned], top + 1)
    items = np.flatnonzero(demand)
    open_: dict[int, list] = defaultdict(list)
    if len(items):
        found = fractional_cover(items, demand[items], top)
        longest = {k: (k * width if k * width <= capacity else capacity) for k in items.tolist()}
        rest = demand[items].astype(np.int64)
        for config, times in sorted(found.items(), key=lambda x: (-x[1], x[0])):
            number = min(round(times), min(int(rest[i]) // copies for i, copies in config))
            if number:
                for i, copies in config:
                    rest[i] -= number * copies
                slots = [int(items[i]) for i, copies in config for _ in range(copies)]
                for n, content in exact_lengths(number, slots, left, longest):
                    free = capacity - sum(length * copies for length, copies in content)
                    open_[free].append((n, content))
    fill_gaps(left, capacity, open_)
    return [group for free in sorted(open_) for group in open_[free]]


def exact_lengths(number: int, slots: list[int], left: np.ndarray, longest: dict[int, int]):
    """Give ``number`` sequences real pieces for each slot's class, longest first, as groups of equal content."""
    runs = []
    for k in slots:
        own, need = [], number
        while need:
            while not left[longest[k]]:
                longest[k] -= 1
            n = min(need, int(left[longest[k]]))
            left[longest[k]] -= n
            own.append((longest[k], n))
            need -= n
        runs.append(own)
    while runs[0]:
        n = min(own[0][1] for own in runs)
        content: dict[int, int] = defaultdict(int)
        for own in runs:
            length, more = own[0]
            content[length] += 1
            own[:1] = [(length, more - n)] if more > n else []
        yield n, list(content.items())


def fill_gaps(left: np.ndarray, capacity: int, open_: dict[int, list]) -> None:
    """Place the pieces that are left, longest first, where they leave the least room; open sequences as needed."""
    has = np.zeros(capacity + 1, bool)
    has[[free for free, groups in open_.items() if groups]] = True
    for length in range(capacity, 0, -1):
        need = int(left[length])
        while need:
            free = length + int(has[length:].argmax())
            if has[free]:
                n, content = open_[free].pop()
            else:
                free, content = capacity, []
                n = max(1, need // (capacity // length))
            if n > need:
                open_[free].append((n - need, content))
                n = need
            copies = min(free // length, need // n)
            need -= n * copies
            has[free] = bool(open_[free])
            free -= copies * length
            open_[free].append((n, [*content, (length, copies)]))
            has[free] = True
        left[length] = 0


def slots(groups: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> Slots:
    """Number the sequences of a plan and tell where each piece goes."""
    next_number = [0] * (capacity + 1)
    rows, sequence = [], 0
    for n, content in groups:
        offset = 0
        for length, copies in content:
            rows.append(((length << 40) + next_number[length], n, sequence, offset))
            next_number[length] += n * copies
            offset += length * copies
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T.copy())

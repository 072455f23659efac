"""Patterns that pack a histogram of lengths into as few full sequences as possible.

A pattern is a multiset of lengths that fits one sequence.  The configuration
linear program asks for the fewest patterns that cover every length as often
as it occurs.

Where many lengths occur, there are patterns without a gap for nearly all of
them, and prices close to proportional to length are optimal
(:func:`fractional`).  If the result is above the lower bound, the program is
solved with free prices (:func:`priced_patterns`): multiplicative weights cover
the histogram with the patterns known so far, and a knapsack dynamic program
finds patterns that are worth more than one sequence at the resulting prices.
Whole multiples of the patterns are then taken, and what rounding leaves is
packed by best fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

#: Rounds, and how fast prices react to what is left uncovered.
ROUNDS = 12
RATE = 1.0
#: Shares of the fractional solution that rounding tries.
SHARES = (1.0, 0.95, 0.9, 0.8, 0.65, 0.5, 0.35, 0.2, 0.1)

#: Accuracy of a cover, searches for new patterns, and multiplications that one
#: cover may take.  Many lengths get a coarser cover, which costs sequences, not correctness.
STEP = 0.1
SEARCHES = 25
WORK = 100_000_000

Pattern = tuple[tuple[int, int], ...]  # (length, how often), longest first


def dearest_fill(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> list[int]:
    """For each room up to ``capacity`` the length to put in first so that what
    fits in is as dear as possible (0: nothing fits).  ``lengths`` ascend."""
    value, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        gains = value[room - lengths[: fitting[room]]] + prices[: fitting[room]]
        best = int(gains.argmax())
        value[room], first[room] = gains[best], lengths[best]
    return first.tolist()


def fractional(counts: np.ndarray, capacity: int) -> dict[Pattern, float]:
    """Patterns without a gap and how often each is used, not in whole numbers.

    Prices stay close to proportional to length, which is optimal while such
    patterns exist; the weights decide between patterns of equal length.
    """
    used: dict[Pattern, float] = {}
    need = np.zeros(capacity + 1)
    weight = np.arange(capacity + 1) / capacity
    lengths = np.flatnonzero(counts)
    for _ in range(ROUNDS if len(lengths) else 0):
        need += counts / ROUNDS
        first = dearest_fill(lengths * (1 + weight[lengths] / capacity), lengths, capacity)
        for length in lengths[::-1].tolist():
            pattern, room = {length: 1}, capacity - length
            while nxt := first[room]:
                pattern[nxt] = pattern.get(nxt, 0) + 1
                room -= nxt
            times = min(need[k] / n for k, n in pattern.items())
            if room == 0 and times > 0:
                for k, n in pattern.items():
                    need[k] -= times * n
                key = tuple(sorted(pattern.items(), reverse=True))
                used[key] = used.get(key, 0.0) + times
        weight *= np.exp(RATE * need / np.maximum(counts, 1))
        weight /= weight.max()
    return used


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """Pack longest first, each into the fullest sequence with room for it.

    Sequences with equal contents are handled together.
    """
    rooms: list[int] = []
    open_: dict[int, list[tuple[int, Pattern]]] = {}
    full: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                there, pattern = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, there, pattern = capacity, n, ()
            each = min(room // length, n)
            times = min(there, n // each)
            n -= times * each
            changed = [(room - each * length, times, (*pattern, (length, each)))]
            if there > times and pattern:
                changed.append((room, there - times, pattern))
            for left, k, content in changed:
                if not left:
                    full.append((k, content))
                    continue
                if left not in open_:
                    insort(rooms, left)
                open_.setdefault(left, []).append((k, content))
    return full + [x for group in open_.values() for x in group]


def cover(pool: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often to use each pattern (row of ``pool``) to cover ``need``, and prices of the lengths.

    The pattern that is worth most is used again and again, each time until it
    has covered one length by another step.  Covered lengths lose weight.  Prices
    are those with the best bound; no pattern of the pool is worth more than 1.
    """
    n_lengths = len(need)
    goal = np.log(max(n_lengths, 2)) / STEP ** 2
    share = pool / need  # what using a pattern once covers of each length
    size = 1 / share.max(axis=1)
    change = (1 - STEP) ** (share * size[:, None])
    used, weight, covered = np.zeros(len(pool)), np.ones(n_lengths), np.zeros(n_lengths)
    prices, bound = weight / need, 0.0
    for _ in range(int(min(2 * n_lengths * goal, WORK / pool.size)) + 1):
        worth = share @ weight
        best = int(worth.argmax())
        if weight.sum() > bound * worth[best]:
            bound, prices = weight.sum() / worth[best], weight / need / worth[best]
        used[best] += size[best]
        covered += share[best] * size[best]
        weight = weight * change[best]
        if covered.min() >= goal:
            break
        weight /= weight.max()
    return used / max(covered.mean(), 1e-9), prices


def priced_patterns(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and a pool of patterns (rows) among which the linear program's best are."""
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(np.float64)
    place = {length: i for i, length in enumerate(lengths.tolist())}
    pool = np.diag(capacity // lengths)
    known = {row.tobytes() for row in pool}
    for _ in range(SEARCHES):
        if pool.size * len(lengths) > WORK:
            break
        prices = cover(pool, need)[1]
        first, new = dearest_fill(prices, lengths, capacity), []
        for length in lengths.tolist():
            row, room = np.zeros(len(lengths), pool.dtype), capacity - length
            row[place[length]] = 1
            while nxt := first[room]:
                row[place[nxt]] += 1
                room -= nxt
            if row @ prices > 1 + 1e-6 and row.tobytes() not in known:
                known.add(row.tobytes())
                new.append(row)
        if not new:
            break
        pool = np.vstack((pool, *new))
    return lengths, pool


def _rounded(counts: np.ndarray, lengths: np.ndarray, pool: np.ndarray, share: float) -> tuple[list[tuple[int, Pattern]], np.ndarray]:
    """Take a ``share`` of a cover in whole numbers, cover the rest anew, and so on; and what is left."""
    left, taken = counts.copy(), []
    while left.any():
        there = left[lengths] > 0
        rows = np.flatnonzero(pool[:, there].any(axis=1) & ~pool[:, ~there].any(axis=1))
        if not len(rows) or not pool[rows][:, there].any(axis=0).all():
            break
        used, before = cover(pool[np.ix_(rows, there)], left[lengths][there].astype(np.float64))[0], len(taken)
        for k in np.argsort(-used, kind="stable"):
            row = pool[rows[k]]
            holds = row > 0
            times = min(int(share * used[k]), int((left[lengths[holds]] // row[holds]).min()))
            if times > 0:
                left[lengths[holds]] -= times * row[holds]
                taken.append((times, tuple((int(length), int(n)) for length, n in zip(lengths[holds][::-1], row[holds][::-1]))))
        if len(taken) == before:
            break
    return taken, left


def patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """``(times, pattern)`` that use up ``counts`` (index: length, from 0 to ``capacity``).

    The work depends on the number of different lengths, not on how often they
    occur.
    """
    counts = counts.astype(np.int64)
    sequences = lambda packed: sum(t for t, _ in packed)
    fewest = -(-int(counts @ np.arange(capacity + 1)) // capacity)
    solution = sorted(fractional(counts, capacity).items(), key=lambda x: (-x[1], x[0]))
    best: list[tuple[int, Pattern]] = []
    for share in SHARES:
        left, taken = counts.copy(), []
        for pattern, times in solution:
            if (whole := int(share * times)) > 0:
                taken.append((whole, pattern))
                for k, n in pattern:
                    left[k] -= whole * n
        packed = taken + best_fit(left, capacity)
        if not best or sequences(packed) < sequences(best):
            best = packed
    if sequences(best) > fewest:
        lengths, pool = priced_patterns(counts, capacity)
        for share in (1.0, 0.7, 0.4):
            taken, left = _rounded(counts, lengths, pool, share)
            packed = taken + best_fit(left, capacity)
            if sequences(packed) < sequences(best):
                best = packed
    return best

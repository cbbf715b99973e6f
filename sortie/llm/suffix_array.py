"""Linear-time suffix sorting by grouping.

Suffixes start in groups by their first symbol. The groups are visited from the
highest to the lowest; each suffix of a group points to the closest suffix
before it in a lower group, and the suffixes pointed at move up into groups of
their own. In the end a group holds the suffixes with one and the same longest
Lyndon prefix. A pass over the sorted suffixes then puts every group in order,
following the same pointers.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order. ``symbols`` are
    integers of any size; a suffix that is a prefix of another comes first."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    # A closing symbol below all others.
    text = np.append(np.unique(symbols, return_inverse=True)[1] + 1, 0)
    n = len(text)
    by_symbol = np.argsort(text, kind="stable")
    ordered = text[by_symbol]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(starts, n))
    group_of = np.empty(n, np.int64)
    group_of[by_symbol] = np.repeat(starts, sizes)
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)

    slots, group, at = by_symbol.tolist(), group_of.tolist(), place.tolist()
    size = dict(zip(starts.tolist(), sizes.tolist()))
    before = [-1] * n  # closest earlier suffix of a lower group
    end = n
    while end > 1:
        start = group[slots[end - 1]]
        pointed: dict[int, int] = {}
        members = slots[start:end]
        if len(members) > 1:
            members.sort()
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if len(pointed) == 1:
            moves = [[next(iter(pointed))]]
        else:
            # The more pointers, the higher; one new group for each old one.
            sets: dict[tuple[int, int], list[int]] = defaultdict(list)
            for j, count in pointed.items():
                sets[-count, group[j]].append(j)
            moves = [sets[key] for key in sorted(sets)]
        for moving in moves:
            old = group[moving[0]]
            new = old + size[old] - len(moving)
            if new == old:
                continue
            last = old + size[old] - 1
            for j in moving:
                here, other = at[j], slots[last]
                slots[here], slots[last] = other, j
                at[other], at[j] = here, last
                last -= 1
            for j in moving:
                group[j] = new
            size[old] -= len(moving)
            size[new] = len(moving)
        end = start

    out = [-1] * n
    out[0] = n - 1
    free = {g: g for g in size}
    waiting = bytearray(b"\x01") * n
    waiting[n - 1] = 0
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and waiting[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            waiting[j] = 0
            j = before[j]
    return np.array(out[1:], np.int64)

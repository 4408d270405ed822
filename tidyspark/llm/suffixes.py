"""Suffix arrays by linear grouping, for the texts that a task has at hand.

Suffixes are first grouped by their longest prefix that is a Lyndon word.
Groups are processed from the largest down: every member looks up the nearest
suffix before it in a smaller group, and that suffix's prefix grows by the
member's, which moves it to a new group just above its old one.  Once all groups
are final, one pass puts the suffixes of each group in order, following the same
pointers.  Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` (numbers from 0) in order, a suffix that ends being the smaller."""
    size = len(symbols) + 1
    text = np.append(np.asarray(symbols, np.int64) + 1, 0)  # the end mark is the smallest symbol
    by_symbol = np.argsort(text, kind="stable")
    starts = np.searchsorted(text[by_symbol], text)
    order = by_symbol.tolist()
    group = starts.tolist()  # of each suffix: the place in ``order`` at which its group starts
    place = np.empty(size, np.int64)
    place[by_symbol] = np.arange(size)
    place = place.tolist()
    end = [0] * size  # of each group, by its start: the place after its last member
    for first, last in zip(*np.unique(starts, return_counts=True), strict=True):
        end[first] = int(first + last)
    before = [-1] * size
    high = size
    while high:
        low = group[order[high - 1]]
        if high - low == 1:  # by far the most groups: the same steps for one member
            s = order[low]
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = before[p]
            before[s] = p
            high = low
            if p >= 0:
                old = group[p]
                last = end[old] - 1
                if last != old:
                    here, other = place[p], order[last]
                    order[here], order[last] = other, p
                    place[other], place[p] = here, last
                    end[old], group[p] = last, last
                    end[last] = last + 1
            continue
        members = order[low:high]
        members.sort()
        found: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = before[p]
            before[s] = p
            if p >= 0:
                found[p] = found.get(p, 0) + 1
        high = low
        # a prefix that grows by more members of the group is the larger one
        if len(found) == 1:
            layers = [list(found)]
        else:
            most = max(found.values(), default=0)
            layers = [list(found)] if most == 1 else [[p for p, n in found.items() if n == k] for k in sorted(set(found.values()), reverse=True)]
        for layer in layers:
            touched = {}
            for p in layer:
                old = group[p]
                last = end[old] - 1
                end[old] = last
                here, other = place[p], order[last]
                order[here], order[last] = other, p
                place[other], place[p] = here, last
                touched.setdefault(old, []).append(p)
            for old, moved in touched.items():
                new = end[old]
                end[new] = new + len(moved)
                for p in moved:
                    group[p] = new
    free = list(range(size))  # of each group, by its start: the next place to fill
    result = [-1] * size
    done = bytearray(size)
    result[0] = size - 1
    done[size - 1] = 1
    for i in range(size):
        s = result[i] - 1
        while s >= 0 and not done[s]:
            g = group[s]
            result[free[g]] = s
            free[g] += 1
            done[s] = 1
            s = before[s]
    return np.array(result[1:], np.int64)

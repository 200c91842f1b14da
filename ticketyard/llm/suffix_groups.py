"""Linear-time suffix sorting by groups, without renaming and without recursion.

The Lyndon prefix of a suffix is its part up to the next smaller suffix. Suffixes are first grouped by their Lyndon prefix:
groups start as equal first symbols and are processed in descending order. Every suffix of a group looks back to the
nearest smaller one, whose Lyndon prefix thereby grows and which moves to a higher group. Once all groups are final, suffixes
take their places in ascending order: whoever ends where a placed suffix begins comes next in its own group.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix its group, named by the group's first place in the order, and its nearest smaller suffix before it."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    firsts = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[:1]] - 1))
    sizes = np.diff(firsts, append=n)
    named = np.empty(n, np.int64)
    named[order] = np.repeat(firsts, sizes)
    group, size, previous = named.tolist(), [0] * n, [-1] * n
    first_of, members, order = [0] * n, {}, order.tolist()
    for first, k in zip(firsts.tolist(), sizes.tolist(), strict=True):
        size[first], first_of[first + k - 1], members[first] = k, first, order[first : first + k]

    def move(suffixes: list[int], old: int) -> None:
        """Puts suffixes of group `old` into a group of their own right behind it."""
        left = size[old] - len(suffixes)
        if left:
            new = old + left
            size[old], size[new] = left, len(suffixes)
            first_of[new - 1], first_of[new + len(suffixes) - 1], members[new] = old, new, suffixes
            for suffix in suffixes:
                group[suffix] = new

    last = n - 1
    while last >= 0:
        first = first_of[last]
        last = first - 1
        grown: dict[int, int] = {}
        own = [i for i in members.pop(first) if group[i] == first]
        own.sort()
        for i in own:
            j = i - 1
            while j >= 0 and group[j] > first:
                j = previous[j]
            if j >= 0 and group[j] == first:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        if len(grown) == 1:
            move([*grown], group[next(iter(grown))])
            continue
        # The more often a prefix grew by this group's, the greater it is now.
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for times, old in sorted(moves):
            move(moves[times, old], old)
    return group, previous


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of whole numbers in lexicographic order; a prefix comes before what it begins."""
    group, previous = _lyndon_groups(symbols)
    n = len(group)
    order, free, placed = [n] * n, list(range(n)), bytearray(n)
    for at in range(-1, n):
        suffix = (n if at < 0 else order[at]) - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            order[free[own]] = suffix
            free[own] += 1
            placed[suffix] = 1
            suffix = previous[suffix]
    return np.array(order, np.int64)

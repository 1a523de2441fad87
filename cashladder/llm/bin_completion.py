"""Bin completion over a histogram of sizes.

The number of items may be unbounded; the number of distinct sizes is not, and
neither is the work here.  A plan is a list of fillings, each with the number of
bins that repeat it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

#: Fillings tried per bin, and bins tried in all, before the best plan so far is taken.
BRANCHES = 3
STEPS = 20_000

Plan = list[tuple[tuple[int, ...], int]]


def _times(filling: tuple[int, ...], counts: dict[int, int]) -> int:
    return min(counts[x] // filling.count(x) for x in set(filling))


def _take(counts: dict[int, int], filling: tuple[int, ...], times: int) -> None:
    for x in filling:
        counts[x] -= times
        if not counts[x]:
            del counts[x]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Fill one bin after another with the largest item that still fits."""
    counts, plan = dict(counts), []
    while counts:
        left, filling, sizes = capacity, (), sorted(counts)
        while (k := bisect_right(sizes, left)) and sizes:
            x = sizes[k - 1]
            filling, left = (*filling, x), left - x
            if filling.count(x) == counts[x]:
                sizes.remove(x)
        times = _times(filling, counts)
        _take(counts, filling, times)
        plan.append((filling, times))
    return plan


def _dominated(filling: tuple[int, ...], waste: int, sizes: list[int]) -> bool:
    """Whether one larger item would fit in place of one or two of these; then the smaller ones can wait."""
    parts = {*filling, *(a + b for i, a in enumerate(filling) for b in filling[i + 1 :])}
    return any((k := bisect_right(sizes, x + waste)) and sizes[k - 1] > x for x in parts) if waste else False


def fillings(largest: int, counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Undominated ways to complete the bin of the largest item, least waste first."""
    sizes, found = sorted(counts), {}
    for second in reversed(sizes[: bisect_right(sizes, capacity - largest)]):
        if second == largest and counts[largest] < 2:
            continue
        filling, left = (largest, second), capacity - largest - second
        while k := bisect_right(sizes, left):
            x = next((sizes[i] for i in range(k - 1, -1, -1) if filling.count(sizes[i]) < counts[sizes[i]]), None)
            if x is None:
                break
            filling, left = (*filling, x), left - x
        found.setdefault(filling, left)
        if sum(not w for w in found.values()) >= BRANCHES:
            break
    ranked = sorted(found, key=lambda f: (found[f], len(f)))
    return [f for f in ranked if not _dominated(f[1:], found[f], sizes)][:BRANCHES] or ranked[:1] or [(largest,)]


def pack(counts: dict[int, int], capacity: int) -> Plan:
    """As few bins as the search finds for ``counts`` items of each size (1 to ``capacity``).

    Depth first over the fillings of the largest remaining item.  A branch ends when its bins so far and the least
    that the rest needs can't beat the best plan, which starts as the best-fit one.
    """
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    bound = -(-sum(x * n for x, n in counts.items()) // capacity)
    steps = 0

    def branches(left: dict[int, int]) -> Iterator[tuple[int, ...]]:
        return iter(fillings(max(left), left, capacity))

    if counts and fewest > bound:
        stack = [(dict(counts), 0, branches(counts))]
        plan: Plan = []
        while stack and steps < STEPS and fewest > bound:
            left, used, ways = stack[-1]
            filling = next(ways, None)
            if filling is None:
                stack.pop()
                if plan:
                    plan.pop()
                continue
            steps += 1
            times = _times(filling, left)
            rest = dict(left)
            _take(rest, filling, times)
            if used + times + -(-sum(x * n for x, n in rest.items()) // capacity) >= fewest:
                continue
            if not rest:
                best, fewest = [*plan, (filling, times)], used + times
                continue
            plan.append((filling, times))
            stack.append((rest, used + times, branches(rest)))
    return best

"""Compressed radix trie over byte strings; its terminals keep a best identifier and a count."""

from __future__ import annotations

from collections.abc import Callable, Iterator


def shared_prefix(a: bytes, b: bytes, start: int, end: int) -> int:
    """First position from ``start`` on, ``end`` at most, where ``a`` and ``b`` differ."""
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:
        middle = (start + end) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle
    return start


class Node:
    """The bytes ``text[start of the edge:end]`` lead here; ``weight``: bytes of the texts that end below."""

    __slots__ = ("text", "end", "below", "best", "count", "weight")

    def __init__(self, text: bytes, end: int):
        self.text, self.end, self.below = text, end, {}
        self.best, self.count, self.weight = None, 0, 0


class PatriciaTrie:
    """Each distinct byte string ends at a node of its own, whatever its length or hash."""

    def __init__(self, better: Callable = min):
        self.root, self.better = Node(b"", 0), better

    def insert(self, text: bytes, best: int | None, count: int = 1) -> bool:
        """Add a string; whether it is new or ``best`` is better than its identifiers so far."""
        node, path = self.root, [self.root]
        while node.end < len(text):
            at = node.end
            child = node.below.get(text[at])
            if child is None:
                child = Node(text, len(text))
            else:
                same = shared_prefix(child.text, text, at, min(child.end, len(text)))
                if same < child.end:  # the edge is cut in two
                    upper = Node(text, same)
                    upper.below[child.text[same]] = child
                    upper.weight = child.weight
                    child = upper
            node.below[text[at]] = node = child
            path.append(node)
        new, before = not node.count, node.best
        if new:
            node.text = text
            for x in path:
                x.weight += len(text) + 64
        node.count += count
        node.best = best if node.best is None else node.best if best is None else self.better(node.best, best)
        return new or node.best != before

    def terminals(self, node: Node | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Text, best identifier and count of every string that ends at or below ``node``."""
        stack = [node or self.root]
        while stack:
            node = stack.pop()
            if node.count:
                yield node.text, node.best, node.count
            stack += node.below.values()

    def spill(self, most: int) -> Iterator[tuple[bytes, int | None, int]]:
        """Give out and forget whole subtrees, heaviest first, until the trie weighs ``most`` at most."""
        while self.root.weight > most:
            path = [self.root]
            while path[-1].below and (len(path) == 1 or path[-1].weight > most):
                path.append(max(path[-1].below.values(), key=lambda x: x.weight))
            if len(path) == 1:
                return
            out = path.pop()
            yield from self.terminals(out)
            del path[-1].below[next(k for k, v in path[-1].below.items() if v is out)]
            for x in path:
                x.weight -= out.weight

"""A z-fast trie over sequences that are given as chains of prefix digests.

Nodes are compacted: one stands for all depths above ``low`` up to ``high``
that the same sequences share. It is hashed under the prefix at its handle, the
depth in that range that is divisible by the highest power of two. The place
where a sequence leaves the trie is so found with a number of lookups that
grows with the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that is divisible by the highest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


@dataclass
class Node:
    low: int
    high: int
    #: Prefix digests of a sequence below this node, by depth.
    path: list[bytes]
    parent: Node | None
    #: Sequences that end here; after ``gather``, those that end here or below.
    count: int = 0
    least: int | None = None

    def add(self, count: int, least: int) -> None:
        self.count += count
        self.least = least if self.least is None else min(self.least, least)


class FatTrie:
    """Counts sequences and their smallest id by prefix. A path holds a digest for each depth from 0, the root."""

    def __init__(self, root: bytes):
        self.root = Node(-1, 0, [root], None)
        self.by_handle = {root: self.root}
        #: The node whose depths begin with a prefix.
        self.by_first = {root: self.root}

    def __len__(self) -> int:
        return len(self.by_first)

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node that shares a depth with the path, by binary search over handles."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            node = self.by_handle.get(path[middle])
            if node is None:
                high = middle - 1
            else:
                found, low = node, node.high
        if found.high + 1 < len(path) and path[found.high] == found.path[found.high]:
            # the path may leave an edge below before that edge's handle
            found = self.by_first.get(path[found.high + 1], found)
        return found

    def insert(self, batch: dict[tuple[bytes, ...], tuple[int, int]]) -> None:
        """Add distinct paths, each with its number of sequences and their smallest id."""
        for path, (count, least) in batch.items():
            node = self.exit_node(path)
            shared, end = node.low + 1, min(node.high, len(path) - 1)
            while shared < end:  # the last depth of the node that the path has too
                middle = (shared + end + 1) // 2
                if path[middle] == node.path[middle]:
                    shared = middle
                else:
                    end = middle - 1
            if shared < node.high:
                node = self._split(node, shared)
            if shared < len(path) - 1:
                node = self._enter(Node(shared, len(path) - 1, path, node))
            node.add(count, least)

    def _enter(self, node: Node) -> Node:
        self.by_handle[node.path[two_fattest(node.low, node.high)]] = node
        self.by_first[node.path[node.low + 1]] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Cut a node behind ``depth``; returns the upper part."""
        upper = Node(node.low, depth, node.path, node.parent)
        node.low, node.parent = depth, upper
        self._enter(upper)
        self._enter(node)
        return upper

    def gather(self) -> None:
        """Add up what ends at or below each node. Nothing can be inserted after that."""
        for node in sorted(self.by_first.values(), key=lambda node: -node.low):
            if node.parent is not None:
                node.parent.add(node.count, node.least)

    def expanded(self) -> Iterator[tuple[int, bytes, bytes | None, int, int]]:
        """Every depth of every node: depth, prefix, the prefix above, count and smallest id."""
        for node in self.by_first.values():
            for depth in range(node.low + 1, node.high + 1):
                yield depth, node.path[depth], node.path[depth - 1] if depth else None, node.count, node.least

"""A compressed radix (Patricia) trie that tracks the canonical id of each byte string."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

# Memory overhead per key, excluding its own bytes: up to two nodes and a terminal.
_KEY_OVERHEAD_BYTES = 800


@dataclass
class Terminal:
    """Aggregates for one key: its minimum id, its row count, and the tasks that read its rows."""

    smallest_id: int | None = None
    rows: int = 0
    origins: set[int] = field(default_factory=set)

    def add(self, min_id: int | None, row_count: int, origin: int) -> None:
        if self.smallest_id is None or (
            min_id is not None and min_id < self.smallest_id
        ):
            self.smallest_id = min_id
        self.rows += row_count
        self.origins.add(origin)


@dataclass
class _Node:
    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    terminal: Terminal | None = None


class RadixTrie:
    """A trie with multi-byte edge labels. Keys share a terminal only if they are byte-identical."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.added_bytes = 0

    def insert(self, key: bytes) -> Terminal:
        """Return the terminal for `key`, creating it if the key is new."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.added_bytes += len(child.label)
            elif not key.startswith(child.label, depth):
                prefix = commonprefix(
                    [child.label, key[depth : depth + len(child.label)]]
                )
                child.label = child.label[len(prefix) :]
                child = _Node(prefix, {child.label[0]: child})
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.terminal is None:
            node.terminal = Terminal()
            self.added_bytes += _KEY_OVERHEAD_BYTES
        return node.terminal

    def spill(self, active_prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
        """Evict and yield the entries of every subtree branching off the path to `active_prefix`.

        `active_prefix` must be a prefix of a stored key.
        """
        self.added_bytes = 0
        node, path = self._root, b""
        while len(path) < len(active_prefix):
            next_node = node.children.pop(active_prefix[len(path)])
            while node.children:
                yield from _drain_subtree(node.children.popitem()[1], path)
            node.children[next_node.label[0]] = next_node
            node, path = next_node, path + next_node.label

    def drain(self) -> Iterator[tuple[bytes, Terminal]]:
        """Clear the trie and return an iterator over the removed entries."""
        root, self._root, self.added_bytes = self._root, _Node(b""), 0
        return _drain_subtree(root, b"")


def _drain_subtree(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(root, prefix)]
    while stack:
        node, path = stack.pop()
        path += node.label
        if node.terminal is not None:
            yield path, node.terminal
        stack.extend((child, path) for child in node.children.values())
        node.children = {}

"""A compressed radix trie (Patricia trie) keyed by full byte strings."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any


@dataclass(slots=True)
class Terminal:
    """The entry for one distinct key: its minimum rank, the item with that rank (`owner`), and the insert count."""

    rank: Any
    owner: Any
    count: int = 1


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict = field(default_factory=dict)
    terminal: Terminal | None = None


class RadixTrie:
    """A trie in which keys with a common prefix share edges, so duplicate keys are stored once."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    def insert(self, key: bytes, rank: Any, item: Any) -> tuple[Any, Any]:
        """Insert an item. Return the key's minimum-rank item and the discarded duplicate (None for a new key)."""
        node = self._reach(key)
        if node.terminal is None:
            node.terminal = Terminal(rank, item)
            return item, None
        terminal = node.terminal
        if rank < terminal.rank:
            terminal.rank, terminal.owner, item = rank, item, terminal.owner
        terminal.count += 1
        return terminal.owner, item

    def spill(self, keep: bytes | None = None) -> Iterator[Terminal]:
        """Evict all keys except those with the prefix `keep`, and yield the evicted terminals."""
        if keep is None:
            root, self._root = self._root, _Node(b"")
            yield from _iter_terminals([root])
            return
        node, depth = self._root, 0
        while depth < len(keep):
            if node.terminal is not None:
                yield node.terminal
            child = node.children.get(keep[depth])
            keep_child = child is not None and child.label.startswith(
                keep[depth : depth + len(child.label)]
            )
            evicted = [
                other
                for other in node.children.values()
                if not (keep_child and other is child)
            ]
            node.terminal, node.children = None, (
                {keep[depth]: child} if keep_child else {}
            )
            yield from _iter_terminals(evicted)
            if not keep_child:
                return
            node, depth = child, depth + len(child.label)

    def _reach(self, key: bytes) -> _Node:
        """Get or create the node for `key`, adding a leaf or splitting an edge as needed."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(child.label, key, depth)
                branch = node.children[key[depth]] = _Node(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label, child = child.label[prefix_len:], branch
            node, depth = child, depth + len(child.label)
        return node


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the common prefix length of `label` and `key[depth:]`, assuming 0 < length < len(label)."""
    low, high = 1, len(label)
    while high - low > 1:
        mid = min(2 * low, (low + high) // 2)
        low, high = (mid, high) if key.startswith(label[:mid], depth) else (low, mid)
    return low


def _iter_terminals(stack: list[_Node]) -> Iterator[Terminal]:
    while stack:
        node = stack.pop()
        stack.extend(node.children.values())
        if node.terminal is not None:
            yield node.terminal

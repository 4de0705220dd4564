"""AVL tree of open shards ordered by remaining capacity, for best-fit bin packing."""

from __future__ import annotations

from typing import NamedTuple

Entry = tuple[int, int]


class _Node(NamedTuple):
    left: _Node | None
    entry: Entry
    right: _Node | None
    height: int


class CapacityTree:
    """Sorted collection of ``(capacity, shard_id)`` entries with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, capacity: int, shard_id: int) -> None:
        self._root = _insert(self._root, (capacity, shard_id))

    def pop_tightest(self, size: int) -> Entry | None:
        """Remove and return the entry with the smallest capacity that fits ``size``. Ties go to the lowest shard id."""
        self._root, entry = _pop_best_fit(self._root, size)
        return entry


def _insert(node: _Node | None, entry: Entry) -> _Node:
    if node is None:
        return _make_node(None, entry, None)
    if entry < node.entry:
        return _rebalance(_insert(node.left, entry), node.entry, node.right)
    return _rebalance(node.left, node.entry, _insert(node.right, entry))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Node | None, Entry | None]:
    if node is None:
        return None, None
    if node.entry[0] < size:
        right, best_fit = _pop_best_fit(node.right, size)
        return (
            _rebalance(node.left, node.entry, right) if best_fit else node
        ), best_fit
    left, best_fit = _pop_best_fit(node.left, size)
    if best_fit:
        return _rebalance(left, node.entry, node.right), best_fit
    right, successor = _pop_best_fit(node.right, size)
    return (_rebalance(left, successor, right) if successor else left), node.entry


def _rebalance(left: _Node | None, entry: Entry, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(left.right):
            return _make_node(
                left.left, left.entry, _make_node(left.right, entry, right)
            )
        pivot = left.right
        return _make_node(
            _make_node(left.left, left.entry, pivot.left),
            pivot.entry,
            _make_node(pivot.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(right.left):
            return _make_node(
                _make_node(left, entry, right.left), right.entry, right.right
            )
        pivot = right.left
        return _make_node(
            _make_node(left, entry, pivot.left),
            pivot.entry,
            _make_node(pivot.right, right.entry, right.right),
        )
    return _make_node(left, entry, right)


def _make_node(left: _Node | None, entry: Entry, right: _Node | None) -> _Node:
    return _Node(left, entry, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0

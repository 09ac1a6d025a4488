"""Immutable AVL tree of distinct keys, with insert and pop-ceiling for best-fit packing. ``None`` is the empty tree."""

from __future__ import annotations

from typing import NamedTuple


class Node(NamedTuple):
    left: Node | None
    key: tuple
    right: Node | None
    height: int


def insert(tree: Node | None, key: tuple) -> Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def pop_ceiling(
    tree: Node | None, lower_bound: tuple
) -> tuple[tuple | None, Node | None]:
    """Return the smallest key >= ``lower_bound`` (or None) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        key, right = pop_ceiling(tree.right, lower_bound)
        return key, _rebalance(tree.left, tree.key, right)
    key, left = pop_ceiling(tree.left, lower_bound)
    if key is not None:
        return key, _rebalance(left, tree.key, tree.right)
    successor, right = pop_ceiling(tree.right, lower_bound)
    return tree.key, left if successor is None else _rebalance(left, successor, right)


def height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key: tuple, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(height(left), height(right)))


def _rebalance(left: Node | None, key: tuple, right: Node | None) -> Node:
    """Build a balanced node from two subtrees whose heights differ by at most two, rotating if needed."""
    if height(left) > height(right) + 1:
        inner = left.right
        if height(inner) > height(left.left):
            return _make_node(
                _make_node(left.left, left.key, inner.left),
                inner.key,
                _make_node(inner.right, key, right),
            )
        return _make_node(left.left, left.key, _make_node(inner, key, right))
    if height(right) > height(left) + 1:
        inner = right.left
        if height(inner) > height(right.right):
            return _make_node(
                _make_node(left, key, inner.left),
                inner.key,
                _make_node(inner.right, right.key, right.right),
            )
        return _make_node(_make_node(left, key, inner), right.key, right.right)
    return _make_node(left, key, right)

"""An R-tree over count vectors, joined with itself to find sets that may overlap enough.

A set is a point: how many of its members fall into each of ``GROUPS`` groups. Two sets cannot share
more members than the sum of the smaller count of each group. The same holds for two boxes of points
with their greatest counts, so whole branches are ruled out at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 128
LEAF = 32


def group_counts(values: np.ndarray) -> np.ndarray:
    """The point of a set of 64-bit hashes."""
    return np.bincount((values >> np.uint64(57)).astype(np.int64), minlength=GROUPS).astype("<u4")


@dataclass
class Node:
    """A branch of the tree: its members, the greatest count in each group and the smallest set."""

    members: np.ndarray
    greatest: np.ndarray
    smallest: int
    parts: tuple[Node, Node] | None


def build(points: np.ndarray, members: np.ndarray) -> Node:
    """Halve the points along the group in which they differ most, until few are left."""
    own = points[members]
    parts = None
    if len(members) > LEAF:
        order = members[np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")]
        parts = tuple(build(points, np.sort(half)) for half in np.array_split(order, 2))
    return Node(members, own.max(0), int(own.sum(1).min()), parts)


def possible_links(points: np.ndarray, components: np.ndarray, share: int, spanning: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components whose counts allow ``share`` per cent of common members.

    With ``spanning`` a pair joins its components for the rest of the search, so that there are fewer
    pairs than points; otherwise all pairs are found.
    """
    labels = np.unique(components, return_inverse=True)[1]
    sizes = points.sum(1, dtype=np.int64)
    root = build(points, np.arange(len(points)))
    stack, found = [(root, root)], [np.empty((2, 0), np.int64)]
    while stack:
        a, b = stack.pop()
        at = labels[a.members[0]]
        if (labels[a.members] == at).all() and (labels[b.members] == at).all():
            continue
        if (100 + share) * int(np.minimum(a.greatest, b.greatest).sum()) < share * (a.smallest + b.smallest):
            continue
        if a.parts and a is b:
            stack += [(a.parts[1], a.parts[1]), (a.parts[0], a.parts[1]), (a.parts[0], a.parts[0])]
        elif a.parts or b.parts:
            stack += [(x, y) for y in reversed(b.parts or (b,)) for x in reversed(a.parts or (a,))]
        else:
            for i in a.members:
                others = b.members[(labels[b.members] != labels[i]) & ((b.members > i) | (a is not b))]
                common = np.minimum(points[others], points[i]).sum(1, dtype=np.int64)
                others = others[(100 + share) * common >= share * (sizes[others] + sizes[i])]
                if spanning and len(others):
                    joined, first = np.unique(labels[others], return_index=True)
                    others = others[first]
                    labels[np.isin(labels, joined)] = labels[i]
                found.append(np.stack([np.full(len(others), i), others]))
    return tuple(np.concatenate(found, 1))

"""Group sets whose Jaccard similarity reaches a threshold, by means of a prefix tree."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np


class Groups:
    """Disjoint groups of the numbers below ``n`` that can be united."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def unite(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


class Node:
    """A run of members that all sets below share, in the tree's common order."""

    __slots__ = ("run", "children", "ends", "member", "alike", "shortest", "longest")

    def __init__(self, run: np.ndarray, member: int, size: int) -> None:
        self.run, self.children, self.ends = run, {}, []
        self.member, self.alike = member, True  # whether all sets below were in one group when inserted
        self.shortest = self.longest = size


class PrefixTree:
    """Sets of ranks, the most frequent first, so that similar sets share long paths."""

    def __init__(self, groups: Groups, ranks: int, percent: int) -> None:
        self.groups, self.percent = groups, percent
        self.root = Node(np.zeros(0, np.int64), -1, 0)
        self.wanted = np.zeros(ranks, dtype=bool)

    def link(self, member: int, ranks: np.ndarray) -> None:
        """Unite ``member`` with every earlier set that is similar enough, then insert it."""
        size, percent, groups = len(ranks), self.percent, self.groups
        self.wanted[ranks] = True
        own, ordered = groups.find(member), ranks.tolist()
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, depth, shared = stack.pop()
            if node.alike and groups.find(node.member) == own:
                continue  # everything below is linked already
            if 100 * node.longest < percent * size or 100 * size < percent * node.shortest:
                continue
            depth += len(node.run)
            shared += int(np.count_nonzero(self.wanted[node.run]))
            left = min(size - bisect_right(ordered, int(node.run[-1])), node.longest - depth)
            union = size + depth - shared  # at least
            if 100 * (shared + left) < percent * union:
                continue
            if node.ends and 100 * shared >= percent * union:
                for other in node.ends:
                    groups.unite(member, other)
                own = groups.find(member)
            stack.extend((child, depth, shared) for child in node.children.values())
        self.wanted[ranks] = False
        self.insert(member, ranks)

    def insert(self, member: int, ranks: np.ndarray) -> None:
        node, at, own = self.root, 0, self.groups.find(member)
        while at < len(ranks):
            child = node.children.get(int(ranks[at]))
            if child is None:
                child = node.children[int(ranks[at])] = Node(ranks[at:], member, len(ranks))
                child.ends.append(member)
                return
            length = min(len(child.run), len(ranks) - at)
            differ = np.flatnonzero(child.run[:length] != ranks[at : at + length])
            same = int(differ[0]) if len(differ) else length
            if same < len(child.run):  # split the run where the new set leaves it
                upper = Node(child.run[:same], child.member, child.shortest)
                upper.alike, upper.longest = child.alike, child.longest
                node.children[int(ranks[at])] = upper
                child.run = child.run[same:]
                upper.children[int(child.run[0])] = child
                child = upper
            child.alike = child.alike and self.groups.find(child.member) == own
            child.shortest, child.longest = min(child.shortest, len(ranks)), max(child.longest, len(ranks))
            node, at = child, at + same
        node.ends.append(member)


def overlap_needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many members a set of this size must share with any set that is similar enough."""
    return -(-percent * size // 100)


def group_similar(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first set of its group; groups are joined by pairs of ``percent`` Jaccard similarity.

    Two similar sets share one of the rarest members of each, which splits the sets into parts; each part
    is joined by a prefix tree.  Empty sets link with nothing.
    """
    groups, parts = Groups(len(sets)), Groups(len(sets))
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if not sizes.sum():
        return groups.parent
    _, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ranked = [np.sort(r) for r in np.split(rank[index], np.cumsum(sizes)[:-1])]
    tails = sizes - overlap_needed(sizes, percent) + 1
    rarest = np.concatenate([r[len(r) - tail :] if len(r) else r for r, tail in zip(ranked, tails.tolist(), strict=True)])
    owner = np.repeat(np.arange(len(sets)), np.where(sizes > 0, tails, 0))
    order = np.lexsort((owner, rarest))
    rarest, owner = rarest[order], owner[order]
    for k in np.flatnonzero(rarest[1:] == rarest[:-1]).tolist():
        parts.unite(int(owner[k]), int(owner[k + 1]))
    trees: dict[int, PrefixTree] = {}
    shared = {parts.find(k) for k in range(len(sets)) if parts.find(k) != k}
    for k in range(len(sets)):
        part = parts.find(k)
        if part in shared and len(ranked[k]):
            if part not in trees:
                trees[part] = PrefixTree(groups, len(counts), percent)
            trees[part].link(k, ranked[k])
    return [groups.find(k) for k in range(len(sets))]

"""Ternary search trees over the turns of sorted conversations, and merging the trees of neighbouring ranges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count - 1``, the middle first, then the middle of each half, and so on."""
    spans = [(0, count)]
    for start, stop in spans:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            spans += [(start, middle), (middle + 1, stop)]


class TurnTree:
    """A ternary search tree of number sequences.  Node 0 is the root; as a link, 0 means none."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.first = [0], [0], [0]  # siblings on either side, and any child

    def _new(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.lower, self.higher, self.first):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: Sequence[int]) -> int:
        """The node of a sequence, made if it is new."""
        node = 0
        for turn in turns:
            links, at = self.first, node
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.lower if turn < self.turn[at] else self.higher
            if not links[at]:
                links[at] = self._new(turn, node)
            node = links[at]
        return node

    def walk(self) -> list[int]:
        """All nodes, each before those below it."""
        seen, ahead = [], [0]
        while ahead:
            node = ahead.pop()
            seen.append(node)
            ahead += [links[node] for links in (self.lower, self.higher, self.first) if links[node]]
        return seen

    def path(self, node: int) -> list[int]:
        """The nodes from the root down to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


# A node of one range, or (``edge`` is -1) a conversation below the node where it ends.  ``edge`` numbers the nodes that
# neighbouring ranges may hold too, from the top down; ``key`` and ``size`` of their last turn are needed to merge them.
NODES = pa.schema(
    [(name, pa.int64()) for name in ("shard", "node", "edge", "parent", "parent_conv_id", "conv_id", "depth", "size")]
    + [("key", pa.binary())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved")]
)


def tree_of_range(shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations (``conv_id``, ``turns``, ``sizes``), sorted by turns and id.

    Nodes on the path of the first or the last conversation may go on in another range.  What they pass up to their
    parents is left out here and added when ranges are merged.
    """
    turns = rows["turns"].combine_chunks()
    ids = rows["conv_id"].to_numpy()
    bounds = turns.offsets.to_numpy()
    coded = turns.flatten().dictionary_encode()
    rank = np.argsort(pc.sort_indices(coded.dictionary).to_numpy())
    codes = rank[coded.indices.to_numpy()].tolist()
    bounds = (bounds - bounds[0]).tolist()

    starts, last = [], None  # where runs of equal conversations begin
    for row in range(len(ids)):
        here = codes[bounds[row] : bounds[row + 1]]
        if here != last:
            starts.append(row)
            last = here
    tree, ends = TurnTree(), [0] * len(starts)
    for nth in middle_first(len(starts)):
        row = starts[nth]
        ends[nth] = tree.insert(codes[bounds[row] : bounds[row + 1]])

    count = len(tree.turn)
    members, least = [0] * count, [np.iinfo(np.int64).max] * count
    for nth, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
        members[ends[nth]], least[ends[nth]] = stop - start, int(ids[start])
    size_of = np.zeros(len(coded.dictionary) + 1, dtype=np.int64)  # the root's turn is -1: no size
    size_of[codes] = rows["sizes"].combine_chunks().flatten().to_numpy()
    sizes = size_of[tree.turn].tolist()

    edges = list(dict.fromkeys(tree.path(ends[0]) + tree.path(ends[-1])))
    edge = dict(zip(edges, range(len(edges)), strict=True))
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in reversed(tree.walk()):
        up = tree.parent[node]
        if node not in edge:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * sizes[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if node:
            members[up] += members[node]
            least[up] = min(least[up], least[node])

    named = np.array([None if node in edge else least[node] for node in range(count)], dtype=object)
    key = coded.dictionary.take(pc.sort_indices(coded.dictionary))
    columns = {
        "node": range(count),
        "edge": [edge.get(node) for node in range(count)],
        "parent": tree.parent,
        "parent_conv_id": [named[up] if up >= 0 else None for up in tree.parent],
        "conv_id": least,
        "depth": tree.depth,
        "size": sizes,
        "key": key.take(pa.array([tree.turn[n] if n in edge and n else None for n in range(count)], pa.int64())),
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved": saved,
    }
    yield pa.RecordBatch.from_pydict({"shard": [shard] * count, **columns}, schema=NODES)
    at = np.repeat(ends, np.diff([*starts, len(ids)]))
    below = {"edge": np.full(len(ids), -1), "parent": at, "parent_conv_id": pa.array(named[at], pa.int64()), "conv_id": ids}
    below |= {"shard": np.full(len(ids), shard), "depth": np.array(tree.depth)[at]}
    yield pa.RecordBatch.from_pydict({f.name: below.get(f.name, pa.nulls(len(ids), f.type)) for f in NODES}, schema=NODES)


@dataclass
class OpenNode:
    """A node whose conversations may go on in the next range."""

    key: bytes | None
    size: int
    conv_id: int
    parts: list[tuple[int, int, int]] = field(default_factory=list)  # shard, node and parent in each range
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


MERGED = pa.schema([(n, pa.int64()) for n in ("shard", "node", "parent", "part", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved")])


def merged_edges(rows: Iterator[dict]) -> Iterator[dict]:
    """Merge the edge nodes of all ranges, given in order of ``shard`` and ``edge``.

    Only the nodes above the current place stay open.  Each comes out once for every range that holds it, numbered by
    ``part``, with its totals over all of them.
    """
    path: list[OpenNode] = []

    def closed(depth: int) -> Iterator[dict]:
        while len(path) > depth:
            node = path.pop()
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.size
            if path:
                path[-1].n_children += 1
                path[-1].n_leaves += node.n_leaves
                path[-1].saved += node.saved
            totals = {name: getattr(node, name) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved")}
            for part, (shard, at, parent) in enumerate(node.parts):
                yield {"shard": shard, "node": at, "parent": parent, "part": part, "depth": len(path), **totals}

    for row in rows:
        depth = row["depth"]
        if len(path) <= depth or path[depth].key != row["key"]:
            yield from closed(depth)
            path.append(OpenNode(row["key"], row["size"], row["conv_id"]))
        node = path[depth]
        node.parts.append((row["shard"], row["node"], row["parent"]))
        node.conv_id = min(node.conv_id, row["conv_id"])
        for name in ("n_convs", "n_children", "n_leaves", "saved"):
            setattr(node, name, getattr(node, name) + row[name])
    yield from closed(0)

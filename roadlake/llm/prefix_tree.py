"""A tree over sorted sets that finds connected sets without comparing all pairs."""

from __future__ import annotations

import numpy as np

WIDTH = 512


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PrefixTree:
    """Sets that begin alike share a path.  Every node is a stretch of items, kept as places in the sorted sets.

    ``sets`` are ascending arrays of item numbers in dictionary order, each with
    a last item of its own, so every set ends in a leaf.  The sets below a node
    are neighbours: those from ``low`` to before ``high``.  ``sizes`` may count
    further items that no other set has.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.items = np.concatenate(sets)
        lengths = np.array([len(s) for s in sets])
        self.starts = np.cumsum(lengths) - lengths
        depth, low, high, parent = [0], [0], [len(sets)], [-1]

        def node(*values):
            for column, value in zip((depth, low, high, parent), values):
                column.append(value)
            return len(depth) - 1

        path, before = [0], np.zeros(0, self.items.dtype)
        for i, items in enumerate(sets):
            n = min(len(before), len(items))
            shared = int((before[:n] != items[:n]).argmax()) if n else 0
            below = None
            while depth[path[-1]] > shared:
                below = path.pop()
                high[below] = i
            if depth[path[-1]] < shared:
                path.append(node(shared, low[below], len(sets), path[-1]))
                parent[below] = path[-1]
            path.append(node(len(items), i, len(sets), path[-1]))
            before = items
        self.depth, self.low, self.high, parent = map(np.array, (depth, low, high, parent))
        self.begin = self.depth[parent]
        self.by_parent = np.argsort(parent, kind="stable")
        self.children = np.bincount(parent[1:], minlength=len(parent))
        self.first_child = np.searchsorted(parent[self.by_parent], np.arange(len(parent)))
        bounds = np.stack([self.low, self.high], axis=1).ravel()
        self.least = np.minimum.reduceat(np.append(sizes, 0), bounds)[::2]
        self.most = np.maximum.reduceat(np.append(sizes, 0), bounds)[::2]
        self.longest = np.maximum.reduceat(np.append(lengths - 1, 0), bounds)[::2]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The children of ``nodes``, in their order."""
        return self.by_parent[_ranges(self.first_child[nodes], self.children[nodes])]


def _ordered(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The items that several sets have, numbered from the rarest on, and a last item of each set's own."""
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(times), np.int64)
    number[np.argsort(times, kind="stable")] = np.arange(len(times))
    ends = np.cumsum([len(s) for s in sets])[:-1]
    alone = np.count_nonzero(times == 1)
    return [np.append(np.sort(s[s >= alone]), len(times) + i) for i, s in enumerate(np.split(number[item], ends))]


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets whose Jaccard similarity reaches ``percent``, transitively.

    Sets are non-empty arrays of distinct numbers.  Returns for every set the
    place of the first set in its group.

    Each set walks down the tree, up to WIDTH branches at a time and those with
    most items in common first.  A branch is left out when even the items that
    remain could not reach the similarity, when it holds larger sets only (they
    look for this one themselves), or when all its sets are in the searching
    set's group already.
    """
    if not sets:
        return np.zeros(0, np.int64)
    ordered = _ordered(sets)
    order = sorted(range(len(sets)), key=lambda i: ordered[i].astype(">u4").tobytes())
    sizes = np.array([len(sets[i]) for i in order])
    tree = PrefixTree([ordered[i] for i in order], sizes)
    group = np.arange(len(sets))
    # How often the group changes from neighbour to neighbour, up to each set.
    changes = np.arange(len(sets))
    has = np.zeros(int(tree.items.max()) + 1, bool)

    def similar(common, a, b):
        return 100 * common >= percent * (a + b - common)

    for me, size in enumerate(sizes.tolist()):
        items = ordered[order[me]][:-1]
        has[items] = True
        nodes = tree.below(np.array([0]))
        waiting = [(nodes, np.zeros(len(nodes), np.int64))]
        while waiting:
            nodes, common = waiting.pop()
            low = tree.low[nodes]
            mine = (group[low] == group[me]) & (changes[low] == changes[tree.high[nodes] - 1])
            useful = ~mine & (tree.least[nodes] <= size) & (100 * tree.most[nodes] >= percent * size)
            nodes, common = nodes[useful], common[useful]
            if len(nodes) > WIDTH:
                best = np.argsort(common, kind="stable")
                waiting.append((nodes[best[:-WIDTH]], common[best[:-WIDTH]]))
                nodes, common = nodes[best[-WIDTH:]], common[best[-WIDTH:]]
            if not len(nodes):
                continue
            low, begin, depth = tree.low[nodes], tree.begin[nodes], tree.depth[nodes]
            places = _ranges(tree.starts[low] + begin, depth - begin)
            common = common + np.add.reduceat(has[tree.items[places]], np.cumsum(depth - begin) - depth + begin, dtype=np.int64)
            left = len(items) - np.searchsorted(items, tree.items[tree.starts[low] + depth - 1], "right")
            possible = common + np.minimum(left, np.maximum(tree.longest[nodes] - depth, 0))
            useful = similar(possible, size, np.maximum(tree.least[nodes], possible))
            nodes, common = nodes[useful], common[useful]
            leaf = tree.children[nodes] == 0
            found = tree.low[nodes[leaf]]
            if len(found):
                group[np.isin(group, group[found])] = group[me]
                changes = np.cumsum(np.diff(group, prepend=group[0]) != 0)
            waiting.append((tree.below(nodes), np.repeat(common, tree.children[nodes])))
        has[items] = False
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    result = np.empty(len(sets), np.int64)
    result[order] = first[group]
    return result

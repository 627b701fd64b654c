"""Suffix trees of integer sequences, and how far any two suffixes agree."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np


class SuffixTree:
    """The suffix tree of ``text``, built from left to right in linear time (Ukkonen).

    The last symbol of ``text`` must stand nowhere else in it, so that every suffix
    ends in a leaf. Node 0 is the root; the edge into node v spells
    ``text[starts[v]:ends[v]]``, and leaves have no entry in ``children``.
    """

    def __init__(self, text: list[int]):
        size = len(text)
        starts, ends, links, children = [0], [0], [0], {0: {}}
        node, edge, length, pending = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                below = children[node]
                child = below.get(text[edge])
                if child is None:
                    below[text[edge]] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    begin = starts[child]
                    if child in children and length >= ends[child] - begin:
                        edge += ends[child] - begin
                        length -= ends[child] - begin
                        node = child
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    middle = len(starts)
                    below[text[edge]] = middle
                    children[middle] = {text[begin + length]: child, symbol: middle + 1}
                    starts[child] = begin + length
                    starts += (begin, i)
                    ends += (begin + length, size)
                    links += (0, 0)
                    if unlinked:
                        links[unlinked] = middle
                    unlinked = middle
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self.size, self.starts, self.ends, self.children = size, starts, ends, children

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order in which a walk round the tree meets their leaves,
        and the depth (symbols) of the lowest node that the walk crosses before each.

        Children are visited by rising symbol. With ``descending``, symbols of 0 and
        more fall, and negative ones, which mark the ends of texts, still come first.
        """
        children, starts, ends, size = self.children, self.starts, self.ends, self.size
        suffixes, depths = [], []
        stack, lowest = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            lowest = min(lowest, above)
            below = children.get(node)
            if below is None:
                suffixes.append(starts[node] - above)
                depths.append(lowest)
                lowest = size
            else:
                depth = above + ends[node] - starts[node]
                symbols = sorted(below)
                if descending:
                    marks = bisect_left(symbols, 0)
                    symbols = symbols[:marks] + symbols[marks:][::-1]
                stack += [(below[s], depth) for s in reversed(symbols)]
        return np.array(suffixes), np.array(depths)


class CommonPrefixes:
    """Length of the common prefix of any two suffixes, in constant time each.

    It is the depth of their leaves' lowest common ancestor: the least depth that the
    walk round the tree crosses between the two leaves, read from a table of least
    depths over stretches of 1, 2, 4 and so on.
    """

    def __init__(self, suffixes: np.ndarray, depths: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [depths.astype(np.int32)]
        while 2 << len(self.least) <= 2 * len(depths):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at ``i`` and those at ``j``, which differ from them."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out

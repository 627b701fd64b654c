"""Suffix arrays by induced sorting, with numpy working on a whole bucket at a time."""

from __future__ import annotations

import numpy as np


def _by_letter(places: np.ndarray, text: np.ndarray, pending: list[list[np.ndarray]]) -> None:
    """Add each place to the bucket of its letter, in the order given."""
    letters = text[places]
    order = np.argsort(letters, kind="stable")
    found, first = np.unique(letters[order], return_index=True)
    for letter, part in zip(found.tolist(), np.split(places[order], first[1:])):
        pending[letter].append(part)


def _spread(text: np.ndarray, starts: list[np.ndarray], small: np.ndarray, pending: list[list[np.ndarray]],
            letters: range) -> list[np.ndarray]:
    """Sort the suffixes of one type, bucket by bucket, from those already in order.

    ``small`` marks the places whose suffix is less than the next one; the suffixes
    sorted here have a letter before them that lies further along ``letters``.
    ``starts`` has the suffixes of the other type in each bucket, as they are met.
    """
    out = []
    rising = letters.step > 0
    for letter in letters:
        found = pending[letter]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        queue = [last]
        while len(last):  # a run of one letter: each round goes one place back
            last = last[last > 0] - 1
            last = last[text[last] == letter]
            queue.append(last)
        bucket = np.concatenate(queue)
        out.append(bucket)
        before = np.concatenate([bucket, starts[letter]])
        before = before[before > 0] - 1
        further = text[before] > letter if rising else text[before] < letter
        _by_letter(before[further & (small[before] != rising)], text, pending)
    return out


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones (``seeds``) in order."""
    in_bucket: list[list[np.ndarray]] = [[] for _ in range(256)]
    _by_letter(seeds, text, in_bucket)
    none = np.zeros(0, np.int64)
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    pending[text[-1]].append(np.array([len(text) - 1]))
    large = _spread(text, [x[0] if x else none for x in in_bucket], small, pending, range(0, 256, 1))
    backwards = _spread(text, [x[::-1] for x in large], small, [[] for _ in range(256)], range(255, -1, -1))
    return np.concatenate([x for pair in zip(large, (b[::-1] for b in backwards[::-1])) for x in pair])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` (bytes) in the order of the suffixes that start there.

    Suffixes that agree in their first ``depth`` bytes may stand in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix is smaller than the next one if the first different letter after it is greater.
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    grows = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    small = np.repeat(grows, np.diff(ends, prepend=-1))
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        order = _induce(text, small, seeds)
        seeds = _sort_seeds(text, seeds, order[is_seed[order]], depth)
    return _induce(text, small, seeds)


def _sort_seeds(text: np.ndarray, seeds: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Sort the leftmost smaller suffixes, of which ``order`` has the pieces up to the next one sorted.

    Equal pieces get one name. The string of names is then sorted the same way again
    and again, each time by pairs of names twice as far apart.
    """
    number = np.zeros(len(text), np.int64)
    number[seeds] = np.arange(len(seeds))
    piece = number[order]
    ends = np.append(seeds[1:] + 1, len(text))
    lengths = (ends - seeds)[piece]
    same = lengths[1:] == lengths[:-1]
    at = np.flatnonzero(same)
    for k in range(int(lengths.max())):
        at = at[(lengths[at] <= k) | (text[np.minimum(order[at] + k, len(text) - 1)]
                                      == text[np.minimum(order[at + 1] + k, len(text) - 1)])]
        if not len(at) or k > depth:
            break
    fresh = np.ones(len(order), bool)
    fresh[at + 1] = False
    names = np.zeros(len(seeds), np.int64)
    names[piece] = np.cumsum(fresh)
    step = 1
    while names.max() < len(seeds) and 2 * step <= 2 * depth:  # smaller suffixes start two places apart at least
        later = np.zeros(len(seeds), np.int64)
        later[:-step] = names[step:]
        pair = names * (len(seeds) + 1) + later
        sorted_ = np.argsort(pair, kind="stable")
        names = np.empty_like(names)
        names[sorted_] = np.cumsum(np.append(True, np.diff(pair[sorted_]) != 0))
        step *= 2
        if step >= len(seeds):
            break
    return seeds[np.argsort(names, kind="stable")]


def repeated_starts(text: np.ndarray, allowed: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``allowed`` places start a string of ``length`` bytes that starts at another allowed place too.

    Neighbours in suffix order share the most, so only the common prefix of each
    allowed suffix with the one before it is measured, up to ``length``.
    """
    order = suffix_array(text, length)
    order = order[allowed[order]]
    at = np.arange(len(order) - 1)
    for k in range(length):
        at = at[text[order[at] + k] == text[order[at + 1] + k]]
    out = np.zeros(len(text), bool)
    out[order[at]] = True
    out[order[at + 1]] = True
    return out

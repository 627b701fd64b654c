"""Binary fuse filters: sets of fixed keys in about nine bits each, which never miss a member."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paylake.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class FuseFilter:
    """One byte per slot. A key is a member if its three slots and its fingerprint cancel out.

    The three slots lie in neighbouring segments of ``segment`` slots (a power of two).
    A key that is not a member passes with a chance of 1 in 256.
    """

    seed: int
    segment: int
    slots: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots of every key, one row each, and its fingerprint."""
        first = mix(keys.view(np.uint64) + np.array([self.seed], np.uint64) * _STEP)
        second = mix(first ^ _STEP)
        windows = np.uint64(len(self.slots) // self.segment - 2)
        begin = ((first >> np.uint64(32)) * windows) >> np.uint64(32)
        inside = [(second >> np.uint64(21 * k)) & np.uint64(self.segment - 1) for k in range(3)]
        places = np.stack([(begin + np.uint64(k)) * np.uint64(self.segment) + x for k, x in enumerate(inside)])
        return places.astype(np.int64), (first & np.uint64(255)).astype(np.uint8)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Which 64-bit keys may be members; all others are not."""
        if not len(self.slots):
            return np.zeros(len(keys), bool)
        places, mark = self._places(keys)
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == mark


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of 64-bit keys; repeated keys count once.

    Slots that only one key uses are taken off round by round, with that key. If all
    keys go, filling the slots in the opposite order gives each key a slot of its own.
    Otherwise other slots are tried.
    """
    keys = np.unique(keys)
    if not len(keys):
        return FuseFilter(0, 1, np.zeros(0, np.uint8))
    size = max(len(keys), 2)
    segment = 1 << min(18, int(np.log(size) / np.log(3.33) + 2.25))
    room = size * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(size))
    slots = segment * max(3, int(np.ceil(room / segment)))
    seed = 0
    while True:
        found = FuseFilter(seed, segment, np.zeros(slots, np.uint8))
        places, mark = found._places(keys)
        if (rounds := _peel(places, slots)) is not None:
            for chosen, slot in reversed(rounds):
                found.slots[slot] = np.bitwise_xor.reduce(found.slots[places[:, chosen]], axis=0) ^ mark[chosen]
            return found
        seed += 1


def _peel(places: np.ndarray, slots: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot of each that no key left uses too); None if some keys cannot be taken off."""
    users = np.bincount(places.ravel(), minlength=slots)
    keys = np.bincount(places.ravel(), np.tile(np.arange(places.shape[1], dtype=np.float64), 3), slots).astype(np.int64)
    left, rounds, single = places.shape[1], [], np.flatnonzero(users == 1)
    while len(single):
        chosen, first = np.unique(keys[single], return_index=True)
        rounds.append((chosen, single[first]))
        left -= len(chosen)
        touched = places[:, chosen].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(keys, touched, np.tile(chosen, 3))
        touched = np.unique(touched)
        single = touched[users[touched] == 1]
    return None if left else rounds

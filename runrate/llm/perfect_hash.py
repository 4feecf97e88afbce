"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui et al., ESA 2009).

Keys are hashed into buckets of about two keys each. Each bucket stores a pilot: the first seed that maps all its keys
to free slots or, for a singleton bucket, the bitwise complement of a remaining free slot. A lookup reads one pilot.
"""

import numpy as np

from runrate.llm.arrays import GOLDEN_GAMMA, mix64

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(n_slots: int) -> int:
    """Return the number of pilots needed for `n_slots` keys."""
    return n_slots // 2 + 1


def pilot_index(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the pilot (bucket) index of each key."""
    return (mix64(mix64(keys) + GOLDEN_GAMMA) % pilot_count(n_slots)).astype(np.int64)


def slot_index(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the slot of each key, given its pilot. Keys outside the original key set map to arbitrary slots."""
    hashed_slots = (
        mix64(mix64(keys) ^ (pilots.astype(np.uint64) + 2) * GOLDEN_GAMMA) % n_slots
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct keys to slots 0 to n - 1 without collisions."""
    n_slots = len(keys)
    if len(np.unique(keys)) < n_slots:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = pilot_index(keys, n_slots)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(pilot_count(n_slots), PILOT_DTYPE)
    occupied = np.zeros(n_slots, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        pending_keys = keys[sizes == size].reshape(-1, size)
        pending_buckets = buckets[sizes == size][::size]
        while len(pending_buckets):
            candidate_slots = slot_index(
                pending_keys, pilots[pending_buckets, None], n_slots
            )
            can_place = ~occupied[candidate_slots].any(axis=1)
            is_first_occurrence = np.zeros(can_place.sum() * size, bool)
            is_first_occurrence[
                np.unique(candidate_slots[can_place], return_index=True)[1]
            ] = True
            can_place[can_place] = is_first_occurrence.reshape(-1, size).all(axis=1)
            occupied[candidate_slots[can_place]] = True
            pending_keys = pending_keys[~can_place]
            pending_buckets = pending_buckets[~can_place]
            pilots[pending_buckets] += 1
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots

"""Weighted minwise signatures of multisets (BagMinHash; Ertl, 2018).

Every element owns a Poisson process over its possible weights, the same in
every multiset.  Points arrive in time, each at a random weight and for a random
register; a multiset sees the points below its own weight of the element, and a
register keeps its earliest.  Two multisets thus agree in a register with
probability sum(min weights) / sum(max weights), their weighted Jaccard
similarity.

Weights are discrete, and their range is halved again and again: the units 1,
2, 3-4, 5-8 and so on have a process each.  Only points before the time by which
all registers are filled are generated, so a large multiset costs little more
than reading it.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _exponential(x: np.ndarray) -> np.ndarray:
    return -np.log((x >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)


def signatures(
    elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, count: int, registers: int, slack: float = 2.0
) -> np.ndarray:
    """Earliest arrival times: a row for each of ``count`` multisets.

    ``elements`` are 64-bit hashes, distinct within a multiset, with whole
    ``weights`` of 1 or more; ``owner`` is the multiset of each.  A multiset
    without elements has infinite times.
    """
    earliest = np.full(count * registers, np.inf)
    total = np.bincount(owner, weights, count)
    until = (np.log(registers) + slack) / np.maximum(total, 1)
    parts, level, low = [(elements, owner, weights, 0, 1)], 1, 1
    while (more := weights > low).any():
        seeds = mix(elements[more] + np.uint64(level * _STEP % 2**64))
        parts.append((seeds, owner[more], weights[more], low, low))
        level, low = level + 1, low * 2
    for seed, multiset, limit, lower, width in parts:
        rate = float(registers * width)
        time = _exponential(mix(seed)) / rate
        alive = np.flatnonzero(time <= until[multiset])
        seed, multiset, limit, time, step = seed[alive], multiset[alive], limit[alive], time[alive], 1
        while len(seed):
            point = mix(seed + np.uint64(step * _STEP % 2**64))
            register = multiset * registers + ((point & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
            if width == 1:
                np.minimum.at(earliest, register, time)
            else:
                at = lower + 1 + ((point >> np.uint64(40)).astype(float) * 2.0**-24 * width).astype(np.int64)
                np.minimum.at(earliest, register[at <= limit], time[at <= limit])
            time = time + _exponential(mix(point)) / rate
            alive = np.flatnonzero(time <= until[multiset])
            seed, multiset, limit, time, step = seed[alive], multiset[alive], limit[alive], time[alive], step + 1
    earliest = earliest.reshape(count, registers)
    # A register without a point so far needs later ones: start over for its multiset.
    short = np.flatnonzero(np.isinf(earliest).any(1) & (total > 0))
    if len(short):
        place = np.full(count, -1)
        place[short] = np.arange(len(short))
        again = place[owner] >= 0
        earliest[short] = signatures(
            elements[again], weights[again], place[owner[again]], len(short), registers, slack + 4
        )
    return earliest


def bands(times: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for every ``rows`` registers of each signature; keys of
    different bands differ."""
    parts = times.view(np.uint64).reshape(len(times), -1, rows)
    keys = np.broadcast_to(mix(np.arange(1, parts.shape[1] + 1, dtype=np.uint64)), parts.shape[:2])
    for row in range(rows):
        keys = mix(keys ^ parts[:, :, row])
    return keys.view(np.int64)

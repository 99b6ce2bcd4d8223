"""Bit predictors over hashed contexts, mixed online.

Every bit is predicted in several contexts at once.  Each context is hashed to a
counter of the zeros and ones that followed it.  The predictions are mixed as
log odds, with weights that a gate selects and that every block of bits refines.
A last table corrects the mixed probability by what came of similar ones.
"""

from __future__ import annotations

import numpy as np

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
STEPS = 32  # of the correction, between log odds of -8 and 8
BLOCK = 1 << 17
RATE = 0.02


def squash(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -12, 12)))


class BitMixer:
    """A mixer of ``contexts`` predictors with ``gates`` sets of weights."""

    def __init__(self, contexts: int, gates: int):
        self.gates = gates
        self.counts = np.zeros((contexts * SLOTS + gates * STEPS, 2), np.int64)
        self.weights = np.full((gates, contexts), 1.5 / contexts, np.float32)
        self.odds = np.zeros(contexts * SLOTS, np.float32)  # of each counter
        self.seen = np.zeros(gates)
        self.base = np.arange(contexts, dtype=np.int32) * SLOTS
        self.corrections = contexts * SLOTS

    def _mixed(self, slots: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counters, log odds, mixed probability and its correction's counter."""
        at = slots + self.base
        odds = self.odds[at]
        total = np.clip(np.einsum("ij,ij->i", odds, self.weights[gate]), -8, 8)
        step = self.corrections + gate * STEPS + np.minimum((total + 8) * (STEPS / 16), STEPS - 1).astype(np.int64)
        return at, odds, squash(total), step

    def _refresh(self) -> None:
        zeros, ones = self.counts[: self.corrections].T.astype(np.float32)
        self.odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))

    def _corrected(self, chance: np.ndarray, step: np.ndarray) -> np.ndarray:
        zeros, ones = self.counts[step].T
        return (chance + (ones + 20 * chance) / (zeros + ones + 20)) / 2

    def chances(self, slots: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The probability of a one for each bit.  ``slots`` has a column for
        each context."""
        out = np.empty(len(slots))
        for start in range(0, len(slots), BLOCK):
            part = slice(start, start + BLOCK)
            _, _, chance, step = self._mixed(slots[part], gate[part])
            out[part] = self._corrected(chance, step)
        return out

    def learn(self, slots: np.ndarray, gate: np.ndarray, bits: np.ndarray) -> None:
        """Predict bits block by block, and learn from each block's errors."""
        for start in range(0, len(slots), BLOCK):
            part = slice(start, start + BLOCK)
            bit, gates = bits[part].astype(np.int64), gate[part]
            at, odds, chance, step = self._mixed(slots[part], gates)
            uses = np.bincount(gates, minlength=self.gates)
            push = (bit - chance)[:, None] * odds
            for context in range(odds.shape[1]):
                pull = np.bincount(gates, push[:, context], self.gates)
                self.weights[:, context] += RATE * pull / np.sqrt(uses + 1)
            self.seen += uses
            used = np.concatenate(((at * 2 + bit[:, None]).ravel(), step * 2 + bit))
            self.counts += np.bincount(used, minlength=self.counts.size).reshape(-1, 2)
            self._refresh()

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """All that was learnt as numbered pairs, which add up over mixers."""
        weights = np.stack((self.weights * self.seen[:, None], np.broadcast_to(self.seen[:, None], self.weights.shape)), -1)
        pairs = np.concatenate((self.counts, weights.reshape(-1, 2)))
        used = np.flatnonzero(pairs.any(axis=1))
        return used, pairs[used].astype(np.float64)

    def load(self, index: np.ndarray, pairs: np.ndarray) -> None:
        """Take over summed :meth:`parts`; weights become their mean."""
        known = index < len(self.counts)
        self.counts[index[known]] = pairs[known]
        sums, uses = pairs[~known].T
        self.weights.flat[index[~known] - len(self.counts)] = sums / uses
        self._refresh()

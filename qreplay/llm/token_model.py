"""The probability of each token after those before it.

A token is looked for among the words that followed the two before it in
training texts, then among those that followed the one before it, then among all
words.  Where it is found, its share of these words counts.  Whether it is found is
a bit for a :mod:`context_mixing` predictor.  The bits of a word found nowhere
are predicted too, letter by letter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

from qreplay.llm.bag_minhash import mix
from qreplay.llm.context_mixing import SLOT_BITS, BitMixer

WORD, PAIR, TRIPLE = range(3)
LEVELS = 3
START = np.array([0x9E3779B97F4A7C15], np.uint64)  # stands before each text
BYTES_AT_ONCE = 1 << 16


def _joined(sequence: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """A hash of ``sequence`` with ``earlier`` before it; their order counts."""
    return mix(sequence * np.uint64(0xD6E8FEB86659FD93) + mix(earlier + np.uint64(1)))


def numbered(texts: Iterable[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens, the number of the token at each place, and the texts' sizes."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    parts = [np.fromiter(map(numbers.__getitem__, text), np.int32, len(text)) for text in texts]
    return list(numbers), np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and which of them stands at each place."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], place


@dataclass
class Sequences:
    """The words, pairs and triples of some texts.

    ``at`` numbers the token at each place, and ``first`` marks where texts
    begin.  ``keys`` has each level's distinct sequences in order, as hashes of
    so many ``bits``, and ``place`` which of them ends at each place.
    """

    tokens: list[bytes]
    at: np.ndarray
    first: np.ndarray
    bits: tuple[int, int, int]
    keys: list[np.ndarray]
    place: list[np.ndarray]

    @classmethod
    def of(cls, texts: Iterable[list[bytes]], bits: int = 56) -> Sequences:
        return cls.numbered(*numbered(texts), bits)

    @classmethod
    def numbered(cls, tokens: list[bytes], at: np.ndarray, sizes: np.ndarray, bits: int = 56) -> Sequences:
        """Those of texts with ``sizes`` tokens each, given by their numbers in
        ``tokens``.  Words have 56 bits, pairs and triples ``bits``."""
        first = np.zeros(len(at), bool)
        first[np.cumsum(sizes) - sizes] = True
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
        here = words[at]
        before = np.where(first, START, np.roll(here, 1))
        pair = _joined(here, before)
        triple = _joined(pair, np.where(first, START, np.roll(before, 1)))
        found = cls(tokens, at, first, (56, bits, bits), [], [])
        for sequence, size in zip((words, pair, triple), found.bits):
            keys, place = _distinct(sequence >> np.uint64(64 - size))
            found.keys.append(keys)
            found.place.append(place[at] if sequence is words else place)
        return found

    def counts(self, train: np.ndarray) -> list[np.ndarray]:
        """How often each of ``keys`` ends where ``train`` holds."""
        return [np.bincount(p, train, len(k)).astype(np.int64) for k, p in zip(self.keys, self.place)]


def _slots(*parts: np.ndarray | int) -> np.ndarray:
    """A counter for each combination of whole numbers."""
    factor, joined = START, np.zeros(1, np.uint64)
    for part in parts:
        joined = joined + np.asarray(part).astype(np.uint64) * factor
        factor = mix(factor) | np.uint64(1)
    return (mix(joined) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _magnitude(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], 15)


class TokenModel:
    def __init__(self) -> None:
        self.found, self.letters = BitMixer(4, LEVELS * 16), BitMixer(3, 32)

    def _searches(
        self, texts: Sequences, counts: list[np.ndarray], total: int, documents: int, own: int, use: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
        """At which level each token is found (0: nowhere), its log share there,
        and the bits of the search.

        ``own`` occurrences of each place itself are taken out of the counts.
        The bits come for one level at a time, for places where ``use`` holds:
        places, counters, gates and outcomes.
        """
        seen = [np.maximum(c[p] - own, 0) for c, p in zip(counts, texts.place)]
        context = [np.full(len(texts.at), max(total - own, 0))]
        for level in (PAIR, TRIPLE):
            earlier = counts[level - 1][texts.place[level - 1]]
            context.append(np.maximum(np.where(texts.first, documents, np.roll(earlier, 1)) - own, 0))
        level = np.select([seen[TRIPLE] > 0, seen[PAIR] > 0, seen[WORD] > 0], [3, 2, 1], 0)
        share = np.zeros(len(level))
        for i in range(LEVELS):
            here = level == i + 1
            share[here] = np.log(seen[i][here] / np.maximum(context[i], seen[i])[here])
        last = np.where(texts.first, 4, np.roll(level, 1))
        second = np.where(texts.first, 4, np.roll(last, 1))
        before = np.where(texts.first, -1, np.roll(texts.place[WORD], 1))
        word = np.concatenate((texts.keys[WORD], [0]))[before]
        place = np.arange(len(level)) - np.maximum.accumulate(np.where(texts.first, np.arange(len(level)), 0))

        def bits() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
            for i in reversed(range(LEVELS)):
                hits = np.concatenate(([0], np.cumsum(level > i)))
                rate = (hits[:-1] - hits[np.arange(len(level)) - place]) * 8 // np.maximum(place, 1)
                at = np.flatnonzero(use & (level <= i + 1) & (context[i] > 0))
                size, shorter = _magnitude(context[i][at]), _magnitude(context[max(i - 1, 0)][at])
                slots = (
                    _slots(i, size, shorter), _slots(i, size, last[at], second[at]), _slots(i, word[at]),
                    _slots(i, size, rate[at], np.minimum(place[at], 15)),
                )
                yield at, np.stack(slots, 1), i * 16 + size, level[at] == i + 1

        return level, share, bits()

    def _spelling(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The bits of words and of the space after each: word numbers,
        counters, gates and bits, for some thousand letters at a time."""
        data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        history, before = [], np.zeros(len(data), np.uint64)
        for back in range(1, 5):
            letters = np.zeros(len(data), np.uint64)
            letters[back:] = data[:-back]
            before = before << np.uint64(8) | np.where(place >= back, letters, np.uint64(0))
            if back != 3:
                history.append(before)
        for start in range(0, len(data), BYTES_AT_ONCE):
            part = slice(start, start + BYTES_AT_ONCE)
            letters = data[part].astype(np.int64)[:, None]
            shift = np.arange(8)
            node = (1 << shift | letters >> (8 - shift)).ravel()
            slots = [_slots(n, node, np.repeat(h[part], 8)) for n, h in enumerate(history)]
            gate = (shift + 8 * np.minimum(place[part], 3)[:, None]).ravel()
            yield np.repeat(owner[part], 8), np.stack(slots, 1), gate, (letters >> (7 - shift) & 1).ravel() == 1

    def learn(self, texts: Sequences, counts: list[np.ndarray], total: int, documents: int, train: np.ndarray) -> None:
        """Learn from the places where ``train`` holds.  Each is predicted from
        the counts of all others, so a word that stands nowhere else is spelled."""
        level, _, bits = self._searches(texts, counts, total, documents, 1, train)
        for _, slots, gate, found in bits:
            self.found.learn(slots, gate, found)
        alone = np.unique(texts.at[train & (level == 0)])
        for _, slots, gate, bit in self._spelling([texts.tokens[i] for i in alone]):
            self.letters.learn(slots, gate, bit)

    def costs(self, texts: Sequences, counts: list[np.ndarray], total: int, documents: int) -> np.ndarray:
        """log10 of the probability of the token at each place."""
        level, cost, bits = self._searches(texts, counts, total, documents, 0, np.ones(len(texts.at), bool))
        for at, slots, gate, found in bits:
            chance = self.found.chances(slots, gate)
            cost[at] += np.log(np.where(found, chance, 1 - chance))
        new, which = np.unique(texts.at[level == 0], return_inverse=True)
        spelled = np.zeros(len(new))
        for word, slots, gate, bit in self._spelling([texts.tokens[i] for i in new]):
            chance = self.letters.chances(slots, gate)
            spelled += np.bincount(word, np.log(np.where(bit, chance, 1 - chance)), len(new))
        cost[level == 0] += spelled[which]
        return cost / np.log(10)

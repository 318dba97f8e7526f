"""Byte-level language model by logistic context mixing.

Every bit of a text is predicted from several contexts: the two to five
bytes before it together with the bits of the current byte seen so far.  Each
context keeps how often it was followed by a 0 and a 1.  The predictions are
combined in the logistic domain with weights that a gate selects by bit
position, by how many contexts are known and by how well the longest of them
is known, and the mix is refined by a table
that records how often such a mixed prediction came true.

All learned statistics are sums, so they are gathered from the whole corpus in
parallel.  Contexts, weights and refinement look at no more than six bytes,
hence each distinct six-byte string (gram) is learned from and scored once.
Every context has exact counts of its own, however many there are: they travel
with the grams (``seen``) and are never held in one place.
"""

from __future__ import annotations

import numpy as np

ORDERS = (2, 3, 4, 5)
LONGEST = max(ORDERS)
GATES = 8 * (len(ORDERS) + 1) * 4
BUCKETS = 24
PRIOR = 0.02
# Counts per context and gram: the byte's first 0, 1, ... 8 bits.
PREFIXES = 9


def grams_of(texts: list[bytes]) -> np.ndarray:
    """For every byte of the joined texts: itself and the five bytes before it in its text, as one number."""
    joined = np.frombuffer(b"".join(bytes(LONGEST) + t for t in texts), np.uint8).astype(np.uint64)
    if not len(joined):
        return joined
    grams = joined.copy()
    for back in range(1, LONGEST + 1):
        grams[back:] |= joined[:-back] << np.uint64(8 * back)
    keep = np.ones(len(joined), dtype=bool)
    sizes = np.array([len(t) + LONGEST for t in texts])
    starts = np.cumsum(sizes) - sizes
    for i in range(LONGEST):
        keep[starts + i] = False
    return grams[keep]


def _bit(grams: np.ndarray, bit: int) -> np.ndarray:
    return ((grams >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)


def last_bytes(order: int) -> int:
    """Bit mask of a gram's last byte and the ``order`` bytes before it."""
    return (1 << 8 * (order + 1)) - 1


def prefix_counts(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each gram's context was followed by a byte that shares its first 0, 1, ... 8 bits with the gram's.

    ``grams`` are sorted and distinct and hold every byte that follows their contexts.
    """
    found = np.zeros((len(grams), PREFIXES), np.int64)
    if len(grams):
        for bits in range(PREFIXES):
            node = grams >> np.uint64(8 - bits)
            starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            found[:, bits] = np.repeat(np.add.reduceat(counts, starts), np.diff(np.append(starts, len(grams))))
    return found


class ShortContexts:
    """Counts of the shortest contexts: how often each string of ``ORDERS[0]`` + 1 bytes occurs."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        order = np.argsort(strings)
        self.strings = strings[order].astype(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(counts[order])]).astype(np.int64)

    def prefix_counts(self, strings: np.ndarray) -> np.ndarray:
        """As the function of this name, for any strings."""
        found = np.empty((len(strings), PREFIXES), np.int64)
        for bits in range(PREFIXES):
            free = np.uint64(8 - bits)
            node = strings >> free
            first, last = (np.searchsorted(self.strings, n << free) for n in (node, node + np.uint64(1)))
            found[:, bits] = self.before[last] - self.before[first]
        return found


def counts_by_order(grams: np.ndarray, counts: np.ndarray, short: ShortContexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every order the prefix counts of its distinct strings, and the row there of each gram.

    ``grams`` are sorted and distinct and hold every gram that shares its last
    ``ORDERS[1]`` context bytes with one of them.
    """
    found = []
    for order in ORDERS:
        strings, row = np.unique(grams & np.uint64(last_bytes(order)), return_inverse=True)
        if order == ORDERS[0]:
            found.append((short.prefix_counts(strings), row))
        else:
            summed = np.zeros(len(strings), np.int64)
            np.add.at(summed, row, counts)
            found.append((prefix_counts(strings, summed), row))
    return found


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ContextMixer:
    """Gated mixing weights and the refinement table.

    ``seen`` in its methods holds, by gram and order, the ``prefix_counts`` of
    the gram's context.
    """

    def __init__(self) -> None:
        self.weights = np.full((GATES, len(ORDERS) + 1), 0.3)
        self.weights[:, -1] = 0.0
        self.refined = np.zeros((8, BUCKETS, 2))

    def _inputs(self, grams: np.ndarray, seen: np.ndarray, bit: int, leave_out: int) -> tuple[np.ndarray, np.ndarray]:
        """(stretched predictions and a constant, gate) per gram; ``leave_out`` takes one own occurrence away."""
        value = _bit(grams, bit)
        known = np.zeros(len(grams), dtype=np.int64)
        times = np.ones(len(grams), dtype=np.int64)
        inputs = np.ones((len(grams), len(ORDERS) + 1), dtype=np.float32)
        for k in range(len(ORDERS)):
            same = seen[:, k, bit + 1] - leave_out
            other = seen[:, k, bit] - seen[:, k, bit + 1]
            inputs[:, k] = np.log((same + PRIOR) / (other + PRIOR)) * (2 * value - 1)
            total = same + other
            known += total > 0
            times = np.where(total > 0, total, times)
        confidence = np.clip(np.log2(times) + 0.5, 0, 3).astype(np.int64)
        return inputs, (bit * (len(ORDERS) + 1) + known) * 4 + confidence

    def learn_weights(
        self, grams: np.ndarray, seen: np.ndarray, counts: np.ndarray, rate: float = 0.02, batch: int = 2048
    ) -> None:
        """Online gradient steps over the grams, each weighted by how often it occurs."""
        share = counts / counts.mean()
        share = np.minimum(share, 50)
        for bit in range(8):
            inputs, gate = self._inputs(grams, seen, bit, 1)
            value = _bit(grams, bit)
            for at in range(0, len(grams), batch):
                x, g = inputs[at : at + batch], gate[at : at + batch]
                error = (value[at : at + batch] - _squash((self.weights[g] * x).sum(axis=1))) * share[at : at + batch]
                total = np.bincount(g, weights=share[at : at + batch], minlength=GATES)[:, None] + 20
                step = np.stack([np.bincount(g, weights=error * x[:, k], minlength=GATES) for k in range(len(ORDERS) + 1)], 1)
                self.weights += rate * step / total * 5

    def _mix(self, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(mixed prediction in the logistic domain, its bucket in the refinement table)."""
        mixed = np.clip((self.weights[gate] * inputs).sum(axis=1), -11.9, 11.9)
        return mixed, (mixed + 12).astype(np.int64)

    def outcomes(self, grams: np.ndarray, seen: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Refinement statistics of these grams: (bit position, bucket, bit value)."""
        found = np.zeros((8, BUCKETS * 2))
        for bit in range(8):
            _, bucket = self._mix(*self._inputs(grams, seen, bit, 1))
            found[bit] = np.bincount(bucket * 2 + _bit(grams, bit), weights=counts, minlength=BUCKETS * 2)
        return found.reshape(8, BUCKETS, 2)

    def log10_costs(self, grams: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it."""
        total = np.zeros(len(grams))
        for bit in range(8):
            mixed, bucket = self._mix(*self._inputs(grams, seen, bit, 0))
            centre = _squash(np.arange(BUCKETS) - 11.5)
            ones = self.refined[bit, :, 1] + 20 * centre
            record = ones / (self.refined[bit].sum(axis=1) + 20)
            p = (_squash(mixed) + record[bucket]) / 2
            total += np.log10(np.where(_bit(grams, bit) == 1, p, 1 - p))
        return total

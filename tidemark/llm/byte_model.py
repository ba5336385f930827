"""Prediction by partial matching: the code length of texts under a byte-context tree."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemark.llm.wordhash import text_bytes

ORDER = 5  # bytes of context at most
_EMPTY = np.uint64(2**64 - 1)


def events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text, and its end, packed below the ``ORDER`` bytes before it.

    A text begins after zero bytes and ends with one.  The second result bounds each text's events.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    stream = np.zeros(len(data) + ORDER * (len(lengths) + 1), dtype=np.uint8)
    real = np.zeros(len(stream), dtype=bool)
    real[np.arange(len(data)) + ORDER * np.repeat(np.arange(1, len(lengths) + 1), lengths)] = True
    stream[real] = data
    real[offsets[1:] + ORDER * np.arange(1, len(lengths) + 1)] = True
    packed = np.zeros(len(stream) - ORDER, dtype=np.uint64)
    for k in range(ORDER + 1):
        packed = (packed << np.uint64(8)) | stream[k : len(stream) - ORDER + k]
    return packed[real[ORDER:]], offsets + np.arange(len(offsets))


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Lookup:
    """Values by 64-bit key, found for whole arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys = np.full(1 << bits, _EMPTY)
        self.values = np.full(1 << bits, np.nan, dtype=np.float32)
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == _EMPTY
            self.keys[slots[free]] = keys[free]  # of several keys for a slot the last one stays
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.last

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, not-a-number for unknown keys."""
        slots = self.slots(keys)
        found, values = self.keys[slots], self.values[slots]
        open_ = np.flatnonzero((found != keys) & (found != _EMPTY))
        values[found != keys] = np.nan
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & self.last
            found = self.keys[slots]
            hit = found == keys[open_]
            values[open_[hit]] = self.values[slots[hit]]
            going = ~hit & (found != _EMPTY)
            open_, slots = open_[going], slots[going]
        return values


@dataclass
class ByteModel:
    """Log10 chances of bytes seen after each context, and of escaping from it to the next shorter one."""

    seen: list[Lookup]
    escapes: list[Lookup]

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The log10 chance of each event."""
        total = np.zeros(len(packed))
        left = np.arange(len(packed))
        for order in range(ORDER, -1, -1):
            keys = packed[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            value = self.seen[order].get(keys)
            hit = ~np.isnan(value)
            total[left[hit]] += value[hit]
            left, keys = left[~hit], keys[~hit]
            if not len(left):
                return total
            total[left] += np.nan_to_num(self.escapes[order].get(keys >> np.uint64(8)))  # unknown context: no cost
        total[left] -= np.log10(256)
        return total


def build(packed: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: ByteModel | None = None) -> ByteModel:
    """The model of counted events with up to ``order`` bytes of context.

    A context seen n times with d different bytes gives a byte seen c times the chance (c - 1/2) / n and
    escapes with d / 2n.  The shorter context then shares that chance among the bytes not seen
    in the longer one only: the others are excluded, which the escape value makes up for.

    With ``shorter``, a model of fewer bytes of context, only the longer contexts are built, and the events may be any
    part of all, as long as it has all or none of those that share the bytes next to their place.
    """
    seen, escapes = (list(shorter.seen), list(shorter.escapes)) if shorter else ([], [])
    levels = []
    for size in range(order, len(seen) - 1, -1):
        packed, counts = merged(packed & np.uint64((1 << 8 * (size + 1)) - 1), counts)
        levels.append((packed, counts))
    for packed, counts in reversed(levels):
        contexts, inverse = np.unique(packed >> np.uint64(8), return_inverse=True)
        times, kinds = np.bincount(inverse, counts), np.bincount(inverse)
        chance = (counts - 0.5) / times[inverse]
        size = len(seen)
        if not seen:
            below = np.full(len(packed), 1 / 256)
        else:
            below = 10.0 ** seen[-1].get(packed & np.uint64((1 << 8 * size) - 1)).astype(np.float64)
        rest = np.maximum(1 - np.bincount(inverse, below), 1e-6)
        escape = 0.5 * kinds / times / rest
        seen.append(Lookup(packed, np.log10(chance).astype(np.float32)))
        escapes.append(Lookup(contexts, np.log10(escape).astype(np.float32)))
    return ByteModel(seen, escapes)

"""Hashing whole arrays at a time, inside tasks."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np
from xxhash import xxh3_64_intdigest

MISSING = -1

# Odd multipliers with evenly mixed bits: the golden ratio, and the two of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_STEPS_PER_WORD = 4


def hash_strings(pieces: Iterable[bytes | str]) -> np.ndarray:
    """A 64-bit hash of each piece."""
    return np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit values after which every bit depends on all bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, *rest: np.ndarray) -> np.ndarray:
    """Position by position, the hash of a sequence of hashes. Their order matters."""
    total = first.copy()
    for following in rest:
        total *= _GOLDEN_RATIO_64
        total += following
    return mix64(total)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of a number of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(
    texts: Sequence[bytes], separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, end to end, and each text's number of words.

    Spaces and ``separators`` part the words. All words are read together, eight bytes at a step, which is
    several times faster than making an object of each; only very long ones are hashed singly.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    eight_bytes_from = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    unfinished, left = np.arange(len(starts)), ends - starts
    hashes = left.view(np.uint64) * _GOLDEN_RATIO_64
    for _ in range(_STEPS_PER_WORD):
        own_bytes = eight_bytes_from[starts] << np.maximum(64 - 8 * left, 0).view(
            np.uint64
        )
        hashes[unfinished] = mix64(hashes[unfinished] ^ own_bytes)
        longer = np.flatnonzero(left > 8)
        unfinished, starts, left = (
            unfinished[longer],
            starts[longer] + 8,
            left[longer] - 8,
        )
    tails = hash_strings(data[start:end] for start, end in zip(starts, starts + left))
    hashes[unfinished] = mix64(hashes[unfinished] ^ tails)
    return hashes, counts


def _initial_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys * _GOLDEN_RATIO_64) >> (65 - size.bit_length())).view(np.int64)


class HashTable(NamedTuple):
    """A read-only map from 64-bit keys to non-negative integers: two flat arrays with linear probing."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """A table, less than half full, of distinct ``keys``."""
        size = 2 << len(keys).bit_length()
        owners = np.full(size, MISSING)
        waiting = np.arange(len(keys))
        slots = _initial_slots(keys, size)
        while len(waiting):
            free = owners[slots] == MISSING
            owners[slots[free]] = waiting[free]
            beaten = owners[slots] != waiting
            waiting = waiting[beaten]
            slots = (slots[beaten] + 1) % size
        return cls(
            np.append(keys, np.uint64(0))[owners],
            np.append(values, MISSING).astype(np.int32)[owners],
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``MISSING``."""
        slots = _initial_slots(keys, len(self.keys))
        found = self.values[slots]
        probing = np.flatnonzero((found != MISSING) & (self.keys[slots] != keys))
        slots = slots[probing]
        while len(probing):
            slots = (slots + 1) % len(self.keys)
            found[probing] = values = self.values[slots]
            goes_on = (values != MISSING) & (self.keys[slots] != keys[probing])
            probing, slots = probing[goes_on], slots[goes_on]
        return found

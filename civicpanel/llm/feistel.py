"""Keyed permutations of ``0 .. size - 1`` by a Feistel network with cycle-walking.

A Feistel network permutes all numbers of an even number of bits. Numbers that
land outside the range are sent through it again until they fall inside, which
keeps the map one-to-one. Works on single numbers and on NumPy arrays alike.
"""

from __future__ import annotations

import hashlib

import numpy as np

from civicpanel.llm.shingles import mix

ROUNDS = 8


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """The place of each of ``values`` in the permutation of ``0 .. size - 1`` that ``key`` names (``size`` < 2^62)."""
    values = np.atleast_1d(np.asarray(values)).astype(np.uint64)
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), dtype=np.uint64)[:ROUNDS]
    out, open_ = values.copy(), np.arange(len(values))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in round_keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def permute_digits(digits: str, key: str) -> str:
    """Another string of as many digits; equal strings stay equal, different ones different.

    Strings of more than 18 digits are permuted in stretches, each keyed by the others' lengths and
    by the digits before it.
    """
    out = ""
    for at in range(0, len(digits), 18):
        part = digits[at:at + 18]
        moved = permute(np.array([int(part)]), 10 ** len(part), f"{key}|{len(part)}|{digits[:at]}")[0]
        out += str(moved).zfill(len(part))
    return out

"""Canonical Huffman codes of limited length over token ids, with numpy."""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024  # ids between two checkpoints


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """The best code length of every id, at most ``limit`` bits; 0 for ids that don't occur.

    Package-merge: in each of ``limit`` rounds the packages of two from the round before are
    merged with the ids, by weight. An id is as long as the number of rounds that use it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit into codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    merged, is_id = weights, [np.ones(len(used), dtype=bool)]
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        is_id.append(order < len(used))
    taken = 2 * len(used) - 2
    for ids in reversed(is_id):
        n = int(ids[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from the lengths alone: by length, then by id."""
    codes, code, before = np.zeros(len(lengths), dtype=np.uint64), 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == length)
        code <<= length - before
        codes[ids] = code + np.arange(len(ids), dtype=np.uint64)
        code, before = code + len(ids), length
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every run of as many bits as the longest code has: the id it begins with * 64 + its length."""
    longest = max(1, int(lengths.max(initial=0)))
    table = np.zeros(1 << longest, dtype=np.uint32)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (longest - lengths[used].astype(np.int64))
    filled = np.repeat((used * 64 + lengths[used]).astype(np.uint32), spans)
    table[: len(filled)] = filled
    return table, longest


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit stream of ``ids`` as 64-bit words, first bit highest, and each block's first bit."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    words = np.zeros((int(ends[-1]) + 63 >> 6) + 1 if len(ids) else 1, dtype=np.uint64)
    if len(ids):
        at, code = starts >> 6, codes[ids]
        room = 64 - (starts & 63) - sizes  # negative: the code goes on in the next word
        fits = room >= 0
        placed = np.where(fits, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        words[at[first]] = np.bitwise_or.reduceat(placed, first)
        cut = ~fits
        words[at[cut] + 1] |= code[cut] << (64 + room[cut]).astype(np.uint64)
    return words, starts[::BLOCK_IDS]


def decode(words: np.ndarray, checkpoints: np.ndarray, n: int, table: np.ndarray, longest: int) -> np.ndarray:
    """The ``n`` ids of a stream. All blocks are decoded side by side, one id of each at a time."""
    words = np.concatenate([words, np.zeros(2, dtype=np.uint64)])
    at, last = checkpoints.astype(np.int64), 64 * (len(words) - 2)
    out = np.empty((min(BLOCK_IDS, n), len(at)), dtype=np.uint32)
    one, top = np.uint64(1), np.uint64(64 - longest)
    for step in range(len(out)):
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        bits = (words[word] << bit) | ((words[word + 1] >> one) >> (np.uint64(63) - bit))
        found = table[bits >> top]
        out[step] = found >> 6
        at = np.minimum(at + (found & 63), last)  # the last block ends earlier than the others
    return out.T.reshape(-1)[:n]

"""Sorted runs of byte strings: front coding, and merging that never compares
a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> bytes:
    """A sorted run: each string's common prefix with the one before, the
    length of the rest, and all the rests, compressed."""
    shared, last = [], b""
    for string in strings:
        shared.append(common_prefix(last, string))
        last = string
    heads = np.array([shared, [len(s) - n for s, n in zip(strings, shared)]], np.uint32)
    return zstandard.compress(np.uint32(len(strings)).tobytes() + heads.tobytes() + b"".join(s[n:] for s, n in zip(strings, shared)), 3)


def packed(rows: np.ndarray) -> bytes:
    """Rows of four integers, compressed by column."""
    return zstandard.compress(rows.T.tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(4, -1).T


def run_of(coded: bytes) -> Iterator[tuple[int, bytes]]:
    """(common prefix with the string before, string) for each of a run."""
    data = zstandard.decompress(coded)
    count = int(np.frombuffer(data, np.uint32, 1)[0])
    shared, rest = np.frombuffer(data, np.uint32, 2 * count, 4).reshape(2, -1).tolist()
    at, last = 4 + 8 * count, b""
    for keep, length in zip(shared, rest):
        last = last[:keep] + data[at:at + length]
        at += length
        yield keep, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(common prefix with the string before, run, string) in sorted order.

    A tree of losers over the runs. Each waiting string knows its common
    prefix with the last winner that it met: the longer one is the smaller
    string, and only equal ones are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    shared, strings = [0] * size, [None] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes that with the winner."""
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        p, q = shared[a], shared[b]
        if p != q:
            return (a, b) if p > q else (b, a)
        n = common_prefix(x, y, p)
        if x[n:n + 1] <= y[n:n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    for run, strings_of in enumerate(runs):
        shared[run], strings[run] = next(strings_of, (0, None))
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while strings[best] is not None:
        yield shared[best], best, strings[best]
        shared[best], strings[best] = next(runs[best], (0, None))
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2

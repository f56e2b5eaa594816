"""Counting quotient filters: compact, lossless counts of packed integers.

A key of ``2 * half`` bits is permuted by a Feistel network, which mixes its
bits but can be undone.  The leading bits of the result, the quotient, are not
stored: they follow from where an entry stands, told by one bit per entry and
one per quotient.  What remains of the key is stored in full, so a filter gives
back exactly the keys and counts it was made from.  Filters are sorted, so
merging them is merging sorted runs.
"""

import numpy as np

ROUNDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _mixed(part: np.ndarray, factor: int, half: int) -> np.ndarray:
    part = (part + np.uint64(1)) * np.uint64(factor)
    return (part ^ (part >> np.uint64(29))) * np.uint64(ROUNDS[0]) >> np.uint64(64 - half)


def permuted(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The two halves of each key with their bits mixed."""
    for factor in ROUNDS:
        left, right = right, left ^ _mixed(right, factor, half)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that ``permuted`` was given."""
    for factor in reversed(ROUNDS):
        left, right = right ^ _mixed(left, factor, half), left
    return left, right


def added_up(left: np.ndarray, right: np.ndarray, counts: np.ndarray, half: int):
    """Sorted distinct permuted keys with the sums of their counts."""
    if 2 * half <= 64:
        key = left << np.uint64(half) | right
        order = np.argsort(key, kind="stable")
    else:
        order = np.lexsort((right, left))
    left, right, counts = left[order], right[order], counts[order]
    starts = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
    return left[starts], right[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _bytes_of(values: np.ndarray, bits: int) -> bytes:
    width = (bits + 7) // 8
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _values_of(data: memoryview, n: int, bits: int) -> tuple[np.ndarray, memoryview]:
    width = (bits + 7) // 8
    values = np.zeros((n, 8), np.uint8)
    values[:, :width] = np.frombuffer(data[: n * width], np.uint8).reshape(n, width)
    return values.view("<u8").ravel(), data[n * width :]


def write_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, half: int) -> bytes:
    """A filter of sorted, distinct permuted keys.

    It covers the range of quotients that occur.  Counts take a byte each;
    larger ones follow in full.
    """
    n = len(left)
    quotient_bits = min(half, max(1, n.bit_length()))
    rest = np.uint64(half - quotient_bits)
    # A shard holds a slice of the key range, so quotients are split finer until entries stand apart.
    span = int(left[-1] >> rest) - int(left[0] >> rest) + 1
    while quotient_bits < half and 2 * span < n:
        quotient_bits, span = quotient_bits + 1, 2 * span
    rest = np.uint64(half - quotient_bits)
    quotients = (left >> rest).astype(np.int64)
    first, last = int(quotients[0]), int(quotients[-1])
    runs = np.zeros(n + last - first + 1, bool)
    runs[np.arange(n) + quotients - first] = True
    header = np.array([n, quotient_bits, first, len(runs)], "<i8").tobytes()
    large = counts >= 255
    remainders = _bytes_of(left & ((np.uint64(1) << rest) - np.uint64(1)), half - quotient_bits) + _bytes_of(right, half)
    small_counts = np.where(large, 255, counts).astype(np.uint8).tobytes()
    return b"".join([header, np.packbits(runs).tobytes(), remainders, small_counts, counts[large].astype("<i8").tobytes()])


def read_filter(data: bytes, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted keys and counts of a filter, sorted."""
    n, quotient_bits, first, length = np.frombuffer(data[:32], "<i8").tolist()
    view = memoryview(data)[32:]
    size = (length + 7) // 8
    runs = np.unpackbits(np.frombuffer(view[:size], np.uint8), count=length)
    quotients = (np.flatnonzero(runs) - np.arange(n) + first).astype(np.uint64)
    rest, view = _values_of(view[size:], n, half - quotient_bits)
    right, view = _values_of(view, n, half)
    counts = np.frombuffer(view[:n], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(view[n:], "<i8")
    return quotients << np.uint64(half - quotient_bits) | rest, right, counts

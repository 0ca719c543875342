"""Vectorised 64-bit hashes of words and byte ranges.

Texts are hashed as whole byte buffers with numpy: a prefix sum of
``value[byte] * P**position`` gives the hash of any byte range as one
subtraction and one multiplication, so neither words nor windows are ever
built as Python objects.  Hashes depend only on the bytes of the range, so
they agree between tasks, executors and runs.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Space, tab, line feed, vertical tab, form feed, carriage return.
_SPACES = np.isin(np.arange(256), (0x20, *range(0x09, 0x0E)))


@functools.cache
def _powers(base: int, bits: int) -> np.ndarray:
    """base**0 .. base**(2**bits - 1) modulo 2**64."""
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
    return out


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(16, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection of 64-bit integers)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def combine(*columns: np.ndarray) -> np.ndarray:
    """One hash per row of several hash columns; the order of columns matters."""
    total = np.zeros_like(columns[0])
    for column in columns:
        total = (total + column) * np.uint64(BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums whose differences are the unscaled hashes of ranges of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[: len(values)], out=out[1:])
    return out


def prefix_sums(buffer: np.ndarray) -> np.ndarray:
    """Sums whose differences are the unscaled hashes of byte ranges."""
    return running_sums(_BYTE_VALUES[buffer])


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end) of bytes or other values."""
    return mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def tokenize(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """The words of all texts in order: lower-cased bytes, starts, ends, hashes, and words per text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    raw = [to_bytes(t) for t in texts]
    buffer = np.frombuffer(b"\n".join([*raw, b""]).translate(_LOWER), np.uint8)
    edge = np.flatnonzero(np.diff(_SPACES[buffer], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(start, ends), prepend=0)
    return buffer, start, end, range_hashes(prefix_sums(buffer), start, end), counts


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text."""
    return tokenize(texts)[3:]


def batches(frames, text: str, limit: int = 3 << 18):
    """Cut pandas frames into pieces of about ``limit`` bytes of text (one row at least)."""
    for frame in frames:
        sizes = frame[text].str.len().fillna(0).to_numpy().cumsum() // limit
        for at in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(sizes)) + 1):
            if len(at):
                yield frame.iloc[at]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and for each key its place among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place

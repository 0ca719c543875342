"""Short fingerprints of texts whose likeness follows that of the texts.

Every three bytes in a row are hashed into one of 256 buckets.  The quartiles
of the bucket counts turn each count into a number from 0 to 3, so a
fingerprint shows which triplets are frequent in a text, whatever its size.
It is written in hexadecimal: three digits for the length, on a logarithmic
scale, then two bits a bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from sprintscope.llm.hashing import to_bytes

BUCKETS = 256
#: Lengths this many eighths of a doubling apart, or more, halve the likeness.
LENGTH_SPAN = 64
#: What two bucket numbers that are 0, 1, 2 or 3 apart add to the difference.
PENALTY = np.array([0, 1, 2, 6])


def digest(text: str | None) -> str:
    """The fingerprint of one text; a null text counts as empty."""
    data = to_bytes(text)
    padded = np.frombuffer(b"\0\0" + data + b"\0\0" if data else b"", np.uint8).astype(np.uint32)
    hashes = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    counts = np.bincount(hashes >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    level = (counts[:, None] > quartiles).sum(1).astype(np.uint8)
    bits = np.stack([level >> 1, level & 1], 1)
    return f"{round(8 * np.log2(len(data) + 1)):03x}{np.packbits(bits).tobytes().hex()}"


def _levels(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and bucket numbers of well-formed fingerprints."""
    bits = np.unpackbits(np.frombuffer(bytes.fromhex("".join(f[3:] for f in fingerprints)), np.uint8)).reshape(len(fingerprints), BUCKETS, 2)
    return np.array([int(f[:3], 16) for f in fingerprints]), (2 * bits[..., 0] + bits[..., 1]).astype(np.int8)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text.  Equal texts have equal ones; a null text counts as empty."""
    return texts.map(digest)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two fingerprints are: 1 for equal ones, towards 0 the more they differ; null beside a null."""
    known = (left.notna() & right.notna()).to_numpy()
    out = np.full(len(left), np.nan)
    if known.any():
        (size, level), (other_size, other_level) = _levels(left[known]), _levels(right[known])
        difference = PENALTY[np.abs(level - other_level)].sum(1) / (PENALTY[3] * BUCKETS)
        out[known] = (1 - difference) / (1 + np.minimum(np.abs(size - other_size), LENGTH_SPAN) / LENGTH_SPAN)
    return pd.Series(out).astype(object).where(known, None).astype("Float64")

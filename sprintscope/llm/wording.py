"""Column expressions for words and word shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"


def word_list(text: str | Column) -> Column:
    """Lower-cased words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """One hash per position of ``size`` consecutive words, in order; none for shorter lists."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, F.lit(size))))

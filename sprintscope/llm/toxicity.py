"""Toxicity scores from two class-conditional Kneser-Ney models of spelling.

Each word is a sequence of bytes after a space.  The toxic and the ordinary
model each count byte strings of up to ``ORDER`` bytes in labelled documents;
where a class has seen little, both back off to the same lower-order
Kneser-Ney distribution, so an expression that is rare in both says nothing,
and inflected forms of a telling word still do.

A document's evidence is the difference of the two log-likelihoods per word,
over the whole text and over its most telling words.  Logistic regression on
labelled documents that the models have not seen turns it into a probability.

The models learn from a sample of at most ``SAMPLE`` labelled documents of
each class, drawn by a hash of the id; every document is scored in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.hashing import batches, distinct, tokenize
from sprintscope.llm.logistic import fit_logistic, logistic

ORDER = 6
SAMPLE = 4_000
#: One sampled document in this many calibrates the scores instead of the models.
CALIBRATION_FOLDS = 4
DISCOUNT = 0.75
#: The most telling words are averaged over these many words.
TELLING = (1, 3)
_LENGTH = np.int64(56)


def _grams(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte string of up to ORDER bytes that ends at each byte of each word, and the word's number.

    Packed into an integer: the length in the top byte, the last byte lowest.
    A word's first string begins with a space.
    """
    sizes = end - start
    word = np.repeat(np.arange(len(start)), sizes)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(start, sizes) + inside
    packed = np.minimum(inside + 2, ORDER) << _LENGTH
    for back in range(ORDER):
        values = np.where(inside >= back, buffer[np.maximum(at - back, 0)], 32).astype(np.int64)
        packed += np.where(inside + 1 >= back, values << np.int64(8 * back), 0)
    return packed, word


def _context(gram: np.ndarray) -> np.ndarray:
    """The string without its last byte."""
    return ((gram & ((1 << 56) - 1)) >> np.int64(8)) | ((gram >> _LENGTH) - 1) << _LENGTH


def _suffix(gram: np.ndarray) -> np.ndarray:
    """The string without its first byte."""
    length = (gram >> _LENGTH) - 1
    return (gram & ((np.int64(1) << (8 * length)) - 1)) | length << _LENGTH


def _shared(grams: np.ndarray) -> np.ndarray:
    """Backoff probability of each string's last byte, from the number of different strings that end alike."""
    lower, place = distinct(_suffix(grams))
    if not len(lower) or lower[-1] >> _LENGTH < 1:
        return np.full(len(grams), 1 / 256)
    backoff = _shared(lower)  # before this level's own arrays, so that no two levels hold theirs at once
    varied = np.bincount(place).astype(np.float64)
    at = distinct(_context(lower))[1]
    total, types = np.bincount(at, varied)[at], np.bincount(at)[at]
    known = np.where(lower >> _LENGTH >= 1, (np.maximum(varied - DISCOUNT, 0) + DISCOUNT * types * backoff) / total, 1 / 256)
    return known[place]


class Evidence:
    """Log-likelihood ratio of toxic to ordinary for every known byte string, with backoff for the others."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: columns gram, toxic, n."""
        self.grams, place = distinct(counts["gram"].to_numpy(np.int64))
        self.contexts, at = distinct(_context(self.grams))
        backoff = _shared(self.grams)
        ratio, weight = np.zeros(len(self.grams)), np.zeros(len(self.contexts))
        for toxic, sign in ((1, 1), (0, -1)):
            n = np.bincount(place, np.where(counts["toxic"] == toxic, counts["n"], 0), len(self.grams))
            total, types = np.bincount(at, n, len(self.contexts)), np.bincount(at, n > 0, len(self.contexts))
            left = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
            ratio += sign * np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[at] + left[at] * backoff)
            weight += sign * np.log(left)
        self.ratio, self.weight = ratio.astype(np.float32), weight.astype(np.float32)

    def of_words(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        grams, word = _grams(buffer, start, end)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        value = np.where(known, self.ratio[at], 0)
        context = _context(grams[~known])
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        value[~known] = np.where(self.contexts[at] == context, self.weight[at], 0)
        return np.bincount(word, value, len(start))

    def features(self, texts: list) -> np.ndarray:
        """Per text: mean evidence per word, over all words and over the most telling ones; zeros without words."""
        buffer, start, end, hashes, counts = tokenize(texts)
        _, place = distinct(hashes)
        first = np.zeros(place.max() + 1 if len(place) else 0, np.int64)
        first[place] = np.arange(len(place))
        values = self.of_words(buffer, start[first], end[first])[place]
        out = np.zeros((len(texts), 1 + len(TELLING)))
        for row, own in enumerate(np.split(values, np.cumsum(counts)[:-1])):
            if len(own):
                top = np.sort(np.partition(own, -min(max(TELLING), len(own)))[-max(TELLING) :])[::-1]
                out[row] = own.mean(), *(top[:k].sum() / k for k in TELLING)
        return out


def _count_grams(frames):
    for frame in batches(frames, "text"):
        for toxic, own in frame.groupby("toxic"):
            buffer, start, end, hashes, _ = tokenize(own["text"].tolist())
            _, place = distinct(hashes)
            first = np.zeros(place.max() + 1 if len(place) else 0, np.int64)
            first[place] = np.arange(len(place))
            grams, word = _grams(buffer, start[first], end[first])
            unique, at = distinct(grams)
            yield pd.DataFrame({"gram": unique, "toxic": toxic, "n": np.bincount(at, np.bincount(place)[word] if len(place) else None, len(unique)).astype(np.int64)})


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Callable[[str], Column]:
    """Learn from labelled documents; returns a function from a text column to the probability that it is toxic.

    ``labels`` holds ids with a label of 0 or 1; rows with other labels or a
    null id are ignored, and ``learn_from`` (a condition on the id) narrows
    those learned from.  Null texts score as empty ones.  When a class has no
    labelled document, every score is 1 if only toxic ones were seen, else 0.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    usable = usable.groupBy(F.col(id_col).alias("row")).agg(F.max(label_col).cast("int").alias("toxic"))
    prior = dict(usable.groupBy("toxic").count().collect())
    if len(prior) < 2:
        return lambda text: F.lit(1.0 if prior.get(1) else 0.0)
    order = F.xxhash64("row")
    sample = usable.where("toxic = 1").orderBy(order, "row").limit(SAMPLE).unionByName(usable.where("toxic = 0").orderBy(order, "row").limit(SAMPLE))
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text")).join(F.broadcast(sample), "row")
    calibrates = F.pmod(F.xxhash64(F.lit("calibrate"), "row"), F.lit(CALIBRATION_FOLDS)) == 0
    grams = texts.where(~calibrates).select("text", "toxic").mapInPandas(_count_grams, "gram long, toxic int, n long")
    grams = grams.groupBy("gram", "toxic").agg(F.sum("n").alias("n")).toPandas()
    if not len(grams):
        return lambda text: F.lit(0.0)
    evidence = spark.sparkContext.broadcast(Evidence(grams))
    names = [f"x{k}" for k in range(1 + len(TELLING))]

    def features(frames):
        for frame in batches(frames, "text"):
            yield pd.DataFrame(evidence.value.features(frame["text"].tolist()), columns=names).assign(toxic=frame["toxic"].to_numpy())

    seen = texts.where(calibrates).select("text", "toxic").mapInPandas(features, ", ".join(f"{n} double" for n in names) + ", toxic int").toPandas()
    y = seen["toxic"].to_numpy(np.float64)
    share = {k: prior[k] / max(1, (y == k).sum()) for k in (0, 1)}
    weight = np.where(y == 1, share[1], share[0])
    beta = fit_logistic(seen[names].to_numpy(), y, weight / weight.mean() if len(y) else weight)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [evidence.value.features(frame["text"].tolist()) @ beta[1:] + beta[0] for frame in batches([texts.to_frame("text")], "text")]
        return pd.Series(logistic(np.concatenate([*parts, np.zeros(0)])))

    return score


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; 0.3 or more counts as toxic."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    score = learn_toxicity(docs, labels, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

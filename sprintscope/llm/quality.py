"""Quality scores by co-training a text view and a metadata view.

One classifier sees only what a text looks like, the other only what is
known about the page: source, language and length.  Both start from the
labelled documents.  In each round every classifier labels the documents
without label that it is surest of, in the proportion of the classes, and
hands them to the other.  In the end both views are calibrated together on
labelled documents held back from training, and the combination scores every
document.

A classifier is fitted to at most ``SAMPLE`` labelled documents, drawn by a
hash.  The documents without label stay where they are: Spark measures each
text once, and every round ranks all of them.  The metadata view learns from
all that the text view labels, summed by page features; the text view learns
from at most ``SAMPLE`` of those that the metadata view labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.hashing import batches, distinct, to_bytes, words
from sprintscope.llm.logistic import fit_logistic, logistic
from sprintscope.llm.tables import discard, saved
from sprintscope.session import work_dir

SAMPLE = 10_000
ROUNDS = 6
#: Share of the documents without label that a view labels in the first round, twice that in the second, and so on.
SURE = 0.03
#: What the documents labelled by a view weigh together, measured by the labelled ones.
GIVEN_WEIGHT = 0.25
RIDGE = 1.0
#: Scores are ranked in steps of this size.
SCORE_STEP = 0.05
CALIBRATION_FOLDS = 4
META_BUCKETS = 64
SIZE_STEPS = 12
_LETTERS, _UPPER, _DIGITS, _BREAKS = (np.isin(np.arange(256), list(v)) for v in (
    [*range(65, 91), *range(97, 123), *range(128, 256)], range(65, 91), range(48, 58), b"\n"))


def text_features(texts: list) -> np.ndarray:
    """Shares of letters, capitals, digits, marks and line ends; word length, repetition and size."""
    hashes, counts = words(texts)
    out = []
    for text, own in zip(texts, np.split(hashes, np.cumsum(counts)[:-1]), strict=True):
        data = np.frombuffer(to_bytes(text), np.uint8)
        tally = np.bincount(data, minlength=256)
        size = max(len(data), 1)
        letters, upper, digits, breaks = (tally[group].sum() for group in (_LETTERS, _UPPER, _DIGITS, _BREAKS))
        marks = tally[33:48].sum() + tally[58:65].sum() + tally[91:97].sum() + tally[123:127].sum()
        stops = tally[[33, 44, 46, 63]].sum()
        out.append((letters / size, upper / max(letters, 1), digits / size, marks / size, (marks - stops) / size, tally[33] / size, breaks / size,
                    np.log1p(size / max(len(own), 1)), len(distinct(own)[0]) / max(len(own), 1), np.log1p(len(own)) / 10, float(len(own) == 0)))
    return np.array(out, np.float64).reshape(len(texts), 11)


def page_places(sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> np.ndarray:
    """Places of three features per page: hashed source, hashed language, and length in steps of its logarithm."""
    hashed = [words([re.sub(r"[\x20\x09-\x0D]", "_", f"{values.name}={v}") for v in values])[0] % np.uint64(META_BUCKETS) for values in (sources, langs)]
    steps = np.clip(np.log2(sizes.fillna(0).to_numpy(np.float64).clip(0) + 1).astype(np.int64) - 4, 0, SIZE_STEPS - 1)
    return np.stack([hashed[0].astype(np.int64), hashed[1].astype(np.int64) + META_BUCKETS, steps + 2 * META_BUCKETS], 1)


def page_features(places: np.ndarray) -> np.ndarray:
    """One column per place, 1 where the page has it."""
    out = np.zeros((len(places), 2 * META_BUCKETS + SIZE_STEPS))
    np.put_along_axis(out, places, 1, 1)
    return out


def _edge(steps: np.ndarray, counts: np.ndarray, wanted: float) -> tuple[int, float]:
    """The last score step to take, lowest first and below 0 only, and the share of its documents that fills ``wanted``."""
    order = np.argsort(steps)
    order = order[steps[order] < 0]
    before = np.cumsum(counts[order]) - counts[order]
    taken = np.flatnonzero(before < wanted)
    if not len(taken):
        return -(1 << 30), 0.0
    last = order[taken[-1]]
    return int(steps[last]), float(min(1.0, (wanted - before[taken[-1]]) / counts[last]))


def _surest(score: Column, tally: pd.DataFrame, wanted: float, good: float) -> tuple[Column, Column]:
    """How much a document counts as bad and as good: 1 for the surest, a share for ties at the edge, 0 for others."""
    steps, counts = tally["step"].to_numpy(np.int64), tally["n"].to_numpy(np.float64)
    out = []
    for ranked, values, share in ((score, steps, 1 - good), (-1 - score, -1 - steps, good)):
        edge, part = _edge(values, counts, wanted * share)
        out.append(F.when(ranked < edge, 1.0).when(ranked == edge, part).otherwise(0.0))
    return out[0], out[1]


def _fit(x: np.ndarray, labels: np.ndarray, given: np.ndarray, bad: pd.Series, good: pd.Series) -> np.ndarray:
    """Fit to labelled rows and to rows that count as bad and as good by the given weights."""
    weights = np.concatenate([bad, good]).astype(np.float64)
    return fit_logistic(
        np.concatenate([x, given, given]), np.concatenate([labels, np.zeros(len(given)), np.ones(len(given))]),
        np.concatenate([np.ones(len(labels)), weights * (GIVEN_WEIGHT * len(labels) / max(weights.sum(), 1.0))]), ridge=RIDGE)


def _line(beta: np.ndarray, columns: list[Column]) -> Column:
    total = F.lit(float(beta[0]))
    for weight, column in zip(beta[1:], columns, strict=True):
        total = total + F.lit(float(weight)) * column
    return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))


def co_train(look: np.ndarray, places: np.ndarray, labels: np.ndarray, free: DataFrame, looks: list[Column], rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of both views, from labelled rows and from all rows of ``free`` (text columns ``looks``, places page0 to page2)."""
    page = page_features(places)
    text_beta, page_beta = fit_logistic(look, labels, ridge=RIDGE), fit_logistic(page, labels, ridge=RIDGE)
    good, size = labels.mean(), free.count()
    for number in range(1, rounds + 1 if size else 1):
        by_page = F.lit(float(page_beta[0]))
        for k in range(3):
            by_page = by_page + F.get(F.lit(page_beta[1:].tolist()), F.col(f"page{k}"))
        steps = [F.floor(score / SCORE_STEP) for score in (_line(text_beta, looks), by_page)]
        tallies = free.select(F.explode(F.array(*(F.struct(F.lit(k).alias("view"), s.alias("step")) for k, s in enumerate(steps)))).alias("s")).groupBy("s.view", "s.step").agg(F.count("*").alias("n")).toPandas()
        by_text, by_page = (_surest(s, tallies[tallies["view"] == k], SURE * number * size, good) for k, s in enumerate(steps))
        # The metadata view has few distinct pages, so their weights are all it needs.
        cells = free.groupBy("page0", "page1", "page2").agg(F.sum(by_text[0]).alias("bad"), F.sum(by_text[1]).alias("good")).where("bad + good > 0").toPandas()
        page_beta = _fit(page, labels, page_features(cells[["page0", "page1", "page2"]].to_numpy(np.int64).reshape(-1, 3)), cells["bad"], cells["good"])
        given = free.select(by_page[0].alias("bad"), by_page[1].alias("good"), *(c.alias(f"look{k}") for k, c in enumerate(looks))).where("bad + good > 0")
        given = given.orderBy(F.xxhash64(*given.columns), *given.columns).limit(SAMPLE).toPandas()
        text_beta = _fit(look, labels, given.iloc[:, 2:].to_numpy(np.float64), given["bad"], given["good"])
    return text_beta, page_beta


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Callable[..., Column]:
    """Learn from labelled and unlabelled documents; returns a function of the text column.

    A null text counts as empty, and null sources and languages as values of
    their own.  Labels other than 0 and 1 and null ids are ignored; of several
    labels of an id the lowest counts, and of several rows of a labelled id
    one.  When a class has no labelled document every score is 0 if only bad
    ones were seen, else 1.  Other columns are ignored.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("row")).agg(F.min(label_col).cast("int").alias("label"))
    labelled = usable.orderBy(F.xxhash64("row"), "row").limit(SAMPLE)
    columns = [F.col(text_col).alias("text"), "source", "lang", F.length(text_col).alias("size")]
    names = [f"look{k}" for k in range(11)]

    def features(frames):
        for frame in batches(frames, "text"):
            look = pd.DataFrame(text_features(frame["text"].tolist()), columns=names)
            places = pd.DataFrame(page_places(frame["source"], frame["lang"], frame["size"]), columns=["page0", "page1", "page2"])
            yield pd.concat([frame[["row"]].reset_index(drop=True), look, places], axis=1)

    folder = work_dir(spark, "quality")
    measured = docs.select(F.col(id_col).alias("row"), *columns).mapInPandas(features, f"row {dict(docs.dtypes)[id_col]}, {', '.join(f'{n} double' for n in names)}, page0 int, page1 int, page2 int")
    table = saved(measured.join(F.broadcast(labelled), "row", "left"), folder)
    everything = [F.col(c) for c in (*names, "page0", "page1", "page2")]
    seen = table.where("label is not null").groupBy("row", "label").agg(F.min(F.struct(*everything)).alias("x")).select("row", "label", "x.*").orderBy("row").toPandas()
    label = seen["label"].to_numpy()
    if not (label == 0).any() or not (label == 1).any():
        return lambda *_: F.lit(0.0 if (label == 0).any() else 1.0)
    scale = table.agg(*(F.avg(n) for n in names), *(F.stddev_pop(n) for n in names)).first()
    middle, spread = np.array(scale[:11]), np.array(scale[11:]) + 1e-9
    look, places = (seen[names].to_numpy() - middle) / spread, seen[["page0", "page1", "page2"]].to_numpy(np.int64)
    held = np.arange(len(label)) % CALIBRATION_FOLDS == 0
    if len(set(label[~held])) < 2:
        held[:] = False
    looks = [(F.col(n) - float(m)) / float(s) for n, m, s in zip(names, middle, spread, strict=True)]
    betas = co_train(look[~held], places[~held], label[~held], table.where("label is null"), looks)
    discard(spark, folder)
    logits = lambda look, places: np.column_stack([look @ betas[0][1:] + betas[0][0], betas[1][1:][places].sum(1) + betas[1][0]])
    final = fit_logistic(logits(look[held], places[held]), label[held]) if held.any() else np.array([0.0, 0.5, 0.5])

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, size: pd.Series) -> pd.Series:
        whole = pd.DataFrame({"text": text, "source": source, "lang": lang, "size": size})
        parts = [logits((text_features(f["text"].tolist()) - middle) / spread, page_places(f["source"], f["lang"], f["size"])) for f in batches([whole], "text")]
        return pd.Series(logistic(np.concatenate([*parts, np.zeros((0, 2))]) @ final[1:] + final[0]))

    return lambda text=text_col: score(text, "source", "lang", F.length(text))


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality of every document; those at 0.5 or more are worth keeping."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    score = learn_quality(docs, labels)
    return docs.select("doc_id", score().alias("score")).withColumn("kept", F.col("score") >= 0.5)

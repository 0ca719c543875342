"""Log probabilities of texts under a language model with deleted interpolation.

The probability of a token mixes the maximum-likelihood estimates of its
bigram, its unigram and the uniform distribution.  The mixture weights depend
on how often the preceding token was seen; expectation-maximisation learns
them on a part of the training documents whose counts are deleted meanwhile.

Counting and looking up are one exchange.  Each block of documents sends its
distinct n-grams with their counts, packed by hash range, to the task that
owns the range; that task adds up the counts of all blocks and sends back the
totals in the order in which they came.  A frequent n-gram thus travels once
per block, however often it occurs, and no task needs the whole model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintscope.llm.hashing import batches, combine, distinct, words
from sprintscope.session import work_dir

END = np.uint64(0x5BD1E9955BD1E995)
BLOCK_TOKENS = 3_000_000
RANGE_TOKENS = 2_000_000
#: One training document in this many is deleted from the counts while the weights are learned.
DELETED_FOLDS = 8
STEPS = 60
#: Ratios of estimates are rounded to this fraction of an octave for learning the weights.
OCTAVE_PARTS = 4
ZERO = -10_000
_TRAIN, _DELETED, _SCORED = 0, 1, 2


def _pack(keys: np.ndarray) -> bytes:
    """The six bytes that bigram keys use."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _pack_counts(counts: np.ndarray) -> bytes:
    """A byte with the width of each count, then the counts: four bytes each, or eight where one needs them."""
    width = 4 if counts.max(initial=0) < 1 << 32 else 8
    return bytes([width]) + counts.astype(f"u{width}").tobytes()


def _unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1)


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """48-bit keys of each token with the one before; a text's first token follows an end."""
    return combine(np.append(END, tokens[:-1])[: len(tokens)], tokens) >> np.uint64(16)


def _blocks(frames):
    """Turn documents into blocks of tokens; deleted documents get blocks of their own."""
    task, made = TaskContext.get().partitionId(), 0
    held = {True: [], False: []}

    def block(parts):
        vocabulary, place = distinct(np.concatenate([p[0] for p in parts]))
        return pd.DataFrame([{
            "block": (task << 32) + made, "deleted": parts[0][4],
            "ids": np.concatenate([p[2] for p in parts]), "fold": np.concatenate([p[3] for p in parts]).astype(np.int8).tobytes(),
            "sizes": np.concatenate([p[1] for p in parts]).astype(np.int64).tobytes(), "tokens": len(place),
            "vocabulary": vocabulary.tobytes(), "places": place.astype(np.int32).tobytes()}])

    for frame in batches(frames, "text"):
        for deleted in (True, False):
            own = frame[(frame["fold"] == _DELETED) == deleted]
            if not len(own):
                continue
            hashes, counts = words(own["text"].tolist())
            held[deleted].append((np.insert(hashes, np.cumsum(counts), END), counts + 1, own["row"].to_numpy(), own["fold"].to_numpy(), deleted))
            if sum(len(p[0]) for p in held[deleted]) >= BLOCK_TOKENS:
                yield block(held[deleted])
                held[deleted], made = [], made + 1
    for parts in held.values():
        if parts:
            yield block(parts)
            made += 1


def _requests(ranges: int):
    """Each block's distinct tokens and bigrams with their training counts, by hash range."""
    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                vocabulary, places = np.frombuffer(row.vocabulary, np.uint64), np.frombuffer(row.places, np.int32)
                learned = np.repeat(np.frombuffer(row.fold, np.int8) != _SCORED, np.frombuffer(row.sizes, np.int64))
                pairs, pair_places = distinct(_bigrams(vocabulary[places]))
                for pair, keys, at, bits in ((False, vocabulary, places, 64), (True, pairs, pair_places, 48)):
                    counts = np.bincount(at, learned, len(keys)).astype(np.uint32)
                    bounds = np.searchsorted(keys, np.array([(k << bits) // ranges for k in range(ranges)], np.uint64)).tolist()
                    out = [(row.block, row.deleted, pair, k, _pack(keys[lo:hi]) if pair else keys[lo:hi].tobytes(), counts[lo:hi].tobytes())
                           for k, (lo, hi) in enumerate(zip(bounds, [*bounds[1:], len(keys)], strict=True)) if hi > lo]
                    yield pd.DataFrame(out, columns=["block", "deleted", "pair", "range", "keys", "counts"])

    return run


def _totals(frame: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one hash range; answer every block, and deleted blocks also without deleted documents."""
    pair = bool(frame["pair"].iloc[0])
    keys = [_unpack(k) if pair else np.frombuffer(k, np.uint64) for k in frame["keys"]]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in frame["counts"]])
    unique, place = distinct(np.concatenate(keys))
    total = np.bincount(place, counts, len(unique)).astype(np.int64)
    kept = total - np.bincount(place, counts * np.repeat(frame["deleted"].to_numpy(), [len(k) for k in keys]), len(unique)).astype(np.int64)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    out = frame[["block", "pair", "range", "deleted"]].assign(
        total=[_pack_counts(x) for x in np.split(total[place], cuts)],
        kept=[_pack_counts(x) if d else None for x, d in zip(np.split(kept[place], cuts), frame["deleted"], strict=True)])
    if not pair:
        own = {"tokens": total.sum(), "types": (total > 0).sum(), "kept_tokens": kept.sum(), "kept_types": (kept > 0).sum()}
        out = pd.concat([out.assign(**dict.fromkeys(own, 0)), pd.DataFrame([{"block": -1, "pair": False, "range": frame["range"].iloc[0], "deleted": False, **own}])])
    return out.reindex(columns=["block", "pair", "range", "deleted", "total", "kept", "tokens", "types", "kept_tokens", "kept_types"]).fillna({"tokens": 0, "types": 0, "kept_tokens": 0, "kept_types": 0})


def _looked_up(row, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, ...]:
    """Counts of each token, of the token before it, and of both together."""
    places = np.frombuffer(row.places, np.int32)
    vocabulary = np.frombuffer(row.vocabulary, np.uint64)
    answers = answers.sort_values("range")
    single, pair = (np.concatenate([_unpack_counts(c) for c in answers.loc[answers["pair"] == p, column]]).astype(np.float64) for p in (False, True))
    token = single[places]
    end = single[np.searchsorted(vocabulary, END)]
    return token, np.append(end, token[:-1]), pair[distinct(_bigrams(vocabulary[places]))[1]]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(np.int64)


def _ratios(tokens: int, types: int):
    """Tally the deleted tokens by context bucket and by the rounded ratios of the three estimates."""
    def run(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        token, context, pair = _looked_up(next(left.itertuples()), right, "kept")
        with np.errstate(divide="ignore", invalid="ignore"):
            octaves = [np.log2(x * (types + 1)) * OCTAVE_PARTS for x in (np.where(context > 0, pair / context, 0), token / max(tokens, 1))]
        cells = np.stack([_bucket(context), *(np.where(np.isfinite(o), np.round(o), ZERO).astype(np.int64) for o in octaves)], 1)
        cells, counts = np.unique(cells, axis=0, return_counts=True)
        return pd.DataFrame(cells, columns=["bucket", "pair", "single"]).assign(n=counts)

    return run


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Weights (bigram, unigram, uniform) per context bucket by expectation-maximisation.

    A bucket that no deleted token falls in takes the weights of the nearest
    bucket below that has some; tokens after an unseen one use no bigram.
    """
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    bucket, n = cells["bucket"].to_numpy(np.int64), cells["n"].to_numpy(np.float64)
    relative = np.stack([*(np.where(cells[c] == ZERO, 0, 2.0 ** (cells[c].to_numpy(np.float64) / OCTAVE_PARTS)) for c in ("pair", "single")), np.ones(len(cells))], 1)
    seen = np.bincount(bucket, n, 65)
    for _ in range(STEPS):
        share = weights[bucket] * relative
        share *= (n / np.maximum(share.sum(1), 1e-300))[:, None]
        gained = np.stack([np.bincount(bucket, share[:, k], 65) for k in range(3)], 1) + [0, 1e-3, 1e-3]
        weights = np.where(seen[:, None] > 0, gained / gained.sum(1, keepdims=True), weights)
    for k in range(2, 65):
        if not seen[k]:
            weights[k] = weights[k - 1]
    return weights


def _scores(tokens: int, types: int, weights: np.ndarray):
    def run(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row = next(left.itertuples())
        token, context, pair = _looked_up(row, right, "total")
        mixed = weights[_bucket(context)]
        likely = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * token / max(tokens, 1) + mixed[:, 2] / (types + 1)
        sizes = np.frombuffer(row.sizes, np.int64)
        starts = np.append(0, np.cumsum(sizes)[:-1])
        total = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({
            "row": row.ids, "held_out": np.frombuffer(row.fold, np.int8) == _SCORED, "n_tokens": sizes, "n_known": total((token > 0).astype(np.int64)), "train_tokens": tokens,
            "base_score": total(np.log10((token + 1) / (tokens + types + 1))), "score": total(np.log10(likely))})

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model learned from the rows where ``held_out`` is not true.

    Tokens are lower-cased words and one end per text; null texts are empty.
    Returns one row per input row: the id, held_out, n_tokens, n_known
    (tokens that occur in training), train_tokens, base_score (log10
    probability under add-one unigrams) and score (under the model).  Without
    training rows every token has the uniform share of an unknown word.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    kind = dict(docs.dtypes)[id_col]
    fold = F.when(held_out, _SCORED).when(F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(DELETED_FOLDS)) == 0, _DELETED).otherwise(_TRAIN)
    docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"), fold.alias("fold")).mapInPandas(
        _blocks, f"block long, deleted boolean, ids array<{kind}>, fold binary, sizes binary, tokens long, vocabulary binary, places binary",
    ).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    ranges = (blocks.agg(F.sum("tokens")).first()[0] or 0) // RANGE_TOKENS + 1
    blocks.mapInPandas(_requests(ranges), "block long, deleted boolean, pair boolean, range int, keys binary, counts binary").groupBy("pair", "range").applyInPandas(
        _totals, "block long, pair boolean, range int, deleted boolean, total binary, kept binary, tokens long, types long, kept_tokens long, kept_types long",
    ).write.option("compression", "zstd").parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    tokens, types, kept_tokens, kept_types = (x or 0 for x in answers.where("block = -1").agg(*(F.sum(c) for c in ("tokens", "types", "kept_tokens", "kept_types"))).first())
    answers = answers.where("block >= 0")

    def together(rows, replies):
        return rows.groupBy("block").cogroup(replies.groupBy("block"))

    cells = together(blocks.where("deleted"), answers.where("deleted").select("block", "pair", "range", "kept")).applyInPandas(_ratios(kept_tokens, kept_types), "bucket int, pair int, single int, n long")
    weights = learn_weights(cells.groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas())
    return together(blocks, answers.select("block", "pair", "range", "total")).applyInPandas(
        _scores(tokens, types, weights), f"row {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnRenamed("row", id_col)


def language_model_scores(spark, folder: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one document in seven."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2)

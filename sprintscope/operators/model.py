"""The model-call stage.

``call_model`` sends each distinct prompt to a caller-supplied client in
Arrow batches on the executors (``mapInPandas``).  The client is any
picklable callable ``client(prompt) -> (status_code, body)``; an exception
or a timeout counts as a failed call and yields the fallback text.

Calls have side effects (cost, rate limits).  ``store_model_answers``
therefore writes the answers in the same stage that makes the calls, as an
append to an answer store, and readers take the answers from the store:
no later stage failure can make the calls run again.  A prompt with a good
answer in the store is never sent again, and no later failure takes that
answer's place; failed calls are repeated by the next run.
``generate_insights`` is the in-memory variant for interactive use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, wait
from itertools import islice
from threading import Thread
from time import monotonic

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import DISABLED_ANSWER
from sprintscope.operators.replies import ANSWERED, answer_text, extract_tagged
from sprintscope.sources.outbox import as_date, read_answers

ANSWER_COLUMNS = (
    "report_kind", "report_key", "prompt_hash", "status_code", "answer", "commentary", "answer_source",
)

ModelClient = Callable[[str], tuple[int, str]]


def prompt_hash(prompt_col="prompt"):
    return F.xxhash64(F.col(prompt_col))


def _start(client: ModelClient, prompt: str) -> Future:
    """Call the client in a thread of its own, which a hung call can't keep from others."""
    reply = Future()

    def work():
        try:
            status, body = client(prompt)
            reply.set_result((int(status), body))
        except Exception:
            reply.set_result((-1, None))

    Thread(target=work, daemon=True).start()
    return reply


def call_all(client: ModelClient, prompts: list[str], timeout_s: float, concurrency: int) -> list[tuple]:
    """(status, body) per prompt, at most ``concurrency`` calls at once; -1 for a failed or timed-out call."""
    results: list[tuple] = [(-1, None)] * len(prompts)
    waiting, running = iter(enumerate(prompts)), {}
    while True:
        for at, prompt in islice(waiting, max(1, concurrency) - len(running)):
            running[_start(client, prompt)] = (at, monotonic() + timeout_s)
        if not running:
            return results
        wait(running, max(0.0, min(end for _, end in running.values()) - monotonic()), FIRST_COMPLETED)
        for reply, (at, end) in list(running.items()):
            if reply.done():
                results[at] = reply.result()
            if reply.done() or monotonic() >= end:
                del running[reply]


def _call_batches(client: ModelClient, timeout_s: float, concurrency: int):
    import pandas as pd

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = call_all(client, pdf["prompt"].tolist(), timeout_s, concurrency)
            yield pd.DataFrame(
                {
                    "prompt_hash": pdf["prompt_hash"].astype("int64"),
                    "status_code": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                }
            )

    return run


def call_model(prompts: DataFrame, client: ModelClient, partitions: int | None = None,
               timeout_s: float = 120.0, concurrency: int = 1) -> DataFrame:
    """Answer each distinct prompt once: ``prompt_hash, status_code, answer, commentary``.

    ``partitions`` bounds how many tasks call the model at once.
    """
    distinct_prompts = prompts.select("prompt_hash", "prompt").dropDuplicates(["prompt_hash"])
    if partitions:
        distinct_prompts = distinct_prompts.repartition(partitions, "prompt_hash")
    replies = distinct_prompts.mapInPandas(
        _call_batches(client, timeout_s, concurrency), "prompt_hash long, status_code int, body string"
    )
    return replies.select(
        "prompt_hash", "status_code", answer_text("status_code", "body").alias("answer")
    ).withColumn("commentary", extract_tagged("answer"))


def _disabled(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "report_kind", "report_key", "prompt_hash", F.lit(None).cast("int").alias("status_code"),
        F.lit(DISABLED_ANSWER).alias("answer"), F.lit(DISABLED_ANSWER).alias("commentary"),
        F.lit("disabled").alias("answer_source"),
    )


def _known(keyed: DataFrame, stored: DataFrame | None):
    if stored is None:
        return None, keyed
    known = stored.select("report_kind", "report_key", "status_code", "answer", "commentary")
    hit = keyed.join(known, ["report_kind", "report_key"], "inner").select(
        "report_kind", "report_key", "prompt_hash", "status_code", "answer", "commentary",
        F.lit("stored").alias("answer_source"),
    )
    rest = keyed.join(known.select("report_kind", "report_key"), ["report_kind", "report_key"], "left_anti")
    return hit, rest


def generate_insights(
    prompts: DataFrame,
    client: ModelClient | None = None,
    stored: DataFrame | None = None,
    enabled: bool = True,
    partitions: int | None = None,
    timeout_s: float = 120.0,
    concurrency: int = 1,
) -> DataFrame:
    """Answer text and commentary per report prompt (``report_kind, report_key, prompt``).

    Reports with a row in ``stored`` (same keys, with ``status_code``,
    ``answer``, ``commentary``) make no call.  Without a client, or with
    ``enabled=False``, the remaining reports get a placeholder.
    """
    keyed = prompts.select("report_kind", "report_key", "prompt").withColumn("prompt_hash", prompt_hash())
    hit, rest = _known(keyed, stored)
    if client is None or not enabled:
        new = _disabled(rest)
    else:
        answered = call_model(rest, client, partitions, timeout_s, concurrency)
        new = rest.join(answered, "prompt_hash", "inner").select(
            "report_kind", "report_key", "prompt_hash", "status_code", "answer", "commentary",
            F.lit("model").alias("answer_source"),
        )
    out = new if hit is None else hit.unionByName(new)
    return out.select(*ANSWER_COLUMNS)


def store_model_answers(prompts: DataFrame, client: ModelClient, store_path: str, run_date, report_kind: str,
                        partitions: int | None = None, timeout_s: float = 120.0, concurrency: int = 1) -> None:
    """Call the model for prompts without a good answer in the store and append the answers.

    The answers are written by the stage that makes the calls.
    """
    spark = prompts.sparkSession
    day = as_date(run_date)
    have = read_answers(spark, store_path, day, report_kind).where(F.col("status_code").isin(*ANSWERED)).select("prompt_hash")
    todo = prompts.select("prompt_hash", "prompt").join(have, "prompt_hash", "left_anti")
    answered = call_model(todo, client, partitions, timeout_s, concurrency)
    (
        answered.select(
            F.lit(day).alias("run_date"), F.lit(report_kind).alias("report_kind"), "prompt_hash", "status_code",
            "answer", "commentary", F.current_timestamp().alias("written_at"),
        )
        .write.mode("append").partitionBy("run_date", "report_kind").parquet(store_path)
    )


def stored_answers(spark, store_path: str, run_date, report_kind: str) -> DataFrame:
    """Stored answer per prompt of one run and report kind: the newest good one, else the newest failure."""
    rows = read_answers(spark, store_path, as_date(run_date), report_kind)
    w = Window.partitionBy("prompt_hash").orderBy(F.col("status_code").isin(*ANSWERED).desc_nulls_last(), F.col("written_at").desc(), "status_code")
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "prompt_hash", "status_code", "answer", "commentary")


def answers_for(keyed: DataFrame, logged: DataFrame | None, store: DataFrame | None) -> DataFrame:
    """Answer per report: a logged reply first, then the store, else the placeholder."""
    hit, rest = _known(keyed, logged)
    parts = [] if hit is None else [hit]
    if store is not None:
        parts.append(rest.join(store, "prompt_hash", "inner").select(
            "report_kind", "report_key", "prompt_hash", "status_code", "answer", "commentary",
            F.lit("model").alias("answer_source")))
        rest = rest.join(store.select("prompt_hash"), "prompt_hash", "left_anti")
    parts.append(_disabled(rest))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ANSWER_COLUMNS)

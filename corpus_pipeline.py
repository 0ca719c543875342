"""From raw documents to a training mix.

Five stages, each on all that the one before kept: documents that read as
toxic go, one document of each near-duplicate group stays, passages that
still repeat across documents are cut, documents with benchmark items go, and
the sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintscope.llm.decontamination import contaminated
from sprintscope.llm.mixing import mix_sources
from sprintscope.llm.near_duplicates import near_duplicates
from sprintscope.llm.repeats import remove_repeats
from sprintscope.llm.tables import prepare_for_texts
from sprintscope.llm.toxicity import learn_toxicity
from sprintscope.llm.wording import word_list
from sprintscope.session import materialize, work_dir

TOXIC = 0.3
PASSAGE_WORDS = 50
#: Shorter benchmark items, such as one-word answers, also occur in clean documents.
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below 0.3, judged by what the labels call toxic; a null text counts as empty."""
    prepare_for_texts(spark)
    score = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(score("text") < TOXIC)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the first of name_1, name_2 and so on that is no column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    return next(n for n in (name, *(f"{name}_{k}" for k in range(1, len(taken) + 2))) if n not in taken)


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that is never null and that only rows of equal id, source and text share; also returns its name."""
    key = free_name(docs, "key")
    return docs.withColumn(key, F.md5(F.to_json(F.struct("doc_id", "source", "text")).cast("binary"))), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group linked by sharing 80% of their five-word shingles: that of the smallest id, null ids last.

    Documents without words, null texts included, are no copies of each other and stay.
    """
    rows, key = with_key(docs)
    groups = near_duplicates(rows, id_col=key).groupBy(F.col(key).alias("k")).agg(F.first("component_id").alias("group"), F.max("n_shingles").alias("n"), F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "k", "n", "times")).alias("first")
    kept = materialize(rows.select(F.col(key).alias("k"), "doc_id").join(groups, "k").groupBy("group").agg(first).select(F.col("first.k").alias(key), (F.expr("first.n > 0 and first.times > 1")).alias("repeated")))
    single = rows.join(kept.where("not repeated"), key, "left_semi")
    repeated = rows.join(kept.where("repeated"), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of fifty words or more that also occur elsewhere; null and empty texts stay as they are."""
    return remove_repeats(docs, min_words=PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more; null and empty texts hold none."""
    rows, key = with_key(docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(word_list(F.col("text"))) >= LEAST_ITEM_WORDS)
    found = contaminated(rows, items, id_col=key)
    return rows.join(found.select(key).distinct(), key, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered by the column copy (copy_1 and so on where that is taken).

    Documents without words, null texts included, are never taken.
    """
    rows, key = with_key(docs)
    taken = mix_sources(rows, id_col=key).where("copies > 0").groupBy(F.col(key).alias("taken_key")).agg(F.max("copies").alias("taken_times"))
    number = F.explode(F.sequence(F.lit(1), F.col("t.taken_times"))).alias(free_name(docs, "copy"))
    return rows.alias("d").join(taken.alias("t"), F.col(f"d.{key}") == F.col("t.taken_key")).select(*[F.col(f"d.`{c}`") for c in docs.columns], number)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    work = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

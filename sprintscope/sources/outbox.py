"""The outbox of finished messages and the store of model answers.

The outbox has a folder per run date and report kind, replaced as a whole:
a run publishes a new version of its folder (see ``sources.versions``), so a
run that stops leaves the messages before it untouched.  The answer store is
only ever added to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintscope.schemas import ANSWERS_SCHEMA, OUTBOX_COLUMNS, OUTBOX_SCHEMA
from sprintscope.sources.versions import path_exists, publish, read_published


def as_date(run_date) -> _dt.date:
    if isinstance(run_date, _dt.datetime):
        return run_date.date()
    if isinstance(run_date, _dt.date):
        return run_date
    return _dt.date.fromisoformat(str(run_date))


def _partition(path: str, run_date, report_kind: str) -> str:
    return f"{path}/run_date={as_date(run_date).isoformat()}/report_kind={report_kind}"


def write_outbox(outbox: DataFrame, path: str, run_date, report_kind: str) -> None:
    """Store the finished messages of one run in place of that run's earlier ones, also when there are none."""
    columns = [c for c in OUTBOX_COLUMNS if c not in ("run_date", "report_kind")]
    publish(outbox.select(*columns), _partition(path, run_date, report_kind))


def read_outbox(spark: SparkSession, path: str, run_date, report_kind: str) -> DataFrame:
    """The messages of one run date and report kind (empty when there are none)."""
    schema = T.StructType([f for f in OUTBOX_SCHEMA.fields if f.name not in ("run_date", "report_kind")])
    rows = read_published(spark, _partition(path, run_date, report_kind), schema)
    return rows.select(F.lit(as_date(run_date)).alias("run_date"), F.lit(report_kind).alias("report_kind"), "*").select(*OUTBOX_COLUMNS)


def read_answers(spark: SparkSession, path: str, run_date, report_kind: str) -> DataFrame:
    """Stored model answers of one run and report kind (empty when absent)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ANSWERS_SCHEMA)
    df = spark.read.schema(ANSWERS_SCHEMA).parquet(path)
    return df.filter((F.col("run_date") == F.lit(as_date(run_date))) & (F.col("report_kind") == F.lit(report_kind)))

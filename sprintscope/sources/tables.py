"""Readers of the five input tables.

Each reader scans with the declared schema (no inference) and casts the
numeric columns to double, so every query sees one type whatever the
stored one.  Column pruning and filter pushdown still reach the scan: the
readers only add a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintscope.schemas import (
    CONTACTS_SCHEMA,
    PLAN_SCHEMA,
    REPLIES_SCHEMA,
    RULES_SCHEMA,
    SNAPSHOT_SCHEMA,
)


def _load(spark: SparkSession, source: str, fmt: str, schema) -> DataFrame:
    if fmt == "table":
        df = spark.table(source)
    else:
        df = spark.read.format(fmt).schema(schema).load(source)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_snapshots(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the issue snapshot table; points and capacity become doubles."""
    return _load(spark, source, fmt, SNAPSHOT_SCHEMA)


def read_plan(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the capacity plan; capacity becomes a double."""
    return _load(spark, source, fmt, PLAN_SCHEMA)


def read_rules(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the ordered routing rules."""
    return _load(spark, source, fmt, RULES_SCHEMA)


def read_contacts(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the manager contact list."""
    return _load(spark, source, fmt, CONTACTS_SCHEMA)


def read_replies(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the log of model replies."""
    return _load(spark, source, fmt, REPLIES_SCHEMA)


class Inputs:
    """The five tables of one folder holding ``<name>.parquet`` files.

    Each table is opened on first use, so a query pays only for the tables it
    reads.  Indexing by ``snapshots``, ``plan``, ``rules``, ``contacts`` and
    ``replies`` is supported.
    """

    FILES = {
        "snapshots": ("issue_snapshots", read_snapshots),
        "plan": ("capacity_plan", read_plan),
        "rules": ("routing_rules", read_rules),
        "contacts": ("manager_contacts", read_contacts),
        "replies": ("model_replies", read_replies),
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            table, reader = self.FILES[name]
            self._opened[name] = reader(self.spark, f"{self.folder}/{table}.parquet")
        return self._opened[name]


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The five input tables of ``folder``, opened lazily."""
    return Inputs(spark, folder)

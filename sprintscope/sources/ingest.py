"""Loading tracker extracts and capacity sheets.

``snapshot_ingest`` appends extract files to the snapshot table under the
declared schema.  Each row is checked against the declared types; rows
that fail (or lack the issue key or extract time) go to a quarantine
table with the reason.  The table is partitioned by a hash of the source
file (path, size, modification time): files already present are skipped,
and a file's partition is written with dynamic overwrite, so a rerun of
the same files adds nothing, even after a failure half-way.

``plan_ingest`` loads a capacity sheet into the plan table, partitioned
by sprint; dynamic overwrite replaces exactly the sprints the sheet
covers and leaves the others, so a rerun gives the same table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintscope.schemas import PLAN_COLUMNS, PLAN_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from sprintscope.operators.sizing import broadcast_if_small
from sprintscope.session import materialize
from sprintscope.sources.versions import path_exists, publish, read_published

FILE_PARTITION = "ingest_file"


def _typed(raw: DataFrame, schema: T.StructType) -> tuple[list, list]:
    """Declared-type columns and per-column failure flags for a raw frame."""
    present = set(raw.columns)
    typed, failures = [], []
    for f in schema.fields:
        if f.name not in present:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        source_type = raw.schema[f.name].dataType
        if source_type == f.dataType:
            value = src
        elif isinstance(f.dataType, T.ArrayType) and isinstance(source_type, T.StringType):
            value = F.from_json(src, f.dataType)
        else:
            value = F.try_cast(src, f.dataType) if hasattr(F, "try_cast") else src.try_cast(f.dataType)
        typed.append(value.alias(f.name))
        failures.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"bad {f.name}")))
    return typed, failures


def _existing_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    return {
        s.getPath().getName()[len(prefix):]
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    }


def _read_raw(spark: SparkSession, paths: Sequence[str] | str, fmt: str, schema: T.StructType) -> list[DataFrame]:
    """The raw rows, in one frame for each set of columns that the files have."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt in ("csv", "json"):
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        reader = spark.read.schema(text_schema)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return [reader.format(fmt).load(paths)]
    alike: dict[str, list[str]] = {}
    for path in paths:
        alike.setdefault(spark.read.option("mergeSchema", "true").format(fmt).load(path).schema.json(), []).append(path)
    return [spark.read.schema(T.StructType.fromJson(json.loads(found))).format(fmt).load(own) for found, own in alike.items()]


def _checked_snapshots(spark: SparkSession, raw: DataFrame, done: set[str]) -> DataFrame:
    """Rows of files not yet loaded under the declared types, each with the reasons against it."""
    file_id = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.file_size"),
                         F.col("_metadata.file_modification_time")).cast("string")
    raw = raw.withColumn(FILE_PARTITION, file_id).withColumn("_source", F.col("_metadata.file_path"))
    if done:
        # The loaded-file list grows with every extract, so it is joined, not
        # inlined as literals; it is broadcast only when a bounded count allows.
        loaded = spark.createDataFrame([(d,) for d in sorted(done)], f"{FILE_PARTITION} string")
        raw = raw.join(broadcast_if_small(loaded), FILE_PARTITION, "left_anti")
    typed, failures = _typed(raw, SNAPSHOT_SCHEMA)
    missing = [
        F.when(F.col("issue_key").isNull(), F.lit("missing issue_key")),
        F.when(F.col("execution_timestamp").isNull(), F.lit("missing execution_timestamp")),
    ]
    return raw.select(
        *typed, F.col(FILE_PARTITION),
        F.concat_ws("; ", F.array_compact(F.array(*missing, *failures))).alias("_reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns if c not in (FILE_PARTITION, "_source")])).alias("_raw"),
        F.col("_source"),
    )


def snapshot_ingest(
    spark: SparkSession,
    paths: Sequence[str] | str,
    table_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Append extract files to the snapshot table; returns the rows appended by this run."""
    # The table alone tells which files are loaded: quarantined rows are written
    # first, so a stop in between repeats the file instead of losing its rows.
    done = _existing_partitions(spark, table_path, FILE_PARTITION)
    checked = reduce(DataFrame.unionByName, [
        _checked_snapshots(spark, raw, done) for raw in _read_raw(spark, paths, fmt, SNAPSHOT_SCHEMA)])
    checked = materialize(checked)
    good = checked.filter(F.col("_reason") == "").select(*SNAPSHOT_COLUMNS, FILE_PARTITION)
    bad = checked.filter(F.col("_reason") != "").select(
        F.col("_reason").alias("reason"), F.col("_source").alias("source_file"), F.col("_raw").alias("raw_row"),
        FILE_PARTITION)
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_PARTITION).parquet(quarantine_path)
    good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_PARTITION).parquet(table_path)
    return good.select(*SNAPSHOT_COLUMNS)


def read_snapshot_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested snapshot table under the declared schema."""
    schema = T.StructType(list(SNAPSHOT_SCHEMA.fields) + [T.StructField(FILE_PARTITION, T.StringType())])
    return spark.read.schema(schema).parquet(table_path).select(*SNAPSHOT_COLUMNS)


def plan_ingest(
    spark: SparkSession,
    sheet: DataFrame | str,
    plan_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Load a capacity sheet, replacing the plan rows of every sprint it names.

    Rows that fail a check go to the quarantine table, in a partition of their
    own for each sheet, and their sprint's old rows are replaced all the same.
    The plan table changes as a whole.
    """
    raw = sheet if isinstance(sheet, DataFrame) else reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), _read_raw(spark, sheet, fmt, PLAN_SCHEMA))
    typed, failures = _typed(raw, PLAN_SCHEMA)
    cap = F.col("total_capacity_story_points")
    checks = [
        F.when(F.col("employee_id").isNull(), F.lit("missing employee_id")),
        F.when(F.col("current_sprint").isNull(), F.lit("missing current_sprint")),
        F.when(F.isnan(cap), F.lit("capacity is not a number")),
    ]
    checked = raw.select(*typed, F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("_raw"),
                         *[f.alias(f"_f{i}") for i, f in enumerate(failures)])
    reason = F.concat_ws("; ", F.array_compact(F.array(*checks, *[F.col(f"_f{i}") for i in range(len(failures))])))
    checked = materialize(checked.withColumn("_reason", reason))
    good = checked.filter(F.col("_reason") == "").select(*PLAN_COLUMNS)
    bad = checked.filter(F.col("_reason") != "").select(F.col("_reason").alias("reason"), F.col("_raw").alias("raw_row"))
    # The same sheet has the same number, whatever the order of its rows.
    load = checked.agg(F.sum(F.xxhash64("_raw").cast("decimal(38,0)"))).first()[0]
    bad.withColumn("load", F.lit(str(load))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("load").parquet(quarantine_path)
    named = checked.select("current_sprint").where("current_sprint is not null").distinct()
    publish(read_plan_table(spark, plan_path).join(named, "current_sprint", "left_anti").select(*PLAN_COLUMNS).unionByName(good), plan_path)
    return read_plan_table(spark, plan_path)


def read_plan_table(spark: SparkSession, plan_path: str) -> DataFrame:
    return read_published(spark, plan_path, PLAN_SCHEMA).select(*PLAN_COLUMNS)

"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: For texts of any length: pieces sized in bytes, not rows, for Python tasks and for Parquet writers.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "parquet.block.size": str(16 << 20)}


def prepare_for_texts(spark: SparkSession) -> None:
    """Let tasks of this session hold few texts at once; lasts for later queries of the session."""
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)


def saved(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path`` and read it again.

    The table replaces the shuffles that made it, so their files are deleted
    at once instead of filling the executors' disks until the driver's next
    garbage collection.
    """
    spark = frame.sparkSession
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.parquet(path)


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete tables that this run has saved and no later step reads."""
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

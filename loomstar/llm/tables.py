"""Intermediate tables in the session's shared workspace."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loomstar.sources.store import new_run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared workspace and read them back.

    Later steps start from the files, so a lost executor costs no earlier work, and
    Spark knows the size of the table when it plans a join with it.
    """
    spark: SparkSession = rows.sparkSession
    path = new_run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """Shuffle partitions of the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each step that runs within as soon as the step ends.

    Otherwise they stay until the driver next collects garbage, and add up over several large
    steps. Tables that later steps need must be `stored`.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)

"""Intermediate tables that live as long as one operator works."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from courtside.session import new_work_folder


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives ``keep(frame, name)``: the frame written to the shared work folder once, and read back.

    Unlike a checkpoint, the frame is computed once, stored by column, and
    removed when the block ends; what leaves the block must not read it.
    """
    folder = new_work_folder(spark, "scratch")

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

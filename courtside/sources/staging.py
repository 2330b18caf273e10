"""Tables that are computed once, checked, and only then published."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtside.session import new_work_folder


@contextmanager
def staged(df: DataFrame, seasons: Sequence[int] | None = None, what: str | None = None) -> Iterator[DataFrame]:
    """``df`` written once to a folder of its own under the work folder, and read back from there.

    Its rows are counted while they are written. If it must hold rows, ``what`` names them: ``ValueError`` is raised if
    there are none, or none for one of ``seasons``. The folder is removed when the block ends, so nothing that is read later may depend on it.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, "staged")
    counts = Observation()
    wanted = [F.count_if(F.col("season") == s).alias(f"season {s}") for s in seasons or ()]
    try:
        df.observe(counts, F.count(F.lit(1)).alias("all rows"), *wanted).write.parquet(folder)
        empty = [name for name, n in counts.get.items() if not n]
        if empty and what is not None:
            raise ValueError(f"no {what} for {', '.join(empty)}")
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""Tables read by the corpus jobs and intermediate tables they write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sortie.config import new_run_dir

# Folders of the tables stored by this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def _shuffles_end_with_the_write(spark: SparkSession) -> Iterator[None]:
    """Spark drops a write's shuffle files as soon as it is done, not when the
    driver next collects its garbage."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared work folder and reads it back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with _shuffles_end_with_the_write(spark):
        df.write.parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    _folders[result] = path
    return result


def discard(*tables: DataFrame) -> None:
    """Removes tables that :func:`stored` wrote and that no result still to be
    computed reads."""
    for df in tables:
        spark = df.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored_through(df: DataFrame, step: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """Stores ``step`` of the stored ``df``, then removes what was stored of
    ``df`` itself."""
    before = stored(df, name)
    result = stored(step(before), name)
    discard(before)
    return result

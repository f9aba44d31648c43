"""Intermediate tables of the training-data jobs, in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans.workspace import shared_root

#: Parquet settings for rows of several MB.  By default a writer first looks at its size after a hundred rows, and both it
#: and the reader then hold them all.
LARGE_ROWS = {"parquet.block.size": 16 * 2**20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = 8 * 2**20


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder nobody has used yet, visible to every executor."""
    return f"{shared_root(spark)}/deskpulse-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Later steps then read files that outlive any executor, and a value that
    depends on how rows were partitioned stays as it was when written.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, label: str, **options: int) -> Iterator[DataFrame]:
    """Like `stored`, but the files are gone after the `with` block, so nothing lazy may still read them then.

    `options` are further settings of the Parquet writer, such as LARGE_ROWS.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    try:
        df.write.options(compression="zstd", **options).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs in the `with` block sends Python about 8 MB at a time, unless the session has a limit of its own.

    By default only rows are counted, so that the memory of every Python process grows with the length of texts.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, TEXT_BATCH)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)

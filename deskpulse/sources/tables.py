"""Reading the ticket tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`.

    Parquet keeps the scan columnar: later projections prune columns and
    filters reach the reader as pushed predicates.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

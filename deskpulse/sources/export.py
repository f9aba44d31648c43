"""Loading raw ticket exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import RAW_SCHEMA, RAW_TEXT_COLUMNS


def load_incidents_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV exports with a header into the 19 declared text columns.

    No type inference: every value stays text, and the text 'NULL' stays
    text.  Doubled quotes inside quoted values are read as one quote.
    Arrival order is recorded in `load_seq` (see `with_ingest_order`) and the
    file of each line in `source_file`; files are taken in path order.  Quoted values may hold
    line breaks, which makes each file a single split; `multi_line=False` reads files without any in parallel.
    """
    reader = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    df = reader.csv(path)
    return with_ingest_order(df)


def with_ingest_order(df: DataFrame) -> DataFrame:
    """Add `source_file` and `load_seq`, which sorts rows in arrival order.

    Arrival order is file path, then position in the file.  `load_seq` is a
    struct of path, split and row id, so no row is numbered across files and
    the scan needs no sort, copy or join.  Row ids grow within a split.
    """
    path = F.col("_metadata.file_path")
    order = F.struct(
        path.alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row")
    )
    return df.select(*RAW_TEXT_COLUMNS, path.alias("source_file"), order.alias("load_seq"))

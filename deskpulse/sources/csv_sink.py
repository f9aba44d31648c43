"""Writing reports as CSV files and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def plain_number(column: str) -> Column:
    """A floating-point column as text without exponent or trailing zeros: 100, 0.5, 12345678."""
    value = F.col(column)
    plain = F.regexp_replace(value.try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return F.when(plain.try_cast("double") == value, plain).otherwise(value.cast("string"))


def export_report_csv(report: DataFrame, path: str, order_by: list[str] | None = None, replace: bool = False) -> None:
    """Write one report as CSV with a header into folder `path`.

    An existing folder is replaced only with `replace=True` (for folders the
    caller's own run created); otherwise writing into it fails.

    Reports are small aggregates, so one file per report is written.  Values
    keep their leading and trailing spaces, commas, quotes and line breaks;
    numbers are written in plain decimal form.  The file's rows follow
    `order_by`, or else the order of the report.
    """
    out = report
    if order_by:
        out = report.orderBy(*order_by)
    floating = [name for name, kind in report.dtypes if kind in ("double", "float")]
    out = out.withColumns({name: plain_number(name) for name in floating})
    (
        out.coalesce(1)
        .write.mode("overwrite" if replace else "errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by `export_report_csv` as text columns, keeping spaces.

    An unquoted empty field is NULL and a quoted empty field is empty text;
    no spelled-out value is taken for NULL.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
    )

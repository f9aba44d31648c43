"""Where a job keeps the tables it writes.

Tables go into a Spark database whose files live under the shared folder the
session names in `spark.checkpoint.dir`.  Each application and each input
folder gets its own database, so concurrent runs never share a table.  A table
name always points to the latest build; earlier builds keep their files, so
results that still read them stay valid.  Streams keep their tables and
checkpoints in a folder that does not depend on the application, so that a
later one resumes them, until a file they have read is replaced or removed.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether `path` holds a Parquet table; errors other than its absence are raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _context(spark: SparkSession):
    """The session's SparkContext, or None for clients that have none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def application_id(spark: SparkSession) -> str:
    sc = _context(spark)
    return sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "application")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh private folder; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if sc is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return root.rstrip("/")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="deskpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def input_files(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Path, size and time of every file of an input table; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{source_dir.rstrip('/')}/{table}.parquet")
    return files.select("path", "length", "modificationTime")


def table_version(spark: SparkSession, source_dir: str, table: str) -> str:
    """A short text that changes whenever a file of the input table does, from the files' names, sizes and times."""
    marks = input_files(spark, source_dir, table).select(F.xxhash64("path", "length", "modificationTime").alias("mark"))
    return f"{marks.agg(F.bit_xor('mark')).first()[0] or 0:x}".replace("-", "n")


class Workspace:
    """Tables of one job run over one input folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        tag = hashlib.sha1(self.source_dir.encode()).hexdigest()[:10]
        app = "".join(ch if ch.isalnum() else "_" for ch in application_id(spark))
        self.root = f"{shared_root(spark)}/deskpulse/{app}/{tag}"
        self.streams = f"{shared_root(spark)}/deskpulse/streams/{tag}"
        self.database = f"deskpulse_{app}_{tag}".lower()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/db'")

    def stream_folder(self, table: str) -> str:
        """Folder for the tables and checkpoints of streams that read input table `table`.

        A file stream never reads a known path again.  So the files offered to
        streams are listed with their size and time: added files continue in the
        same folder, while a changed or missing one starts a new, empty folder.
        """
        log = f"{self.streams}/{table}/files"
        files = input_files(self.spark, self.source_dir, table)
        start, known = 0, None
        if has_table(self.spark, log):
            listed = self.spark.read.parquet(log)
            start = listed.agg(F.max("start")).first()[0]
            known = listed.filter(F.col("start") == start).drop("start")
            if not known.join(files, files.columns, "left_anti").isEmpty():
                start, known = start + 1, None
        added = files if known is None else files.join(known, files.columns, "left_anti")
        if known is None or not added.isEmpty():
            added.withColumn("start", F.lit(start).cast("long")).write.mode("append").parquet(log)
        return f"{self.streams}/{table}/from-{start}"

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Folder for files that are not catalog tables (such as CSV)."""
        return f"{self.root}/files/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(name))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` to a new folder, point table `name` to it and return the stored table.

        Reading back the written table cuts the lineage, so later reports scan
        Parquet instead of recomputing the plan.
        """
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.drop(name)
        self.spark.catalog.createTable(self.table_name(name), path=path, source="parquet")
        return self.table(name)

    def drop(self, name: str) -> None:
        """Forget table `name`; its files stay for results that read them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name))

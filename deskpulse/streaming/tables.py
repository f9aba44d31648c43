"""Keyed Parquet tables that streaming jobs upsert into, micro-batch by micro-batch.

An upsert appends its rows with the number of its micro-batch, and reading
takes the latest row of each key.  Now and then the latest rows are copied
into a new folder, which later reads and upserts use, so reading costs as much
as the keys and a few batches, not as all updates ever made.  The switch is one
small file in the table's list of snapshots: a crash before it is written
leaves the old folder in use.  Nothing stored is ever rewritten or removed, so
results that still read an old folder stay valid.  Updates carry absolute
values (the new state of a key, not a change), so a restarted query that
replays its last batch does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.plans.workspace import has_table

WRITTEN = "_written"


class KeyedTable:
    """A Parquet table of which each key's row with the greatest `order` counts, by default the one written last.

    It is compacted once `compact_after` micro-batches have come since the last time.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], order: str = WRITTEN, compact_after: int = 20):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order = order
        self.compact_after = compact_after
        self.snapshots = f"{path}-snapshots"

    def exists(self) -> bool:
        return has_table(self.spark, self.path)

    def _current(self) -> tuple[int, str, int]:
        """Number of the newest snapshot, its folder, and the last micro-batch before it."""
        if not has_table(self.spark, self.snapshots):
            return 0, self.path, -1
        newest = self.spark.read.parquet(self.snapshots).agg(F.max(F.struct("number", "name", "batch")).alias("s")).first().s
        return newest.number, f"{self.path}-{newest.name}", newest.batch

    def _latest(self) -> DataFrame:
        """One row per key.  Each task first reduces its own rows, so keys with many updates shuffle few."""
        rows = self.spark.read.parquet(self._current()[1])
        latest = F.max_by(F.struct(*rows.columns), self.order)
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in self.key]).agg(latest.alias("_row")).select("_row.*")

    def read(self) -> DataFrame:
        """The latest row of every key."""
        return self._latest().drop(WRITTEN)

    def upsert(self, updates: DataFrame, batch: int) -> None:
        """Add `updates`, one row per key, of micro-batch number `batch`."""
        _, folder, compacted = self._current()
        updates.withColumn(WRITTEN, F.lit(batch).cast("long")).write.mode("append").parquet(folder)
        if batch - compacted >= self.compact_after:
            self.compact(batch)

    def compact(self, batch: int) -> None:
        """Copy the latest rows, up to micro-batch `batch`, into a new folder and switch to it."""
        name = uuid.uuid4().hex
        self._latest().write.parquet(f"{self.path}-{name}")
        entry = [(self._current()[0] + 1, name, batch)]
        listed = self.spark.createDataFrame(entry, "number long, name string, batch long").coalesce(1)
        listed.write.mode("append").parquet(self.snapshots)

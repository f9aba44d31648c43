"""Streaming upsert of incremental exports into the clean ticket table.

The table keeps, per ticket, its latest version (see operators.deltas) with
the version's order key.  Each micro-batch picks the latest version per key
within the batch and adds it; reading takes the row with the greatest order
key (a KeyedTable ordered by `_version`).  That merge is a maximum, so replaying a batch after a restart,
or a row delivered twice, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CLEAN_COLUMNS, DEFAULT_CONFIG, RAW_TEXT_COLUMNS, CleaningConfig
from deskpulse.operators import deltas as delta_ops
from deskpulse.operators.cleaning import normalize_fields, recalc_sla
from deskpulse.streaming.tables import KeyedTable


def _cleaned(latest: DataFrame, config: CleaningConfig) -> DataFrame:
    return latest.transform(normalize_fields, config).transform(recalc_sla, config).select(
        *CLEAN_COLUMNS, "_version"
    )


def seed_from_export(export: DataFrame, table: KeyedTable, config: CleaningConfig = DEFAULT_CONFIG) -> None:
    """Start the table from the export alone (first copy per key)."""
    empty_delta = export.sparkSession.createDataFrame(
        [], "sys_id string, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS[1:])
        + ", sys_updated_on string, batch_no bigint, load_seq bigint"
    )
    latest = delta_ops.latest_versions(delta_ops.versions(export, empty_delta))
    table.upsert(_cleaned(latest, config), -1)


def merge_batch(batch: DataFrame, batch_id: int, table: KeyedTable, config: CleaningConfig = DEFAULT_CONFIG) -> None:
    """Merge one micro-batch of delta rows into the table, keeping the later version per key."""
    spark = batch.sparkSession
    no_export = spark.createDataFrame([], batch.schema).select(*RAW_TEXT_COLUMNS, "load_seq")
    latest = delta_ops.latest_versions(delta_ops.versions(no_export, batch))
    table.upsert(_cleaned(latest, config), batch_id)


def stream_incident_deltas(deltas: DataFrame, table: KeyedTable, checkpoint: str,
                           config: CleaningConfig = DEFAULT_CONFIG, batch_log: str | None = None) -> None:
    """Apply the delta stream to the table; resumes after the last committed micro-batch.

    With `batch_log`, each micro-batch's checks (see operators.deltas.batch_checks)
    are appended there, tagged with the micro-batch id, before its rows are merged.
    """

    def apply(df: DataFrame, batch_id: int) -> None:
        if batch_log:
            checks = delta_ops.batch_checks(df).withColumn("micro_batch", F.lit(batch_id).cast("long"))
            checks.write.mode("append").parquet(batch_log)
        merge_batch(df, batch_id, table, config)

    writer = deltas.writeStream.foreachBatch(apply)
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_clean(table: KeyedTable) -> DataFrame:
    return table.read().select(*CLEAN_COLUMNS)


__all__ = ["merge_batch", "read_clean", "seed_from_export", "stream_incident_deltas"]

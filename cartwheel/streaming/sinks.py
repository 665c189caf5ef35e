"""Restart-safe sink for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the keys whose
totals changed, with their full new totals. Every micro-batch is written to a
folder named by its id. Spark repeats an unfinished micro-batch with the same
id and rows after a restart, which replaces that folder and nothing else. The
table is read as the newest row of each key, so together with the query's
checkpointed offsets and state every event counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.warehouse import Warehouse


def write_changes(wh: Warehouse, table: str):
    """A ``foreachBatch`` function that writes each micro-batch's changed rows to ``table``."""

    def handle(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{wh.path(table)}/batch={batch_id}")

    return handle


def newest_rows(wh: Warehouse, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The row of each key from the latest micro-batch that changed it."""
    rows = wh.read_if_there(table, f"{schema}, batch bigint")
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch").alias("newest"))
        .select(*keys, *(f"newest.{c}" for c in values))
    )

"""Day-partitioned Parquet warehouse: locations, reads and the two sinks.

Tables live under one root folder, one sub-folder per table and one
``dt=yyyy-MM-dd`` folder per day. Reads always pass the table's schema, so the
``dt`` partition column stays a string and filters on it prune folders.

The root is taken from the session: ``spark.cartwheel.warehouse`` when set,
else a ``cartwheel`` folder under ``spark.sql.warehouse.dir``. Both name
shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import EXPIRING_TABLES, TABLES_BY_NAME, TableSpec

WAREHOUSE_CONF = "spark.cartwheel.warehouse"
# Up to which day each table's partitions have expired.
EXPIRED = "meta_expired_partitions"
EXPIRED_SCHEMA = "table_name string, first_kept_dt string"


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = _strip_scheme(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/cartwheel"
    return root.rstrip("/")


def source_tag(data_dir: str) -> str:
    """Stable folder name for the warehouse built from one source folder."""
    local = _strip_scheme(data_dir)
    norm = (local if "://" in local else os.path.abspath(local)).rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "root"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{digest}"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """The reliable checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise sets
    a folder under the warehouse root, which is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{fallback_root}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


class Warehouse:
    """Handle on one warehouse root; ``shared`` says whether other runs write to it as well."""

    def __init__(self, spark: SparkSession, root: str, shared: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.shared = shared

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        return cls(spark, f"{warehouse_root(spark)}/{source_tag(data_dir)}")

    # -- locations -------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint_dir(self) -> str:
        return ensure_checkpoint_dir(self.spark, self.root)

    # -- reads -----------------------------------------------------------
    def read_if_there(self, table: str, schema) -> DataFrame:
        """Any table of the warehouse with the given schema; empty if nothing has been written to it."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(self._spec(table).schema).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def first_kept_day(self, table: str) -> str | None:
        """The day before which the table's partitions have expired, if any have."""
        if self._spec(table) not in EXPIRING_TABLES:
            return None
        expired = self.read_if_there(EXPIRED, EXPIRED_SCHEMA).where(F.col("table_name") == table)
        return expired.agg(F.max("first_kept_dt")).first()[0]

    def _spec(self, table: str) -> TableSpec:
        return TABLES_BY_NAME[table]

    def read(self, table: str, start: str | None = None, end: str | None = None, schema=None) -> DataFrame:
        """Read a table without its expired days, optionally only days ``start`` to ``end`` (inclusive)."""
        schema = schema or self._spec(table).schema
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        for first in (start, self.first_kept_day(table)):
            if first is not None:
                df = df.where(F.col("dt") >= F.lit(first))
        if end is not None:
            df = df.where(F.col("dt") <= F.lit(end))
        return df

    # -- sinks -----------------------------------------------------------
    def overwrite_dynamic(self, df: DataFrame, table: str, partition_col: str = "dt") -> None:
        """Backfill sink: replace exactly the partitions present in ``df``.

        The rebalance hint lets adaptive execution size the write tasks per
        day: a large day is split over several tasks and small days share
        one, so each day gets a few well-sized files.
        """
        (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(table))
        )

    def overwrite_partition(self, df: DataFrame, table: str, dt: str, partition_col: str = "dt") -> None:
        """Daily sink: replace exactly the ``dt`` partition, clearing it when ``df`` is empty.

        Rows of ``df`` for other days are not written.
        """
        day_rows = df.where(F.col(partition_col) == F.lit(dt)).drop(partition_col)
        day_rows.write.mode("overwrite").parquet(f"{self.path(table)}/{partition_col}={dt}")

    def append(self, df: DataFrame, table: str, partition_col: str | None = None) -> None:
        writer = df.write.mode("append")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(self.path(table))

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as the whole of an unpartitioned table and return its rows."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def publish(self, df: DataFrame, table: str, columns: list[str], start=None, end=None) -> DataFrame:
        """Write ``df`` with the backfill sink and return the written days."""
        self.overwrite_dynamic(df, table)
        return self.result(self.read(table, start, end).select(*columns))

    def result(self, df: DataFrame) -> DataFrame:
        """``df`` as a result that later runs leave alone.

        In a shared warehouse they may replace the files that ``df`` reads,
        so its rows are copied to a folder of their own.
        """
        if not self.shared:
            return df
        path = self.path(f"results/{uuid.uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

"""Catalog view of the warehouse: typed, commented, dt-partitioned tables.

The Parquet folders are registered as external tables of one database, so
SQL users can query them by name, list their partitions and apply the
table lifetime. Registration is idempotent (``IF NOT EXISTS``) and picks up
the partitions already on disk, apart from expired ones: the warehouse keeps
a record of the lifetime applied to each table, which reads by path respect
as well.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import shift_day
from cartwheel.schemas import EXPIRING_TABLES, WAREHOUSE_TABLES
from cartwheel.sources.warehouse import EXPIRED, EXPIRED_SCHEMA, Warehouse


def database_name(wh: Warehouse) -> str:
    """One database per warehouse root: the root's last folder name plus a hash of the whole path."""
    root = wh.root.rstrip("/")
    leaf = root.split("/")[-1]
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:8]
    return "cartwheel_" + "".join(ch if ch.isalnum() else "_" for ch in leaf).lower() + "_" + digest


def register_tables(wh: Warehouse) -> str:
    """Create the database and the eleven tables if missing; return the database name."""
    spark = wh.spark
    db = database_name(wh)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} COMMENT 'behaviour analytics warehouse'")
    for spec in WAREHOUSE_TABLES:
        name = f"{db}.{spec.name}"
        spark.sql(spec.ddl(name, wh.path(spec.name)))
        if spec.partitioned and wh.exists(spec.name):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            _drop_days_before(spark, name, wh.first_kept_day(spec.name))
    return db


def _drop_days_before(spark: SparkSession, table: str, first_kept: str | None) -> list[str]:
    old = [d for d in list_partitions(spark, table) if first_kept is not None and d < first_kept]
    if old:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (dt = '{d}')" for d in old))
    return old


def describe_tables(spark: SparkSession, db: str) -> DataFrame:
    """One row per column of every registered table: type, comment, partition flag and table comment."""
    rows = []
    for spec in WAREHOUSE_TABLES:
        name = f"{db}.{spec.name}"
        table_comment = spark.catalog.getTable(name).description
        for col in spark.catalog.listColumns(name):
            rows.append((spec.name, col.name, col.dataType, col.description, bool(col.isPartition), table_comment))
    schema = "table_name string, column_name string, data_type string, comment string, is_partition boolean, table_comment string"
    return spark.createDataFrame(rows, schema)


def list_partitions(spark: SparkSession, table: str) -> list[str]:
    """Days registered for a partitioned table (catalog metadata, one entry per day)."""
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def expire_partitions(wh: Warehouse, as_of: str, keep_days: int = 30) -> dict[str, list[str]]:
    """Drop partitions older than ``as_of - keep_days`` from the metric and report tables.

    The detail table is exempt (all-time frequency and recency need its full
    history). Tables are external, so a dropped partition leaves the catalog
    and its files stay for the storage's own lifecycle rules. The lifetime is
    recorded first: a run that stops half way is completed by the next
    registration, and expired days stay gone even if they are written again.
    Returns the dropped days per table.
    """
    spark = wh.spark
    db = register_tables(wh)
    first_kept = shift_day(as_of, -keep_days)
    record = [(spec.name, first_kept) for spec in EXPIRING_TABLES]
    wh.append(spark.createDataFrame(record, EXPIRED_SCHEMA), EXPIRED)
    return {spec.name: _drop_days_before(spark, f"{db}.{spec.name}", first_kept) for spec in EXPIRING_TABLES}


def held_days(wh: Warehouse) -> DataFrame:
    """(table_name, dt, row_count) of every registered day-partitioned table."""
    db = database_name(wh)
    counts = [
        wh.spark.table(f"{db}.{spec.name}").groupBy("dt").count().select(
            F.lit(spec.name).alias("table_name"), "dt", F.col("count").alias("row_count")
        )
        for spec in WAREHOUSE_TABLES
        if spec.partitioned
    ]
    return reduce(DataFrame.union, counts)

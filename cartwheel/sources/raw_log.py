"""Loading the raw behaviour log, from Parquet or from the headerless CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import RAW_SCHEMA


def read_behavior_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed five-column raw log stored as Parquet, read with its fixed schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def ingest_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The five-column behaviour CSV, read in full with an explicit schema.

    Malformed numbers become nulls (permissive mode), which cleaning then
    rejects; nothing is inferred from the data.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a source folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

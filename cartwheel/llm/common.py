"""Pieces shared by the corpus operators: row keys, text normalisation and shared intermediate tables."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.sources.warehouse import ensure_checkpoint_dir, warehouse_root

# What separates words, every ASCII character but digits and lower-case letters, where it is not just one space.
SEPARATORS = r"[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F][\x00-\x2F\x3A-\x60\x7B-\x7F]*+| [\x00-\x2F\x3A-\x60\x7B-\x7F]++"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    The folder is shared by all executors, so losing one of them loses no
    rows, and later plans know the table's size.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark, warehouse_root(spark))
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs started inside send rows to Python in batches of about ``size`` bytes."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; null has a key of its own."""
    return F.unhex(F.when(text.isNull(), F.lit("00")).otherwise(F.md5(text.cast("binary"))))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, keep: Column, limit: int
) -> DataFrame:
    """At most ``limit`` labelled (text, label) rows, drawn by a hash of doc_id.

    A doc_id with several labels gets the more frequent one (1 on a tie);
    null labels and ids are left out. ``keep`` filters on ``doc_id``. The
    labels, at most ``limit`` of them, go to the texts, which stay in place.
    """
    votes = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & keep)
        .groupBy("doc_id")
        .agg((F.avg(F.col(label).cast("double")) >= 0.5).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(votes), "doc_id"
    )


def numbered(df: DataFrame, name: str, number: str = "number") -> DataFrame:
    """``df`` written to shared storage, with row numbers from 0 without gaps, in partition order.

    Only the partitions' sizes are added up in one place; rows keep the
    numbers they were written with if a task runs again.
    """
    written = shared_table(df.withColumn("__row", F.monotonically_increasing_id()), name)
    # The upper bits of such an id name the partition, the lower 33 the row in it.
    keyed = written.withColumn("__part", F.shiftright("__row", 33))
    sizes = keyed.groupBy("__part").agg(F.count("*").alias("__size"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    return keyed.join(F.broadcast(before), "__part").select(
        *df.columns, (F.col("__before") + F.col("__row").bitwiseAND((1 << 33) - 1)).alias(number)
    )

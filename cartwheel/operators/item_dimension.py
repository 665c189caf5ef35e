"""The item dimension: which category each item belonged to, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_category_history(detail: DataFrame) -> DataFrame:
    """One row per item and longest period with the same category.

    A day's category is the one with most of the item's events, the smallest on
    a tie, and holds until the item's next day with events. ``valid_to`` is null
    for the latest period. Events without a category are left out.
    """
    counted = detail.where(F.col("category_id").isNotNull()).groupBy("item_id", "dt", "category_id").agg(F.count("*").alias("n"))
    daily = counted.groupBy("item_id", "dt").agg(
        F.min(F.struct(-F.col("n"), "category_id")).getField("category_id").alias("category_id")
    )
    days = Window.partitionBy("item_id").orderBy("dt")
    changed = ~F.col("category_id").eqNullSafe(F.lag("category_id").over(days))
    next_start = F.lead("dt").over(days)
    return (
        daily.withColumn("changed", changed)
        .where("changed")
        .select(
            "item_id",
            "category_id",
            F.col("dt").alias("valid_from"),
            F.date_format(F.date_sub(F.to_date(next_start), 1), "yyyy-MM-dd").alias("valid_to"),
        )
    )

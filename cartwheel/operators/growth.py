"""Where each week's active users come from, and how many are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_user_growth(detail: DataFrame) -> DataFrame:
    """New, kept, returned and lost users per week that has events; weeks start on Monday.

    A user's weeks are compared with the one before and after it, so each user
    costs at most one row per week, however many events they have.
    """
    weeks = detail.select("user_id", F.trunc(F.to_date("dt"), "week").alias("week")).distinct()
    own = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(own), F.lead("week").over(own)
    following = F.date_add("week", 7)
    kind = (
        F.when(before.isNull(), "new").when(before == F.date_sub("week", 7), "kept").otherwise("returned").alias("kind")
    )
    lost = F.when(after.isNull() | (after > following), following).alias("lost_in")
    steps = weeks.select("week", kind, lost).select(
        F.inline(F.array(F.struct("week", "kind"), F.struct(F.col("lost_in").alias("week"), F.lit("lost").alias("kind"))))
    )
    count = lambda *kinds: F.count(F.when(F.col("kind").isin(*kinds), 1))
    return (
        steps.where(F.col("week").isNotNull())
        .groupBy("week")
        .agg(
            count("new", "kept", "returned").alias("active_users"),
            *(count(kind).alias(f"{kind}_users") for kind in ("new", "kept", "returned", "lost")),
        )
        .where("active_users > 0")
        .select(F.date_format("week", "yyyy-MM-dd").alias("week_start"), F.expr("* except (week)"))
    )

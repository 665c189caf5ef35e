"""Co-purchase association rules and frequent itemsets.

A basket is the set of distinct items (or categories) one user bought over
the whole log. Items are pruned to the best sellers before pairing, and
pairs are counted with a self-join on the user followed by an aggregate
that combines map-side; Spark's adaptive skew-join handling splits a user
whose basket is unusually large across several tasks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import BUY
from cartwheel.operators.items import rank_by_count
from cartwheel.sources.warehouse import ensure_checkpoint_dir, warehouse_root

# Largest kept-key set that is broadcast to every task (about 16 MB of keys and counts).
BROADCAST_MAX_KEYS = 1_000_000


def baskets(detail: DataFrame, key: str = "item_id") -> DataFrame:
    """Distinct (user_id, key) pairs of purchases; null keys are left out."""
    buys = detail.where((F.col("behavior_type") == BUY) & F.col(key).isNotNull())
    return buys.select("user_id", key).distinct()


def association_rules(
    detail: DataFrame,
    key: str = "item_id",
    top_n: int = 100,
    left: str = "item_a",
    right: str = "item_b",
) -> DataFrame:
    """Support, confidence and lift of ordered pairs of distinct kept keys.

    With N the number of users with a nonempty basket (counted before
    pruning) and n(X) the baskets holding X: support = n(A,B) / N,
    confidence = n(A,B) / n(A), lift = confidence / (n(B) / N). Keys are
    kept when 1 + (keys with a larger n) <= ``top_n``; both directions of a
    pair appear.
    """
    # The baskets feed the user count, the key counts and both pair sides:
    # materialise them once instead of re-deriving them from the log each time.
    ensure_checkpoint_dir(detail.sparkSession, warehouse_root(detail.sparkSession))
    b = baskets(detail, key).checkpoint()
    n_key = b.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("n"))
    n_users = b.select("user_id").distinct().count()
    kept = rank_by_count(n_key.withColumn("_all", F.lit(0)), ["_all"], "n", "_rank", top_n).select(key, "n")
    # The kept keys are about top_n rows (more only with ties at the cut);
    # materialise them once, and broadcast them when the count proves them
    # small, so pruning never shuffles purchases by a popular key.
    kept = kept.checkpoint()
    small = kept.count() <= BROADCAST_MAX_KEYS
    keys = F.broadcast(kept.select(key)) if small else kept.select(key)
    pruned = b.join(keys, key, "left_semi")
    a_side = pruned.select("user_id", F.col(key).alias(left))
    b_side = pruned.select("user_id", F.col(key).alias(right))
    pairs = (
        a_side.join(b_side, "user_id")
        .where(F.col(left) != F.col(right))
        .groupBy(left, right)
        .agg(F.count(F.lit(1)).cast("long").alias("pair_users"))
    )
    na = kept.select(F.col(key).alias(left), F.col("n").alias("_na"))
    nb = kept.select(F.col(key).alias(right), F.col("n").alias("_nb"))
    if small:
        na, nb = F.broadcast(na), F.broadcast(nb)
    total = F.lit(float(n_users))
    scored = pairs.join(na, left).join(nb, right)
    confidence = F.col("pair_users").cast("double") / F.col("_na").cast("double")
    return scored.select(
        left,
        right,
        "pair_users",
        (F.col("pair_users").cast("double") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_nb").cast("double") / total)).alias("lift"),
    )


def cross_sell_offers(detail: DataFrame, rules: DataFrame, per_buyer: int = 5) -> DataFrame:
    """The items that ``rules`` (item_a, item_b, confidence) suggest most strongly to each buyer.

    Nobody is offered what they have bought. An item suggested by several rules
    has the greatest confidence among them, and ``because_item_id`` is that
    rule's bought item, the smallest on a tie. Only items with rules are
    paired, so a buyer has at most as many candidates as there are such items.
    """
    owned = baskets(detail)
    suggested = owned.join(rules.withColumnRenamed("item_a", "item_id"), "item_id").select(
        "user_id", F.col("item_b").alias("item_id"), F.struct("confidence", -F.col("item_id")).alias("reason")
    )
    # Bought items carry no reason; one aggregate then finds them and the best rule.
    bought = owned.select("user_id", "item_id", F.lit(None).cast(suggested.schema["reason"].dataType).alias("reason"))
    offers = (
        suggested.unionByName(bought)
        .groupBy("user_id", "item_id")
        .agg(F.max("reason").alias("reason"), F.count_if(F.col("reason").isNull()).alias("bought"))
        .where("bought = 0")
        .select(
            "user_id",
            "item_id",
            F.col("reason.confidence").alias("score"),
            (-F.col("reason").getField(suggested.schema["reason"].dataType.names[1])).alias("because_item_id"),
        )
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (
        offers.withColumn("offer_no", F.row_number().over(best))
        .where(F.col("offer_no") <= per_buyer)
        .select("user_id", "offer_no", "item_id", "score", "because_item_id")
    )


def frequent_itemsets(detail: DataFrame, min_support: float = 0.001, max_size: int = 3, min_floor: int = 2) -> DataFrame:
    """All sets of 1 to ``max_size`` items held by at least ``min_count`` baskets.

    ``min_count = max(min_floor, ceil(min_support * N))`` with N the users
    with a nonempty basket. Sets grow level by level: two frequent sets of a
    user that differ in their last item only make one of the next size, so no
    set with an infrequent part of that kind is built, and none beyond
    ``max_size``.
    """
    ensure_checkpoint_dir(detail.sparkSession, warehouse_root(detail.sparkSession))
    b = baskets(detail, "item_id").checkpoint()
    n_users = b.select("user_id").distinct().count()
    min_count = max(min_floor, math.ceil(min_support * n_users))
    held = b.select("user_id", F.array("item_id").alias("items"))
    levels = []
    for size in range(1, max_size + 1):
        counts = held.groupBy("items").agg(F.count(F.lit(1)).cast("long").alias("buyers"))
        levels.append(counts.where(F.col("buyers") >= min_count).checkpoint())
        kept = held.join(levels[-1].select("items"), "items", "left_semi").select(
            "user_id", F.slice("items", 1, size - 1).alias("start"), F.element_at("items", -1).alias("last")
        )
        longer = kept.withColumnRenamed("last", "next")
        held = (
            kept.join(longer, ["user_id", "start"])
            .where(F.col("last") < F.col("next"))
            .select("user_id", F.concat("start", F.array("last", "next")).alias("items"))
        )
    return reduce(DataFrame.unionByName, levels).select(
        "items",
        F.size("items").cast("int").alias("set_size"),
        "buyers",
        (F.col("buyers").cast("double") / F.lit(float(max(n_users, 1)))).alias("support"),
    )

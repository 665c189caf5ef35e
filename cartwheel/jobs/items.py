"""Best-seller, conversion, subtotal and co-purchase jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs.common import detail, warehouse, with_valid
from cartwheel.operators import baskets, items, subtotals
from cartwheel.schemas import ITEM_RANK, TOP_ITEMS

RANKED_DAY = "2026-09-15"

_ITEM_COUNTS = """
WITH counts AS (
    SELECT dt, item_id, count(*) AS buy_cnt, count(DISTINCT user_id) AS buy_user_cnt
    FROM valid WHERE behavior_type = 'buy' GROUP BY dt, item_id
),
ranked AS (
    SELECT dt, item_id, buy_cnt, buy_user_cnt,
           CAST(rank() OVER (PARTITION BY dt ORDER BY buy_cnt DESC) AS BIGINT) AS item_rank
    FROM counts
)"""

ITEM_RANK_HISTORY_SQL = with_valid(_ITEM_COUNTS + """
SELECT dt, item_id, buy_cnt, buy_user_cnt, item_rank FROM ranked
UNION ALL
SELECT DISTINCT dt, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM valid WHERE dt NOT IN (SELECT dt FROM valid WHERE behavior_type = 'buy')
""")

ITEM_RANK_SINGLE_SCAN_SQL = ITEM_RANK_HISTORY_SQL

ITEM_RANKS_SQL = with_valid(_ITEM_COUNTS + "\nSELECT dt, item_id, buy_cnt, buy_user_cnt, item_rank FROM ranked")

ITEM_RANK_ONE_DAY_SQL = with_valid(_ITEM_COUNTS + f"""
SELECT dt, item_id, buy_cnt, buy_user_cnt, item_rank FROM ranked WHERE dt = '{RANKED_DAY}'
""")

TOP50_ITEMS_DAILY_SQL = with_valid(_ITEM_COUNTS + """
SELECT dt, item_id, buy_cnt, buy_user_cnt, item_rank FROM ranked WHERE item_rank <= 50
""")

TOP_ITEMS_BY_BUYERS_SQL = with_valid("""
WITH counts AS (
    SELECT dt, item_id, count(DISTINCT user_id) AS buy_user_cnt, count(*) AS buy_cnt
    FROM valid WHERE behavior_type = 'buy' GROUP BY dt, item_id
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY dt ORDER BY buy_user_cnt DESC) AS BIGINT) AS buyer_rank FROM counts
)
SELECT dt, item_id, buy_user_cnt, buy_cnt, buyer_rank FROM ranked WHERE buyer_rank <= 50
""")

TOP_CATEGORIES_SQL = with_valid("""
WITH counts AS (
    SELECT dt, category_id, count(*) AS buy_cnt, count(DISTINCT user_id) AS buy_user_cnt
    FROM valid WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY dt, category_id
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY dt ORDER BY buy_cnt DESC) AS BIGINT) AS category_rank FROM counts
)
SELECT dt, category_id, buy_cnt, buy_user_cnt, category_rank FROM ranked WHERE category_rank <= 10
""")

TOP_ITEMS_PER_CATEGORY_SQL = with_valid("""
WITH counts AS (
    SELECT category_id, item_id, count(*) AS buy_cnt
    FROM valid WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY category_id, item_id
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY category_id ORDER BY buy_cnt DESC) AS BIGINT) AS item_rank FROM counts
)
SELECT category_id, item_id, buy_cnt, item_rank FROM ranked WHERE item_rank <= 10
""")

ITEM_CONVERSION_DAILY_SQL = with_valid("""
WITH per_user AS (
    SELECT dt, item_id, user_id,
           count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
           count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
           count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
           count(*) FILTER (WHERE behavior_type = 'buy') AS buy
    FROM valid GROUP BY dt, item_id, user_id
)
SELECT dt, item_id,
       CAST(sum(pv) AS BIGINT) AS pv_cnt, CAST(sum(fav) AS BIGINT) AS fav_cnt,
       CAST(sum(cart) AS BIGINT) AS cart_cnt, CAST(sum(buy) AS BIGINT) AS buy_cnt,
       count(*) FILTER (WHERE pv > 0) AS pv_users,
       count(*) FILTER (WHERE buy > 0) AS buy_users,
       coalesce(count(*) FILTER (WHERE pv > 0 AND buy > 0) / nullif(count(*) FILTER (WHERE pv > 0), 0), 0.0)
           AS viewer_buy_rate
FROM per_user GROUP BY dt, item_id
""")

ITEM_DAY_GROUPING_SETS_SQL = with_valid("""
SELECT dt, item_id, false AS is_day_total, count(*) AS buy_cnt, count(DISTINCT user_id) AS buy_user_cnt
FROM valid WHERE behavior_type = 'buy' GROUP BY dt, item_id
UNION ALL
SELECT dt, CAST(NULL AS BIGINT), true, count(*), count(DISTINCT user_id)
FROM valid WHERE behavior_type = 'buy' GROUP BY dt
""")


def _rules_sql(key: str, left: str, right: str, top_n: int = 100) -> str:
    return with_valid(f"""
WITH b AS (SELECT DISTINCT user_id, {key} AS k FROM valid WHERE behavior_type = 'buy' AND {key} IS NOT NULL),
total AS (SELECT count(DISTINCT user_id) AS n_users FROM b),
nk AS (SELECT k, count(*) AS n FROM b GROUP BY k),
kept AS (SELECT k, n FROM (SELECT k, n, rank() OVER (ORDER BY n DESC) AS r FROM nk) WHERE r <= {top_n}),
pairs AS (
    SELECT x.k AS ka, y.k AS kb, count(*) AS pair_users
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.k <> y.k
    WHERE x.k IN (SELECT k FROM kept) AND y.k IN (SELECT k FROM kept)
    GROUP BY x.k, y.k
)
SELECT p.ka AS {left}, p.kb AS {right}, p.pair_users,
       p.pair_users / t.n_users AS support,
       p.pair_users / a.n AS confidence,
       (p.pair_users / a.n) / (c.n / t.n_users) AS lift
FROM pairs p JOIN kept a ON a.k = p.ka JOIN kept c ON c.k = p.kb CROSS JOIN total t
""")


FREQUENT_ITEMSETS_SQL = with_valid("""
WITH b AS (SELECT DISTINCT user_id, item_id FROM valid WHERE behavior_type = 'buy'),
total AS (SELECT count(DISTINCT user_id) AS n_users FROM b),
floor_count AS (SELECT greatest(2, CAST(ceil(0.001 * n_users) AS BIGINT)) AS m, n_users FROM total),
ones AS (
    SELECT item_id AS a, count(*) AS buyers FROM b GROUP BY item_id
    HAVING count(*) >= (SELECT m FROM floor_count)
),
twos AS (
    SELECT x.item_id AS a, y.item_id AS c, count(*) AS buyers
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id
    WHERE x.item_id IN (SELECT a FROM ones) AND y.item_id IN (SELECT a FROM ones)
    GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM floor_count)
),
threes AS (
    SELECT x.item_id AS a, y.item_id AS c, z.item_id AS e, count(*) AS buyers
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id
             JOIN b z ON z.user_id = x.user_id AND y.item_id < z.item_id
    WHERE (x.item_id, y.item_id) IN (SELECT a, c FROM twos)
    GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM floor_count)
),
sets AS (
    SELECT [a] AS items, buyers FROM ones
    UNION ALL SELECT [a, c], buyers FROM twos
    UNION ALL SELECT [a, c, e], buyers FROM threes
)
SELECT items, CAST(len(items) AS INTEGER) AS set_size, buyers, buyers / (SELECT n_users FROM total) AS support FROM sets
""")

CO_PURCHASE_RULES_SQL = _rules_sql("item_id", "item_a", "item_b")
CATEGORY_CO_PURCHASE_RULES_SQL = _rules_sql("category_id", "category_a", "category_b")

CROSS_SELL_OFFERS_SQL = with_valid(f"""
WITH rules AS (SELECT * FROM ({CO_PURCHASE_RULES_SQL})),
owned AS (SELECT DISTINCT user_id, item_id FROM valid WHERE behavior_type = 'buy'),
best AS (
    SELECT o.user_id, r.item_b AS item_id, r.confidence AS score, r.item_a AS because_item_id
    FROM owned o JOIN rules r ON r.item_a = o.item_id
    WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.user_id = o.user_id AND x.item_id = r.item_b)
    QUALIFY row_number() OVER (PARTITION BY o.user_id, r.item_b ORDER BY r.confidence DESC, r.item_a) = 1
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS offer_no, item_id, score, because_item_id
FROM best WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, item_id) QUALIFY offer_no <= 5
""")


def item_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily best-seller ranking with a placeholder row for days without sales; writes the item table."""
    out = items.item_rank_history(detail(spark, data_dir))
    return warehouse(spark, data_dir, "item_rank_history").publish(out, ITEM_RANK.name, items.ITEM_RANK_COLUMNS)


def item_rank_for_day(spark: SparkSession, data_dir: str, dt: str) -> DataFrame:
    """One day's ranking, no placeholder; overwrites the item partition of that day."""
    out = items.item_rank(detail(spark, data_dir, dt, dt))
    wh = warehouse(spark, data_dir, "item_rank_for_day")
    wh.overwrite_partition(out, ITEM_RANK.name, dt)
    return wh.result(wh.read(ITEM_RANK.name, dt, dt).select(*items.ITEM_RANK_COLUMNS))


def item_rank_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run's ranking of the ranked day."""
    return item_rank_for_day(spark, data_dir, RANKED_DAY)


def top50_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top-50 best sellers, ties kept; writes the top-50 report."""
    out = items.item_rank(detail(spark, data_dir), max_rank=50)
    return warehouse(spark, data_dir, "top50_items_daily").publish(out, TOP_ITEMS.name, items.ITEM_RANK_COLUMNS)


def top_items_by_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top-50 items by distinct buyers, ties kept."""
    return items.top_items_by_buyers(detail(spark, data_dir), 50)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top-10 categories by purchases, ties kept."""
    return items.top_categories(detail(spark, data_dir), 10)


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best sellers of each category over all history, ties kept."""
    return items.top_items_per_category(detail(spark, data_dir), 10)


def item_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: behaviour counts and the viewers' buy rate."""
    return items.item_conversion_daily(detail(spark, data_dir))


def approx_item_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: exact purchases and approximate distinct buyers."""
    return items.approx_item_buyers(detail(spark, data_dir))


ITEM_DAY_UNION_ALL_SQL = ITEM_DAY_GROUPING_SETS_SQL

CATEGORY_RANK_HISTORY_SQL = with_valid("""
WITH counts AS (
    SELECT dt, category_id, count(*) AS buy_cnt, count(DISTINCT user_id) AS buy_user_cnt
    FROM valid WHERE behavior_type = 'buy' AND category_id IS NOT NULL GROUP BY dt, category_id
)
SELECT d.dt, category_id, buy_cnt, buy_user_cnt,
       CASE WHEN category_id IS NOT NULL THEN rank() OVER (PARTITION BY d.dt ORDER BY buy_cnt DESC) END AS category_rank,
       CASE WHEN category_id IS NOT NULL THEN rank() OVER (PARTITION BY d.dt ORDER BY buy_user_cnt DESC) END AS buyer_rank
FROM (SELECT DISTINCT dt FROM valid) d LEFT JOIN counts c ON c.dt = d.dt
""")


def category_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's categories ranked by purchases and by buyers, days without sales included."""
    return items.category_rank_history(detail(spark, data_dir))


def item_rank_single_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking of ``item_rank_history`` from a single pass over the detail rows."""
    return items.item_rank_single_scan(detail(spark, data_dir))


def item_day_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotals of ``item_day_grouping_sets`` as two aggregates put together."""
    return subtotals.item_day_union_all(detail(spark, data_dir))


def item_day_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per item and day with each day's total, as one grouping-sets aggregate."""
    return subtotals.item_day_grouping_sets(detail(spark, data_dir))


def co_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-pair association rules among the 100 best-selling items."""
    return baskets.association_rules(detail(spark, data_dir), "item_id", 100, "item_a", "item_b")


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items most likely to follow from what each buyer has bought."""
    return baskets.cross_sell_offers(detail(spark, data_dir), co_purchase_rules(spark, data_dir))


def category_co_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-pair association rules among the 100 best-selling categories."""
    return baskets.association_rules(detail(spark, data_dir), "category_id", 100, "category_a", "category_b")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of one to three items (support at least 0.001, at least two baskets)."""
    return baskets.frequent_itemsets(detail(spark, data_dir), 0.001, 3)

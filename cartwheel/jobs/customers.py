"""Customer value, user growth and item dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs.common import detail, warehouse, with_valid
from cartwheel.operators import customer_value, growth, item_dimension
from cartwheel.sources.raw_log import table_path

ORDERS = "orders"
ORDER_VALUE_TABLE = "dws_customer_order_value"
ITEM_CATEGORY_TABLE = "dim_item_category"

RFM_SEGMENT_REVENUE_SQL = """
WITH o AS (
    SELECT o_custkey, CAST(o_orderdate AS DATE) AS day, coalesce(o_totalprice, 0) AS price
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), c AS (
    SELECT o_custkey, (SELECT max(day) FROM o) - max(day) AS r, count(*) AS f, sum(price) AS m FROM o GROUP BY o_custkey
), s AS (
    SELECT CASE WHEN r <= 30 AND f >= 5 THEN '重要价值客户' WHEN r <= 30 THEN '重要发展客户'
                WHEN f >= 5 THEN '重要保持客户' ELSE '一般客户' END AS segment_label, f, m
    FROM c
)
SELECT segment_label, count(*) AS customer_cnt, CAST(sum(f) AS BIGINT) AS order_cnt, sum(m) AS revenue,
       coalesce(sum(m) / nullif((SELECT sum(m) FROM s), 0), 0.0) AS revenue_share
FROM s GROUP BY segment_label
"""

COHORT_LIFETIME_REVENUE_SQL = """
WITH o AS (
    SELECT o_custkey, date_trunc('month', o_orderdate) AS month, coalesce(o_totalprice, 0) AS price
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), f AS (SELECT o_custkey, min(month) AS first FROM o GROUP BY o_custkey),
sizes AS (SELECT first, count(*) AS customers FROM f GROUP BY first),
m AS (
    SELECT first, CAST(date_diff('month', first, month) AS INTEGER) AS month_no,
           count(DISTINCT o_custkey) AS active, sum(price) AS revenue
    FROM o JOIN f USING (o_custkey) GROUP BY ALL
)
SELECT strftime(first, '%Y-%m') AS cohort_month, month_no, customers AS cohort_customers, active AS active_customers,
       revenue, (SELECT sum(e.revenue) FROM m e WHERE e.first = m.first AND e.month_no <= m.month_no) / customers AS lifetime_value
FROM m JOIN sizes USING (first)
"""

WEEKLY_USER_GROWTH_SQL = with_valid("""
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(dt AS DATE)) AS DATE) AS week FROM valid),
firsts AS (SELECT user_id, min(week) AS first FROM uw GROUP BY user_id),
marked AS (
    SELECT uw.week, uw.week = f.first AS is_new, p.user_id IS NOT NULL AS is_kept
    FROM uw JOIN firsts f USING (user_id) LEFT JOIN uw p ON p.user_id = uw.user_id AND p.week = uw.week - 7
)
SELECT strftime(week, '%Y-%m-%d') AS week_start, count(*) AS active_users,
       count(*) FILTER (WHERE is_new) AS new_users, count(*) FILTER (WHERE is_kept) AS kept_users,
       count(*) FILTER (WHERE NOT is_new AND NOT is_kept) AS returned_users,
       (SELECT count(*) FROM uw b WHERE b.week = m.week - 7) - count(*) FILTER (WHERE is_kept) AS lost_users
FROM marked m GROUP BY week
""")

ITEM_CATEGORY_HISTORY_SQL = with_valid("""
WITH n AS (
    SELECT item_id, dt, category_id, count(*) AS n FROM valid WHERE category_id IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT item_id, dt, category_id FROM n
    QUALIFY row_number() OVER (PARTITION BY item_id, dt ORDER BY n DESC, category_id) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY lag(category_id) OVER (PARTITION BY item_id ORDER BY dt) IS DISTINCT FROM category_id
)
SELECT item_id, category_id, dt AS valid_from,
       strftime(CAST(lead(dt) OVER (PARTITION BY item_id ORDER BY dt) AS DATE) - 1, '%Y-%m-%d') AS valid_to
FROM starts
""")


def rfm_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recency and frequency segment spends; writes every customer's values and segment."""
    customers = customer_value.customer_order_value(spark.read.parquet(table_path(data_dir, ORDERS)))
    wh = warehouse(spark, data_dir, "rfm_segment_revenue")
    return wh.result(customer_value.segment_revenue(wh.replace(customers, ORDER_VALUE_TABLE)))


def cohort_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and cumulative revenue per customer by month of first order and months since."""
    return customer_value.cohort_lifetime_revenue(spark.read.parquet(table_path(data_dir, ORDERS)))


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, kept, returned and lost users per week."""
    return growth.weekly_user_growth(detail(spark, data_dir))


def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each item belonged to a category; writes the item dimension table."""
    wh = warehouse(spark, data_dir, "item_category_history")
    return wh.result(wh.replace(item_dimension.item_category_history(detail(spark, data_dir)), ITEM_CATEGORY_TABLE))

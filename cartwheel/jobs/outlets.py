"""Revenue subtotals over the outlet hierarchy (region > branch > store > product)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.jobs.common import OUTLET_REVENUE
from cartwheel.operators import subtotals
from cartwheel.sources.raw_log import table_path

OUTLET_SCHEMA = "region string, branch string, store string, product string, amount decimal(12,2)"

OUTLET_REVENUE_ROLLUP_SQL = """
SELECT region, branch, store, product,
       CAST(grouping(region) AS INTEGER) AS g_region, CAST(grouping(branch) AS INTEGER) AS g_branch,
       CAST(grouping(store) AS INTEGER) AS g_store, CAST(grouping(product) AS INTEGER) AS g_product,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_sales,
       CASE grouping(region) + grouping(branch) + grouping(store) + grouping(product)
            WHEN 4 THEN '全国总计' WHEN 3 THEN '大区小计' WHEN 2 THEN '网点小计'
            WHEN 1 THEN '门店小计' ELSE '产品明细' END AS level_label
FROM outlet_revenue
GROUP BY ROLLUP (region, branch, store, product)
"""

OUTLET_REVENUE_CUBE_SQL = """
SELECT region, product,
       CAST(grouping(region) AS INTEGER) AS g_region, CAST(grouping(product) AS INTEGER) AS g_product,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_sales, count(*) AS row_count
FROM outlet_revenue
GROUP BY CUBE (region, product)
"""


def read_outlet_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(OUTLET_SCHEMA).parquet(table_path(data_dir, OUTLET_REVENUE))


def outlet_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue subtotals down the outlet hierarchy, labelled by level."""
    return subtotals.rollup_subtotals(read_outlet_revenue(spark, data_dir))


def outlet_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and row counts for every combination of region and product."""
    return subtotals.cube_totals(read_outlet_revenue(spark, data_dir))

"""What customers are worth, from their orders: monetary segments and lifetime revenue per cohort.

An order counts if it names a customer and a date, whatever its status; a
missing price adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.segments import segment_label


def dated_orders(orders: DataFrame) -> DataFrame:
    """(customer, day, price) of the orders that count."""
    return orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()).select(
        F.col("o_custkey").alias("customer"),
        F.to_date("o_orderdate").alias("day"),
        F.coalesce("o_totalprice", F.lit(0.0)).alias("price"),
    )


def customer_order_value(orders: DataFrame) -> DataFrame:
    """Recency in days before the latest order of all, number of orders, spending and segment per customer."""
    dated = dated_orders(orders)
    latest = dated.agg(F.max("day")).first()[0]
    return (
        dated.groupBy(F.col("customer").alias("o_custkey"))
        .agg(
            F.datediff(F.lit(latest).cast("date"), F.max("day")).cast("long").alias("r_value"),
            F.count("*").alias("f_value"),
            F.sum("price").alias("m_value"),
        )
        .withColumn("segment_label", segment_label())
    )


def segment_revenue(customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue of each segment, and its share of all revenue."""
    every_segment = F.sum("revenue").over(Window.partitionBy())
    return (
        customers.groupBy("segment_label")
        .agg(
            F.count("*").alias("customer_cnt"),
            F.sum("f_value").alias("order_cnt"),
            F.sum("m_value").alias("revenue"),
        )
        .withColumn("revenue_share", F.when(every_segment != 0, F.col("revenue") / every_segment).otherwise(F.lit(0.0)))
    )


def cohort_lifetime_revenue(orders: DataFrame) -> DataFrame:
    """Revenue of each month's new customers, by months since their first order.

    Orders are first summed per customer and month, so the step that finds a
    customer's first month sees one row for each of their months.
    """
    month = (F.year("day") * 12 + F.month("day") - 1).alias("month")
    monthly = dated_orders(orders).groupBy("customer", month).agg(F.sum("price").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer"))
    cohort = Window.partitionBy("first")
    so_far = cohort.orderBy("month_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.withColumn("first", first)
        .groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("month_no"))
        .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
        # Every customer of a cohort ordered in its month 0.
        .withColumn("cohort_customers", F.max(F.when(F.col("month_no") == 0, F.col("active_customers"))).over(cohort))
        .select(
            F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
            "month_no",
            "cohort_customers",
            "active_customers",
            "revenue",
            (F.sum("revenue").over(so_far) / F.col("cohort_customers")).alias("lifetime_value"),
        )
    )

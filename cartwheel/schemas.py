"""Fixed schemas of the raw log and of every warehouse table.

Each table is described once, as ``(name, type, comment)`` triples, and the
Spark ``StructType`` and the ``CREATE TABLE`` DDL are both derived from it.
All tables but the raw one are partitioned by the ``dt`` day string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

# The column types used by the warehouse tables, by their SQL names.
_TYPES = {"bigint": LongType, "int": IntegerType, "double": DoubleType, "string": StringType}

RAW_COLUMNS = ("user_id", "item_id", "category_id", "behavior_type", "timestamp")


def _quote(text: str) -> str:
    """Escape a value for a single-quoted SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


@dataclass(frozen=True)
class TableSpec:
    name: str
    comment: str
    columns: tuple[tuple[str, str, str], ...]
    partitioned: bool = True

    @property
    def column_names(self) -> list[str]:
        names = [c[0] for c in self.columns]
        return names + (["dt"] if self.partitioned else [])

    @property
    def schema(self) -> StructType:
        cols = list(self.columns)
        if self.partitioned:
            cols.append(("dt", "string", ""))
        return StructType([StructField(n, _TYPES[t](), True) for n, t, _ in cols])

    def ddl(self, qualified_name: str, location: str) -> str:
        body = ",\n  ".join(f"`{n}` {t} COMMENT '{_quote(c)}'" for n, t, c in self.columns)
        parts = [f"CREATE TABLE IF NOT EXISTS {qualified_name} (\n  {body}"]
        if self.partitioned:
            parts.append(",\n  `dt` string COMMENT 'day, yyyy-MM-dd'")
        parts.append("\n) USING parquet")
        if self.partitioned:
            parts.append("\nPARTITIONED BY (dt)")
        parts.append(f"\nCOMMENT '{_quote(self.comment)}'\nLOCATION '{_quote(location)}'")
        return "".join(parts)


RAW = TableSpec(
    "ods_user_behavior_sync",
    "raw behaviour log as synced from the landing files",
    (
        ("user_id", "bigint", "shopper id"),
        ("item_id", "bigint", "product id"),
        ("category_id", "bigint", "product category id"),
        ("behavior_type", "string", "pv, fav, cart or buy"),
        ("timestamp", "bigint", "event time, epoch seconds"),
    ),
    partitioned=False,
)

DETAIL = TableSpec(
    "dwd_user_behavior_detail",
    "cleaned behaviour detail, one row per valid event",
    (
        ("user_id", "bigint", "shopper id"),
        ("item_id", "bigint", "product id"),
        ("category_id", "bigint", "product category id"),
        ("behavior_type", "string", "pv, fav, cart or buy"),
        ("event_date", "string", "event day, yyyy-MM-dd"),
        ("event_hour", "int", "event hour, 0 to 23"),
    ),
)

TRAFFIC = TableSpec(
    "dws_traffic_metrics_daily",
    "daily traffic metrics",
    (
        ("pv", "bigint", "page views"),
        ("uv", "bigint", "active users"),
        ("visit_depth", "double", "page views per active user"),
        ("bounce_rate", "double", "share of viewers with exactly one view"),
    ),
)

FUNNEL = TableSpec(
    "dws_funnel_metrics_daily",
    "daily nested conversion funnel",
    (
        ("pv_uv", "bigint", "viewers"),
        ("fav_cart_uv", "bigint", "viewers who favourited or carted"),
        ("buy_uv", "bigint", "of those, buyers"),
        ("pv_2_fav_cart_rate", "double", "fav_cart_uv / pv_uv"),
        ("fav_cart_2_buy_rate", "double", "buy_uv / fav_cart_uv"),
        ("overall_rate", "double", "buy_uv / pv_uv"),
    ),
)

RETENTION = TableSpec(
    "dws_retention_metrics_daily",
    "share of a day's active users active again N days later",
    (
        ("active_uv", "bigint", "active users of the base day"),
        ("retention_1d", "double", "active again one day later"),
        ("retention_3d", "double", "active again three days later"),
        ("retention_7d", "double", "active again seven days later"),
    ),
)

REPURCHASE = TableSpec(
    "dws_repurchase_metrics",
    "rolling 30-day repurchase among the day's active users",
    (
        ("buy_user_uv", "bigint", "active users with a purchase in the window"),
        ("repurchase_user_uv", "bigint", "active users with two or more purchases"),
        ("repurchase_rate", "double", "repurchase_user_uv / buy_user_uv"),
    ),
)

RFM = TableSpec(
    "dws_user_rfm_segment",
    "recency, frequency and segment of every buyer per day",
    (
        ("user_id", "bigint", "shopper id"),
        ("r_value", "bigint", "days since the latest purchase"),
        ("f_value", "bigint", "purchases so far"),
        ("segment_label", "string", "customer segment"),
    ),
)

ITEM_RANK = TableSpec(
    "dws_item_top_metrics_daily",
    "daily best-seller ranking of purchased items",
    (
        ("item_id", "bigint", "product id"),
        ("buy_cnt", "bigint", "purchases"),
        ("buy_user_cnt", "bigint", "distinct buyers"),
        ("item_rank", "bigint", "rank by purchases, ties share a rank"),
    ),
)

SUMMARY = TableSpec(
    "ads_user_behavior_daily_summary",
    "wide daily report of traffic, funnel, retention and repurchase",
    TRAFFIC.columns + FUNNEL.columns + RETENTION.columns + REPURCHASE.columns,
)

RFM_COUNTS = TableSpec(
    "ads_user_rfm_daily_summary",
    "buyers per segment per day",
    (
        ("segment_label", "string", "customer segment"),
        ("user_cnt", "bigint", "buyers in the segment"),
    ),
)

TOP_ITEMS = TableSpec(
    "ads_item_top50_daily",
    "daily top best sellers, ties kept",
    ITEM_RANK.columns,
)

WAREHOUSE_TABLES = (
    RAW,
    DETAIL,
    TRAFFIC,
    FUNNEL,
    RETENTION,
    REPURCHASE,
    RFM,
    ITEM_RANK,
    SUMMARY,
    RFM_COUNTS,
    TOP_ITEMS,
)
TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}

# Metric and report tables whose partitions follow the 30-day lifetime.
EXPIRING_TABLES = tuple(t for t in WAREHOUSE_TABLES if t.partitioned and t is not DETAIL)

RAW_SCHEMA = RAW.schema
DETAIL_SCHEMA = DETAIL.schema
SUMMARY_COLUMNS = SUMMARY.column_names[:-1]

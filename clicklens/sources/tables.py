"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, fixes the column types the jobs
rely on and lets Catalyst prune columns and push filters into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VISIT_ACTIONS = _schema(
    ("action_id", LongType()), ("date", StringType()), ("user_id", LongType()),
    ("session_id", StringType()), ("page_id", LongType()), ("action_time", StringType()),
    ("search_keyword", StringType()), ("click_category_id", LongType()),
    ("click_product_id", LongType()), ("order_category_ids", StringType()),
    ("order_product_ids", StringType()), ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()), ("city_id", LongType()),
)

USER_PROFILES = _schema(
    ("user_id", LongType()), ("username", StringType()), ("name", StringType()),
    ("age", IntegerType()), ("professional", StringType()), ("city", StringType()),
    ("sex", StringType()),
)

PRODUCT_CATALOG = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("extend_info", StringType()),
)

CITY_DIM = _schema(("city_id", LongType()), ("city_name", StringType()), ("area", StringType()))

TASK_REQUESTS = _schema(
    ("task_id", LongType()), ("task_name", StringType()), ("create_time", StringType()),
    ("start_time", StringType()), ("finish_time", StringType()), ("task_type", StringType()),
    ("task_status", StringType()), ("task_param", StringType()),
)

BLOCKED_USERS = _schema(("user_id", LongType()))

AD_CLICK_LINES = _schema(
    ("msg_id", LongType()), ("topic_partition", IntegerType()), ("topic_offset", LongType()),
    ("received_at", TimestampType()), ("line", StringType()),
)

SCHEMAS = {
    "visit_actions": VISIT_ACTIONS,
    "user_profiles": USER_PROFILES,
    "product_catalog": PRODUCT_CATALOG,
    "city_dim": CITY_DIM,
    "task_requests": TASK_REQUESTS,
    "blocked_users": BLOCKED_USERS,
    "ad_click_lines": AD_CLICK_LINES,
    "app_ad_click_lines": AD_CLICK_LINES,
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root` (one parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

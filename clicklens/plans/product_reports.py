"""Product and area reports over the whole action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import products
from clicklens.plans.inputs import actions, table

TOP_PRODUCTS = 3


def _city_clicks(spark: SparkSession, root: str) -> DataFrame:
    return products.clicks_with_city(products.product_clicks(actions(spark, root)),
                                     table(spark, root, "city_dim"))


def product_clicks_with_city_report(spark: SparkSession, root: str) -> DataFrame:
    return _city_clicks(spark, root).select("action_id", "city_id", "city_name", "area",
                                            "product_id")


def area_product_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return products.area_product_clicks(_city_clicks(spark, root))


def product_status_report(spark: SparkSession, root: str) -> DataFrame:
    return products.products_with_status(table(spark, root, "product_catalog"))


def area_top_products_report(spark: SparkSession, root: str) -> DataFrame:
    counts = products.area_product_clicks(_city_clicks(spark, root))
    return products.area_top_products(counts, table(spark, root, "product_catalog"),
                                      TOP_PRODUCTS)


def city_area_level_report(spark: SparkSession, root: str) -> DataFrame:
    return products.city_area_levels(table(spark, root, "city_dim"))

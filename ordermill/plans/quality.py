"""Runnable data-quality audits over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import quality
from ordermill.session import work_path
from ordermill.sources.tables import (
    country_regions, item_price_list, landed_orders, order_feed_lines,
)


def write_quarantine(flagged: DataFrame, path: str) -> DataFrame:
    """Write flagged records to a quarantine table (replacing it) and read it back."""
    flagged.write.mode("overwrite").parquet(path)
    return flagged.sparkSession.read.parquet(path)


def order_arithmetic_audit(spark: SparkSession, folder: str) -> DataFrame:
    flagged = quality.order_arithmetic_audit(landed_orders(spark, folder))
    return write_quarantine(flagged, work_path(spark, "arithmetic_quarantine"))


def order_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_latest_version(landed_orders(spark, folder))


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_records(landed_orders(spark, folder))


def country_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return quality.country_name_canonical(landed_orders(spark, folder),
                                          country_regions(spark, folder))


def region_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_consistency_check(landed_orders(spark, folder),
                                            country_regions(spark, folder))


def price_list_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_list_deviation(landed_orders(spark, folder),
                                        item_price_list(spark, folder))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_quality_profile(landed_orders(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_profile(landed_orders(spark, folder))


def ship_before_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ship_before_order_rows(landed_orders(spark, folder))


def feed_file_resends(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_file_resends(order_feed_lines(spark, folder))


def price_outlier_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_outlier_orders(landed_orders(spark, folder))


def monthly_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.monthly_volume_anomalies(landed_orders(spark, folder))


def restated_orders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return quality.restated_orders_by_country(landed_orders(spark, folder))

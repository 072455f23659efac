"""Runnable trend and regional queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import regional, trends
from ordermill.sources.tables import landed_orders

# The two item types compared by the revenue-difference test.
COMPARED_ITEMS = ("Dairy", "Toys")
CRITICAL_T = 1.96


def item_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.item_margin_by_year(landed_orders(spark, folder))


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_revenue_by_region(landed_orders(spark, folder))


def region_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_country_rollup(landed_orders(spark, folder))


def channel_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return trends.channel_share_by_region(landed_orders(spark, folder))


def ship_lag_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return trends.ship_lag_by_priority(landed_orders(spark, folder))


def year_over_year_units_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.year_over_year_units_growth(landed_orders(spark, folder))


def cumulative_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return trends.cumulative_revenue_by_country(landed_orders(spark, folder))


def moving_avg_monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    return trends.moving_avg_monthly_units(landed_orders(spark, folder))


def loss_making_orders_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return trends.loss_making_orders_by_item(landed_orders(spark, folder))


def revenue_pareto_countries(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_pareto_countries(landed_orders(spark, folder), 0.8)


def units_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return trends.units_size_histogram(landed_orders(spark, folder))


def exact_units_percentiles_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return trends.exact_units_percentiles_by_item(landed_orders(spark, folder))


def order_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trends.order_weekday_profile(landed_orders(spark, folder))


def top_items_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return regional.top_items_by_region(landed_orders(spark, folder), 3)


def max_profit_region_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return regional.max_profit_region_by_item(landed_orders(spark, folder))


def top_countries_by_profit_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return regional.top_countries_by_profit_per_region(landed_orders(spark, folder), 5)


def return_rate_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return regional.return_rate_by_item(landed_orders(spark, folder))


def priority_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return regional.priority_mix_by_region(landed_orders(spark, folder))


def revenue_difference_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return regional.revenue_difference_by_region(landed_orders(spark, folder),
                                                 *COMPARED_ITEMS, critical=CRITICAL_T)


def revenue_difference_all_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return regional.revenue_difference_all_item_pairs(landed_orders(spark, folder), CRITICAL_T)


def revenue_anova_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return regional.revenue_anova_by_item(landed_orders(spark, folder))


def unshipped_orders_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return trends.unshipped_orders_by_priority(landed_orders(spark, folder))


def units_total_by_region_channel(spark: SparkSession, folder: str) -> DataFrame:
    return trends.units_total_by_region_channel(landed_orders(spark, folder))

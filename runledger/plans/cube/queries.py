"""Predefined cube queries, one for each BI query pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runledger.operators.cube import queries as cube_queries
from runledger.plans.cube.sales_cube import (
    GEOGRAPHY,
    NAMED_CALENDAR,
    PRICE_TIERS,
    REGIONS,
    SEGMENTS,
    SHIP_CALENDAR,
    build_line_item_cube,
    build_order_cube,
)

SHIPPED_IN_2001 = [{"ship_year": [2001]}]
BUYER_PROFILES = [
    {"segment": ["BUILDING"], "priority": ["3-MEDIUM"], "price_tier": ["50-75k"]},
    {"segment": ["MACHINERY"], "priority": ["1-URGENT"], "price_tier": ["25-50k"]},
    {"segment": ["HOUSEHOLD"], "priority": ["1-URGENT"], "price_tier": ["75-100k"]},
]
PROFITABLE_MARKETS = [
    {
        "nation_name": ["NATION_1", "NATION_6", "NATION_11"],
        "profit_tier": ["25-50k", "50-75k"],
    },
    {
        "nation_name": ["NATION_2", "NATION_7", "NATION_12"],
        "profit_tier": ["25-50k", "50-75k", "75-100k"],
    },
    {
        "nation_name": ["NATION_3", "NATION_8", "NATION_13"],
        "profit_tier": ["0-25k", "25-50k", "50-75k", "75-100k"],
    },
]
EXPANDED_YEARS = (1998, 2001, 2003)


def slice_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute averages and total cost for one year's sales, filtered by buyer profile and market."""
    return cube_queries.slice_measures(
        build_line_item_cube(spark, folder),
        ["line_count", "avg_quantity", "avg_price", "avg_cost", "total_cost"],
        where=[SHIPPED_IN_2001, BUYER_PROFILES, PROFITABLE_MARKETS],
    )


def tier_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by price tier and profit tier."""
    measures = ["line_count", "total_price", "total_profit"]
    return cube_queries.slice_measures(
        build_line_item_cube(spark, folder), measures, by=["price_tier", "profit_tier"]
    )


def grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the line count, total quantity and mean profit per unit over all sales."""
    totals = cube_queries.compute_grand_total(
        build_line_item_cube(spark, folder),
        ["line_count", "quantity", "avg_unit_profit"],
    )
    return totals.withColumnRenamed("quantity", "total_quantity")


def level_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of product names under the All member, with their quantities."""
    return cube_queries.get_level_members(
        build_line_item_cube(spark, folder), "product_name", ["quantity"]
    )


def drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quantity by ship year, drilling down to quarters for selected years."""
    return cube_queries.drill_down(
        build_line_item_cube(spark, folder), SHIP_CALENDAR, EXPANDED_YEARS, ["quantity"]
    )


def cross_hierarchies(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate price, tax and discount by price tier, region and segment, including all subtotals."""
    measures = ["total_price", "total_tax", "total_discount"]
    return cube_queries.cross_hierarchies(
        build_line_item_cube(spark, folder), [PRICE_TIERS, REGIONS, SEGMENTS], measures
    )


def member_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return every region, nation and customer with its unique names and order total."""
    return cube_queries.get_member_properties(
        build_order_cube(spark, folder), GEOGRAPHY, ["total_price"]
    )


def pivot_cellset(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot total price by drilled-down calendar and region, in axis order and with each member's unique names."""
    tuples = cube_queries.pivot(
        build_line_item_cube(spark, folder),
        [(NAMED_CALENDAR, EXPANDED_YEARS), (GEOGRAPHY, ())],
        ["total_price"],
    )
    columns = []
    for prefix, hierarchy in (("date", NAMED_CALENDAR), ("geo", GEOGRAPHY)):
        unique_names = cube_queries.build_unique_names(
            hierarchy, col(cube_queries.depth_column_name(hierarchy)), tuples.columns
        )
        columns += (
            unique_names[kind].alias(f"{prefix}_{kind}")
            for kind in ("hierarchy", "member", "parent")
        )
    return tuples.select("position", *columns, "total_price")

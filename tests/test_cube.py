"""Tests for cube query parameters."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from runledger.functions.numbers import tier
from runledger.operators.cube.model import Hierarchy
from runledger.operators.cube.queries import (
    cross_hierarchies,
    drill_down,
    compute_grand_total,
    get_level_members,
    slice_measures,
    build_unique_names,
)
from runledger.plans.cube.sales_cube import REGIONS, SHIP_CALENDAR, build_line_item_cube
from runledger.plans.statements import statement
from tests.support import assert_same_rows, connect_duckdb, append_rows, values


@pytest.fixture(scope="module")
def cube(spark, folders):
    return build_line_item_cube(spark, folders["sf0.001"])


def test_tier_preserves_label_whitespace_and_uses_inclusive_lower_bounds(spark):
    tiers_df = spark.range(4).withColumn(
        "tier", tier(col("id"), [1, 2.5], ["  low", " mid ", "high"])
    )
    assert values(tiers_df, "id", "tier") == [
        (0, "  low"),
        (1, " mid "),
        (2, " mid "),
        (3, "high"),
    ]
    for bounds in ([1], [2, 2]):
        with pytest.raises(ValueError, match="bounds"):
            tier(col("id"), bounds, "abc")


def test_limit_zero_preserves_columns(cube):
    empty_df = slice_measures(cube, ["line_count", "avg_cost"], limit=0)
    assert empty_df.columns == ["line_count", "avg_cost"] and empty_df.isEmpty()


def test_slice_returns_one_row_when_filter_matches_nothing(cube):
    slice_df = slice_measures(
        cube,
        ["line_count", "avg_price"],
        where=[[{"segment": ["NONE"]}, {"ship_year": [1900]}]],
    )
    assert values(slice_df, "line_count", "avg_price") == [(0, None)]


def test_level_members_pagination(cube):
    members_df = get_level_members(cube, "nation_name", ["quantity"])
    page_df = get_level_members(cube, "nation_name", ["quantity"], start=3, count=4)
    assert_same_rows(page_df, members_df.where("position BETWEEN 3 AND 6"))
    assert get_level_members(cube, "nation_name", ["quantity"], start=1_000).isEmpty()


def test_averages_are_computed_from_fact_rows_at_every_depth(cube, folders):
    hierarchy = Hierarchy(
        "Customer", "Place", {"Region": "region_name", "Nation": "nation_name"}
    )
    drill_down_df = drill_down(cube, hierarchy, ["ASIA"], ["avg_price"])
    expected = connect_duckdb(folders["sf0.001"]).sql(
        f"SELECT r_name AS region_name, n_name AS nation_name, avg(price) AS avg_price FROM ({statement('sales')}) "
        "GROUP BY ROLLUP (r_name, n_name) HAVING n_name IS NULL OR r_name = 'ASIA'"
    )
    assert set(values(drill_down_df, "depth")) == {0, 1, 2}
    assert_same_rows(drill_down_df.drop("position", "depth"), expected)


def test_reads_only_required_dimension_tables(cube):
    def get_input_files(*measures):
        return sorted(
            path.rsplit("/", 1)[-1]
            for path in compute_grand_total(cube, measures).inputFiles()
        )

    assert get_input_files("total_tax") == ["lineitem.parquet"]
    assert get_input_files("total_tax", "total_cost") == [
        "lineitem.parquet",
        "part.parquet",
    ]


def test_large_amounts_are_summed_without_precision_loss(spark, tmp_path):
    prices = (1e17, 0.25, 1e25, -1e17, -1e25)
    append_rows(
        tmp_path,
        "lineitem",
        [{"l_extendedprice": price, "l_tax": 0.5} for price in prices],
    )
    totals_df = compute_grand_total(
        build_line_item_cube(spark, str(tmp_path)), ["total_price", "total_tax"]
    )
    assert values(totals_df, "total_price", "total_tax") == [(0.25, 0.125)]


def test_builds_unique_names_for_drill_downs_and_cross_products(cube):
    drill_down_df = drill_down(cube, SHIP_CALENDAR, [1998], ["quantity"]).where(
        "ship_quarter = 2"
    )
    named_df = drill_down_df.withColumns(
        build_unique_names(SHIP_CALENDAR, col("depth"), drill_down_df.columns)
    )
    assert values(named_df, "member", "parent") == [
        (
            "[Ship Date].[Calendar].[Quarter].&[2]",
            "[Ship Date].[Calendar].[Year].&[1998]",
        )
    ]
    cross_df = cross_hierarchies(cube, [REGIONS], ["quantity"]).where(
        "region_all OR region_name = 'ASIA'"
    )
    named_df = cross_df.withColumns(
        build_unique_names(REGIONS, (~col("region_all")).cast("int"), cross_df.columns)
    )
    assert values(named_df, "member", "parent") == [
        ("[Customer].[Region].[All]", None),
        ("[Customer].[Region].[Region].&[ASIA]", "[Customer].[Region].[All]"),
    ]

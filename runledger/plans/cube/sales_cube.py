"""Line item and order cubes over the sales star schema, with part, customer and geography dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, make_date, quarter, try_divide

from runledger.functions.numbers import to_money, tier
from runledger.operators.cube.model import (
    Attribute,
    Cube,
    Dimension,
    Hierarchy,
    Measure,
)
from runledger.sources.tables import TableSet, read_table

TIER_BOUNDS = (0, 25_000, 50_000, 75_000, 100_000)
TIER_LABELS = ("negative", "0-25k", "25-50k", "50-75k", "75-100k", "100k+")

SHIP_CALENDAR = Hierarchy(
    "Ship Date", "Calendar", {"Year": "ship_year", "Quarter": "ship_quarter"}
)
# Same as SHIP_CALENDAR, but with quarter keys such as 1998Q1 that are unique across years.
NAMED_CALENDAR = Hierarchy(
    "Ship Date", "Calendar", {"Year": "ship_year", "Quarter": "ship_quarter_key"}
)
PRICE_TIERS = Hierarchy("Price", "Tier", {"Tier": "price_tier"})
REGIONS = Hierarchy("Customer", "Region", {"Region": "region_name"})
SEGMENTS = Hierarchy("Customer", "Segment", {"Segment": "segment"})
GEOGRAPHY = Hierarchy(
    "Customer",
    "Geography",
    {"Region": "region_name", "Nation": "nation_name", "Customer": "customer_key"},
)

# Products of two amounts use scale 4, with spare precision so that their sums and differences stay exact.
_PRODUCT_DECIMAL_TYPE = "decimal(36,4)"


def build_line_item_cube(spark: SparkSession, folder: str) -> Cube:
    quantity = to_money("l_quantity")
    price = to_money("l_extendedprice")
    discount = to_money("l_discount")
    cost = (to_money("p_retailprice") * quantity).cast(_PRODUCT_DECIMAL_TYPE)
    profit = (price * (1 - discount)).cast(_PRODUCT_DECIMAL_TYPE) - cost
    unit_profit = try_divide(profit.cast("double"), quantity.cast("double"))
    return Cube(
        tables=TableSet(spark, partial(read_table, spark, folder)),
        facts="lineitem",
        dimensions={
            "part": Dimension("p_partkey", "l_partkey"),
            "orders": Dimension("o_orderkey", "l_orderkey"),
            **_customer_dimensions(via="orders"),
        },
        attributes={
            "line": Attribute(lit(1)),
            "units": Attribute(quantity),
            "price": Attribute(price),
            "tax": Attribute(price * to_money("l_tax")),
            "discount": Attribute(price * discount),
            "cost": Attribute(cost, ["part"]),
            "profit": Attribute(profit, ["part"]),
            "unit_profit": Attribute(unit_profit, ["part"]),
            "price_tier": Attribute(tier(price, TIER_BOUNDS, TIER_LABELS), costly=True),
            "profit_tier": Attribute(
                tier(profit, TIER_BOUNDS, TIER_LABELS), ["part"], costly=True
            ),
            "ship_year": Attribute(F.year("l_shipdate"), on_facts=_shipped_in),
            "ship_quarter": Attribute(quarter("l_shipdate")),
            "ship_quarter_key": Attribute(
                concat(F.year("l_shipdate"), lit("Q"), quarter("l_shipdate"))
            ),
            "product_name": Attribute(col("p_name"), ["part"]),
            "priority": Attribute(col("o_orderpriority"), ["orders"]),
            **_customer_attributes(),
        },
        measures={
            "line_count": Measure("count", "line"),
            "quantity": Measure("sum", "units"),
            "avg_quantity": Measure("mean", "units"),
            "total_price": Measure("sum", "price"),
            "avg_price": Measure("mean", "price"),
            "total_tax": Measure("sum", "tax"),
            "total_discount": Measure("sum", "discount"),
            "total_cost": Measure("sum", "cost"),
            "avg_cost": Measure("mean", "cost"),
            "total_profit": Measure("sum", "profit"),
            "avg_unit_profit": Measure("mean", "unit_profit"),
        },
    )


def build_order_cube(spark: SparkSession, folder: str) -> Cube:
    return Cube(
        tables=TableSet(spark, partial(read_table, spark, folder)),
        facts="orders",
        dimensions=_customer_dimensions(via=None),
        attributes={
            "price": Attribute(to_money("o_totalprice")),
            **_customer_attributes(),
        },
        measures={"total_price": Measure("sum", "price")},
    )


def _shipped_in(year: int | None) -> Column:
    start, end = (
        make_date(lit(year) + offset, lit(1), lit(1)).cast("timestamp_ntz")
        for offset in (0, 1)
    )
    return (col("l_shipdate") >= start) & (col("l_shipdate") < end)


def _customer_dimensions(via: str | None) -> dict[str, Dimension]:
    return {
        "customer": Dimension("c_custkey", "o_custkey", via),
        "nation": Dimension("n_nationkey", "c_nationkey", "customer"),
        "region": Dimension("r_regionkey", "n_regionkey", "nation"),
    }


def _customer_attributes() -> dict[str, Attribute]:
    return {
        "customer_key": Attribute(col("c_custkey"), ["customer"]),
        "segment": Attribute(col("c_mktsegment"), ["customer"]),
        "nation_name": Attribute(col("n_name"), ["nation"]),
        "region_name": Attribute(col("r_name"), ["region"]),
    }

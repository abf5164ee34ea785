"""Roll up order line items into weekly facts by region and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    to_date,
    trunc,
)

from weekbook.operators.aggregates import sum_columns
from weekbook.operators.joins import lookup_join
from weekbook.sources.workspace import materialize


def get_customer_regions(
    customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Map each ``o_custkey`` to its ``region`` name, or null if the nation or region lookup has no match."""
    nation_regions = nation.join(
        region, col("n_regionkey") == col("r_regionkey")
    ).select(col("n_nationkey").alias("c_nationkey"), col("r_name").alias("region"))
    customer_regions = lookup_join(
        customer.select("c_custkey", "c_nationkey"), nation_regions, ["c_nationkey"]
    )
    return customer_regions.select(col("c_custkey").alias("o_custkey"), "region")


def roll_up_order_lines(
    lineitem: DataFrame, orders: DataFrame, customer_regions: DataFrame, part: DataFrame
) -> DataFrame:
    """Aggregate revenue, discount, orders and returned orders by week, region and category.

    Line items with no matching order or a null order date are dropped. Unmatched regions and categories
    are grouped under null. Week 1 is the earliest week with a line item.

    Line items are pre-aggregated by order and category. This bounds the rows per order before the join
    to the order headers, and replaces distinct order counts with plain counts.
    """
    categories = part.select(
        col("p_partkey").alias("l_partkey"), col("p_type").alias("category")
    )
    order_category_totals = (
        lookup_join(lineitem, categories, ["l_partkey"])
        .groupBy("l_orderkey", "category")
        .agg(
            F.sum("l_extendedprice").alias("revenue"),
            F.sum(col("l_extendedprice") * col("l_discount")).alias("discount"),
            bool_or(col("l_returnflag") == "R").alias("returned"),
        )
    )
    dated_orders = orders.filter(col("o_orderdate").isNotNull()).select(
        col("o_orderkey").alias("l_orderkey"),
        "o_custkey",
        trunc(to_date("o_orderdate"), "week").alias("week_start"),
    )
    facts = materialize(
        order_category_totals.join(
            lookup_join(dated_orders, customer_regions, ["o_custkey"]), "l_orderkey"
        )
        .groupBy("week_start", "region", "category")
        .agg(
            *sum_columns("revenue", "discount"),
            count("*").alias("orders"),
            count_if("returned").alias("returns")
        )
    )
    days_since_start = datediff(
        "week_start", facts.select(F.min("week_start")).scalar()
    )
    return facts.select((floor(days_since_start / 7) + 1).alias("week_num"), "*")

"""Usage examples for the DataFrame operators in ``weekbook.operators``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbook import operators
from weekbook.plans.facts import row_metrics
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.tables import read_table, read_tables


def _sum_table_by_keys(
    spark: SparkSession, data_dir: str, table: str, keys: list[str], *measures: str
) -> DataFrame:
    return operators.grouped_sum(read_table(spark, data_dir, table), keys, measures)


def profit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue, gross profit and EBITDA for each report."""
    metrics = row_metrics.add_profit_metrics(read_table(spark, data_dir, "weekly_ops"))
    return metrics.select(*REPORT_KEY, "net_revenue", "gross_profit", "ebitda")


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum marketing spend and discounts by region."""
    return operators.grouped_sum(
        read_table(spark, data_dir, "weekly_ops"),
        ["region"],
        ["marketing_spend", "discount"],
    )


def grouped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean headcount and orders per report for each week."""
    return operators.grouped_mean(
        read_table(spark, data_dir, "weekly_ops"), ["week_num"], ["headcount", "orders"]
    )


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketing spend as a percentage of revenue for each week."""
    ops = read_table(spark, data_dir, "weekly_ops")
    return operators.ratio_of_sums(
        ops, ["week_num"], "marketing_spend", "revenue", 100, "marketing_pct"
    )


def sum_over_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each region's total orders by its mean headcount."""
    ops = read_table(spark, data_dir, "weekly_ops")
    return operators.sum_over_mean(
        ops, ["region"], "orders", "headcount", "orders_per_head"
    )


def mean_of_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the weekly order and return totals."""
    totals = {"orders": F.sum("orders"), "returns": F.sum("returns")}
    return operators.mean_of_period_totals(
        read_table(spark, data_dir, "product_data"), "week_num", totals
    )


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories with their row counts."""
    return operators.distinct_profile(
        read_table(spark, data_dir, "product_data"), "category"
    )


def variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's order variance from budget."""
    region_totals = _sum_table_by_keys(
        spark, data_dir, "weekly_ops", ["region"], "orders", "budget_orders"
    )
    return operators.variance(region_totals, "orders", "budget_orders")


def latest_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the reports to the latest week."""
    return operators.latest_period_filter(read_table(spark, data_dir, "weekly_ops"))


def latest_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets for the latest reported week."""
    return operators.latest_period_join(
        *read_tables(spark, data_dir, "region_targets", "weekly_ops")
    )


def period_entity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every expected region and week combination up to the latest reported week."""
    ops, params = read_tables(spark, data_dir, "weekly_ops", "region_params")
    return operators.period_entity_grid(
        params.select("region"), operators.latest_period(ops)
    )


def parameter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the benchmark return rate for each category row."""
    product, params = read_tables(spark, data_dir, "product_data", "category_params")
    return operators.parameter_lookup(
        product, params.drop("weight"), "category", defaults={"return_rate": 0.05}
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's rolling mean headcount over its last four reports."""
    reports = read_table(spark, data_dir, "weekly_ops").select(*REPORT_KEY, "headcount")
    return operators.rolling_mean(
        reports, "headcount", by=["region"], order=["week_num"]
    )


def rolling_mean_of_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13-week rolling mean of company-wide returns."""
    product = read_table(spark, data_dir, "product_data")
    return operators.rolling_mean_of_aggregate(
        product, "week_num", {"returns": F.sum("returns")}, "returns", n=13
    )


def rolling_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each category's weekly orders from its four-week rolling mean."""
    weekly_orders = _sum_table_by_keys(
        spark, data_dir, "product_data", ["category", "week_num"], "orders"
    )
    return operators.rolling_deviation(
        weekly_orders, "orders", "week_num", by=["category"]
    )


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in company-wide fulfillment cost."""
    weekly_costs = _sum_table_by_keys(
        spark, data_dir, "weekly_ops", ["week_num"], "fulfillment_cost"
    )
    return operators.period_change(weekly_costs, "fulfillment_cost", "week_num")


def latest_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue for its latest and previous weeks."""
    weekly_revenue = _sum_table_by_keys(
        spark, data_dir, "product_data", ["category", "week_num"], "revenue"
    )
    return operators.latest_vs_previous(
        weekly_revenue, "week_num", ["revenue"], by=["category"]
    )


def rank_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reports by orders within each region."""
    reports = read_table(spark, data_dir, "weekly_ops").select(*REPORT_KEY, "orders")
    return operators.rank_within(reports, ["region"], "orders")


def multi_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the configured regions by planned base revenue and by fulfillment cost factor."""
    regions = read_table(spark, data_dir, "region_params").select(
        "region", "base_rev", "cost_factor"
    )
    return operators.multi_rank(
        regions, {"revenue_rank": "base_rev", "cost_rank": "cost_factor"}
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the regions by total fulfillment cost, descending."""
    region_totals = _sum_table_by_keys(
        spark, data_dir, "weekly_ops", ["region"], "fulfillment_cost"
    )
    return operators.sort_rows(region_totals, ["-fulfillment_cost", "region"])


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    category_totals = _sum_table_by_keys(
        spark, data_dir, "product_data", ["category"], "revenue"
    )
    return operators.first_n(category_totals, ["-revenue", "category"], 10)


def top_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week with the most orders."""
    return operators.top_one(
        _sum_table_by_keys(spark, data_dir, "weekly_ops", ["week_num"], "orders"),
        "orders",
        ["week_num"],
    )

"""Planning queries that read their tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.config import DEFAULT_PLAN, PlanAssumptions
from weekbook.operators.periods import latest_period
from weekbook.plans.planning import budgets, formula, sales, tracking
from weekbook.sources.tables import read_table, read_tables


def plan_targets(
    spark: SparkSession,
    data_dir: str,
    num_weeks: int | None = None,
    plan: PlanAssumptions = DEFAULT_PLAN,
) -> DataFrame:
    """Generate formula-based targets for every listed region, by default up to the latest reported week."""
    last_week = (
        latest_period(read_table(spark, data_dir, "weekly_ops"))
        if num_weeks is None
        else num_weeks
    )
    return formula.plan_targets(
        read_table(spark, data_dir, "region_params"), last_week, plan
    )


def plan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twenty combinations of growth rate and budget factor against actual revenue."""
    return formula.plan_scenarios(
        *read_tables(spark, data_dir, "weekly_ops", "region_params")
    )


def region_parameter_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Index each region's revenue, fulfilment cost and headcount against its planning parameters."""
    ops, region_params = read_tables(spark, data_dir, "weekly_ops", "region_params")
    return formula.region_parameter_lookup(ops, region_params, strict=strict)


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of its five targets each region met in each week."""
    return tracking.target_attainment(
        *read_tables(spark, data_dir, "weekly_ops", "region_targets")
    )


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's quarter-to-date totals and the weekly revenue required to reach its target."""
    return tracking.budget_pacing(
        *read_tables(spark, data_dir, "weekly_ops", "region_targets")
    )


def season_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the planned sale uplift from revenue and apply it to the budget."""
    return sales.season_uplift(
        *read_tables(spark, data_dir, "weekly_ops", "sale_calendar")
    )


def sale_period_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned revenue lift for each sale and region."""
    return sales.sale_period_lift(
        *read_tables(spark, data_dir, "weekly_ops", "sale_calendar")
    )


def balance_category_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate future revenue targets across categories, fitted to the recent company-wide category mix."""
    return budgets.balance_category_plan(
        *read_tables(spark, data_dir, "product_data", "region_targets")
    )


def capped_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each quarter's marketing spend by EBITDA, capped at 125% of each region's own spend."""
    return budgets.capped_budget_allocation(read_table(spark, data_dir, "weekly_ops"))

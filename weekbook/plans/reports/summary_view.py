"""The weekly summary view for analysts. It is written in SQL because a persistent view requires SQL text."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.operators.ordering import first_n
from weekbook.plans.measures import weekly_totals
from weekbook.sources.catalog import view_create

VIEW_NAME = "v_weekly_summary"
PREVIEW_WEEKS = 4

_SELECT_EXPRESSIONS = [
    "week_num",
    "week_start",
    "revenue AS total_revenue",
    "budget_revenue AS total_budget",
    "gross_profit AS total_gross_profit",
    "ebitda AS total_ebitda",
    "orders AS total_orders",
    "round(try_divide(gross_profit * 100, revenue), 2) AS gpm_pct",
    "round(try_divide(ebitda * 100, revenue), 2) AS ebitda_margin_pct",
    "round(try_divide(fulfillment_cost, orders), 2) AS avg_cost_per_order",
    "round(try_divide((revenue - budget_revenue) * 100, budget_revenue), 2) AS budget_var_pct",
]

_VIEW_SQL = """
    WITH weekly_totals AS (
        SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue,
               sum(budget_revenue) AS budget_revenue, sum(fulfillment_cost) AS fulfillment_cost,
               sum(orders) AS orders, sum(revenue - cogs) AS gross_profit,
               sum(revenue - cogs - opex) AS ebitda
        FROM {facts}
        GROUP BY week_num
    )
    SELECT {columns} FROM weekly_totals ORDER BY week_num
"""


def weekly_summary(ops: DataFrame) -> DataFrame:
    """Compute the same rows as the view directly from ``ops``."""
    return weekly_totals(ops).selectExpr(*_SELECT_EXPRESSIONS).orderBy("week_num")


def weekly_summary_view(
    spark: SparkSession, database: str, fact_table: str
) -> DataFrame:
    """Create the summary view over ``fact_table`` and return it. An existing view is left unchanged."""
    statement = _VIEW_SQL.format(
        facts=f"{database}.{fact_table}", columns=", ".join(_SELECT_EXPRESSIONS)
    )
    return view_create(spark, f"{database}.{VIEW_NAME}", statement)


def weekly_summary_preview(summary: DataFrame, n: int = PREVIEW_WEEKS) -> DataFrame:
    """Return the earliest ``n`` weeks of the summary."""
    return first_n(summary, ["week_num"], n)

"""Track actuals against each region's agreed targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weekbook.config import WEEKS_PER_QUARTER
from weekbook.functions import named, percent_change, quarter_of, safe_ratio
from weekbook.plans.measures import deduplicate_targets, region_weeks
from weekbook.sources.schemas import REPORT_KEY


def target_attainment(ops: DataFrame, targets: DataFrame) -> DataFrame:
    """Flag which of its five targets each region met in each week. A flag is null if it cannot be evaluated."""
    target_checks = {
        "met_revenue": col("revenue") >= col("revenue_target"),
        "met_orders": col("orders") >= col("orders_target"),
        "met_gpm": safe_ratio("gross_profit", "revenue", 100) >= col("gpm_target_pct"),
        "met_ebitda": safe_ratio("ebitda", "revenue", 100) >= col("ebitda_target_pct"),
        "met_cpo": safe_ratio("fulfillment_cost", "orders") <= col("cpo_target"),
    }
    joined_df = region_weeks(ops).join(deduplicate_targets(targets), REPORT_KEY, "left")
    return joined_df.select(*REPORT_KEY, *named(target_checks)).withColumns(
        {
            "targets_judged": sum(
                col(name).isNotNull().cast("int") for name in target_checks
            ),
            "targets_met": sum(
                col(name).eqNullSafe(True).cast("int") for name in target_checks
            ),
        }
    )


def budget_pacing(ops: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each region's quarter-to-date revenue against budget and the weekly run rate required to hit target."""
    quarter_keys = ["region", "quarter_num"]
    quarter_targets = (
        deduplicate_targets(targets)
        .withColumn("quarter_num", quarter_of())
        .groupBy(*quarter_keys)
        .agg(F.sum("revenue_target").alias("quarter_target"))
    )
    qtd_window = Window.partitionBy(*quarter_keys).orderBy("week_num")
    qtd_df = (
        region_weeks(ops)
        .withColumn("quarter_num", quarter_of())
        .withColumns(
            {
                "qtd_revenue": F.sum("revenue").over(qtd_window),
                "qtd_budget": F.sum("budget_revenue").over(qtd_window),
            }
        )
        .join(quarter_targets, quarter_keys, "left")
    )
    remaining_weeks = WEEKS_PER_QUARTER * col("quarter_num") - col("week_num")
    required_run_rate = safe_ratio(
        col("quarter_target") - col("qtd_revenue"), remaining_weeks
    )
    return qtd_df.select(
        *REPORT_KEY,
        "quarter_num",
        "qtd_revenue",
        "qtd_budget",
        percent_change("qtd_revenue", "qtd_budget").alias("qtd_var_pct"),
        "quarter_target",
        when(required_run_rate < 0, 0.0)
        .otherwise(required_run_rate)
        .alias("needed_per_week"),
    )

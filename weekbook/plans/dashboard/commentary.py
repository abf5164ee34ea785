"""Rule-based management commentary: a verdict, an observation and an action for each of five KPIs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from weekbook.config import CURRENCY, DEFAULT_LIMITS, Limits
from weekbook.functions import format_money, format_percent, range_check, text_template
from weekbook.operators.ordering import top_one
from weekbook.plans.dashboard.verdicts import holds, build_verdicts

# Display names of the monitored KPIs.
REVENUE = "Revenue vs Budget"
GROSS_MARGIN = "Gross Profit Margin"
COST = "Cost per Order"
EBITDA = "EBITDA Margin"
RETURNS = "Category Returns"


@dataclass(frozen=True)
class Wording:
    """Text templates for a KPI's observation and each action code. ``{name}`` is a placeholder for a value."""

    observation: str
    actions: Mapping[str, str]
    no_figure: str = "This figure cannot be worked out from the data at hand."
    no_figure_action: str = "Ask for the missing data before acting on this KPI."


DEFAULT_TEMPLATES = {
    REVENUE: Wording(
        "Revenue of {revenue} stands at {variance} against a budget of {budget}.",
        {
            "maintain": "The plan is met; stay on this course.",
            "investigate_demand": "Find out where demand fell short and whether promotions there are working.",
        },
    ),
    GROSS_MARGIN: Wording(
        "Gross profit of {gross_profit} is a margin of {gross_margin}, {margin_side} the {margin_band} band.",
        {
            "maintain": "Hold prices where they are.",
            "review_cogs": "Go through the cost of goods with purchasing and look for cheaper inputs.",
            "validate_pricing": "Check whether prices are so high that they hold growth back.",
        },
    ),
    COST: Wording(
        "Logistics took {fulfillment_cost}, or {cost} an order, against a limit of {cost_limit}.",
        {
            "maintain": "Costs are in hand; keep an eye on how volume is spread over carriers.",
            "escalate_logistics": "Take this to logistics and have carriers reassigned in the dearest regions.",
        },
    ),
    EBITDA: Wording(
        "EBITDA of {ebitda} is {ebitda_margin} of revenue, with operating expense at {opex_share}.",
        {
            "maintain": "Earnings are healthy; consider putting some of them back into growth.",
            "review_opex": "Trim discretionary spending until operating expense is under {opex_goal}.",
        },
    ),
    RETURNS: Wording(
        "No category is sent back more often than {category}, at {return_rate} of its orders.",
        {
            "review_category": "Have the owners of {category} look into quality, sizing and descriptions."
        },
    ),
}


def _format_template_values(limits: Limits, currency: str) -> dict[str, Column]:
    """Return the formatted value for each template placeholder."""
    low = limits.gross_margin_low_pct
    high = limits.gross_margin_high_pct
    amount_columns = ["revenue", "budget", "gross_profit", "ebitda", "fulfillment_cost"]
    return {
        **{
            name: format_money(name, 2, millions=True, currency=currency)
            for name in amount_columns
        },
        "variance": format_percent("budget_var_pct", 2, signed=True),
        "gross_margin": format_percent("gpm_pct", 2),
        "margin_side": range_check("gpm_pct", low, high),
        "margin_band": lit(f"{low:g}–{high:g}%"),
        "cost": format_money("cpo", 2, currency=currency),
        "cost_limit": lit(f"{currency}{limits.high_cost:g}"),
        "ebitda_margin": format_percent("ebitda_pct", 2),
        "opex_share": format_percent("opex_pct", 2),
        "opex_goal": lit(f"{limits.opex_goal_pct:g}%"),
        "return_rate": format_percent("return_rate_pct", 2),
    }


def kpi_commentary(
    master_df: DataFrame,
    categories_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    wording: Mapping[str, Wording] = DEFAULT_TEMPLATES,
    currency: str = CURRENCY,
) -> DataFrame:
    """Build one commentary row for each of the five KPIs in the latest week.

    The returns row covers the non-null category with the highest return rate over all weeks.
    """
    verdicts = build_verdicts(limits)
    template_values = _format_template_values(limits, currency)

    def build_comment(kpi: str, metric: str, verdict: Column, code: Column) -> Column:
        template = wording[kpi]
        is_missing = col(metric).isNull()
        action_text = when(is_missing, template.no_figure_action)
        for action_code, action_template in template.actions.items():
            action_text = action_text.when(
                code == action_code, text_template(action_template, **template_values)
            )
        observation = when(is_missing, template.no_figure).otherwise(
            text_template(template.observation, **template_values)
        )
        return struct(
            lit(kpi).alias("kpi"),
            col(metric).alias("metric"),
            holds(verdict).alias("good"),
            code.alias("action_code"),
            (col("category") if kpi == RETURNS else lit(None).cast("string")).alias(
                "category"
            ),
            observation.alias("observation"),
            action_text.alias("action_text"),
        )

    def choose_action(verdict: Column, corrective_action: str | Column) -> Column:
        return when(verdict, "maintain").otherwise(corrective_action)

    margin_action = when(
        template_values["margin_side"] == "below", "review_cogs"
    ).otherwise("validate_pricing")
    comments = array(
        build_comment(
            REVENUE,
            "budget_var_pct",
            verdicts.budget,
            choose_action(verdicts.budget, "investigate_demand"),
        ),
        build_comment(
            GROSS_MARGIN,
            "gpm_pct",
            verdicts.gross_margin,
            choose_action(verdicts.gross_margin, margin_action),
        ),
        build_comment(
            COST,
            "cpo",
            verdicts.cost,
            choose_action(verdicts.cost, "escalate_logistics"),
        ),
        build_comment(
            EBITDA,
            "ebitda_pct",
            verdicts.ebitda,
            choose_action(verdicts.ebitda, "review_opex"),
        ),
        build_comment(
            RETURNS, "return_rate_pct", verdicts.returns, lit("review_category")
        ),
    )
    worst_category_df = top_one(
        categories_df.filter(col("category").isNotNull()),
        "return_rate_pct",
        ["category"],
    )
    return (
        top_one(master_df, "week_num")
        .withColumn(
            "worst",
            worst_category_df.select(struct("category", "return_rate_pct")).scalar(),
        )
        .select("*", "worst.*")
        .select(
            "week_num", "week_start", posexplode(comments).alias("index", "comment")
        )
        .select(
            (col("index") + 1).alias("position"), "week_num", "week_start", "comment.*"
        )
    )

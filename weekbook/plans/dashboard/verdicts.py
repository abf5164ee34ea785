"""Pass/fail rules for the five monitored KPIs, shared by the cards, commentary and regional verdicts."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from weekbook.config import Limits


class KpiVerdicts(NamedTuple):
    """One pass condition per KPI, which evaluates to null when the metric is null."""

    budget: Column
    gross_margin: Column
    cost: Column
    ebitda: Column
    returns: Column


def build_verdicts(limits: Limits) -> KpiVerdicts:
    """Build the pass conditions using the column names from the dashboard summaries."""
    return KpiVerdicts(
        budget=col("budget_var_pct") >= 0,
        gross_margin=col("gpm_pct").between(
            limits.gross_margin_low_pct, limits.gross_margin_high_pct
        ),
        cost=col("cpo") <= limits.high_cost,
        ebitda=col("ebitda_pct") >= limits.ebitda_margin_pct,
        returns=col("return_rate_pct") <= limits.high_return_pct,
    )


def holds(verdict: Column) -> Column:
    """Convert a verdict to a non-null boolean, treating null as false."""
    return verdict.eqNullSafe(True)

"""Business configuration: KPI thresholds and planning assumptions."""

from dataclasses import dataclass
from datetime import date

CURRENCY = "₹"

# Weeks are numbered sequentially from 1; this is the Monday of week 1.
FIRST_MONDAY = date(2024, 1, 1)
WEEKS_PER_QUARTER = 13
ROLLING_WEEKS = 4

# The last week with a representable date, which bounds the size of any table with one row per week.
MAX_WEEK_NUM = (date.max - FIRST_MONDAY).days // 7 + 1


@dataclass(frozen=True)
class Limits:
    """Company-wide KPI thresholds. Percentages are on a 0-100 scale and costs are per order."""

    plan_tolerance_pct: float = 2
    gross_margin_low_pct: float = 38
    gross_margin_high_pct: float = 42
    ebitda_margin_pct: float = 15
    opex_goal_pct: float = 20
    medium_cost: float = 46
    high_cost: float = 52
    medium_return_pct: float = 5
    high_return_pct: float = 10


@dataclass(frozen=True)
class PlanAssumptions:
    """Inputs to the formula-based plan. Growth is linear and the budget is set slightly below expected demand."""

    weekly_growth: float = 0.007
    budget_factor: float = 0.98
    gpm_target_pct: float = 38.5
    ebitda_target_pct: float = 15
    base_cost_per_order: float = 48
    default_return_rate: float = 0.05


DEFAULT_LIMITS = Limits()
DEFAULT_PLAN = PlanAssumptions()

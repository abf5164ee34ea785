"""Column expressions. All use built-in Spark functions, so they run entirely in the JVM."""

from weekbook.functions.arithmetic import (
    floored_ratio,
    percent_change,
    percent_of,
    safe_ratio,
    truncate_count,
)
from weekbook.functions.bands import range_check, threshold_band
from weekbook.functions.columns import ColumnOrName, as_column, named, uses_all
from weekbook.functions.formatting import (
    format_count,
    format_money,
    format_percent,
    marker_tone,
    text_template,
    trend_marker,
)
from weekbook.functions.rounding import (
    decimal_total,
    mean_of_hundredths,
    round_exact_even,
    round_half_up,
    round_scaled_even,
)
from weekbook.functions.weeks import (
    linear_growth,
    quarter_of,
    week_label,
    week_range,
    week_start_date,
)

__all__ = [
    "ColumnOrName",
    "as_column",
    "decimal_total",
    "floored_ratio",
    "format_count",
    "format_money",
    "format_percent",
    "linear_growth",
    "marker_tone",
    "mean_of_hundredths",
    "named",
    "percent_change",
    "percent_of",
    "quarter_of",
    "range_check",
    "round_exact_even",
    "round_half_up",
    "round_scaled_even",
    "safe_ratio",
    "text_template",
    "threshold_band",
    "trend_marker",
    "truncate_count",
    "uses_all",
    "week_label",
    "week_range",
    "week_start_date",
]

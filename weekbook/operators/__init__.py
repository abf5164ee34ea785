"""Generic DataFrame operators. They take column names as arguments and contain no report-specific logic."""

from weekbook.operators.aggregates import (
    distinct_profile,
    grouped_mean,
    grouped_sum,
    mean_of_period_totals,
    measure_stats,
    ratio_of_sums,
    sum_over_mean,
    variance,
)
from weekbook.operators.clustering import k_means
from weekbook.operators.joins import lookup_join, parameter_lookup, without_keys
from weekbook.operators.ordering import first_n, sort_rows, top_one
from weekbook.operators.periods import (
    latest_period,
    latest_period_filter,
    latest_period_join,
    period_entity_grid,
    with_season_factor,
)
from weekbook.operators.ranking import (
    multi_rank,
    number_within,
    preceding_totals,
    rank_within,
    top_per_group,
)
from weekbook.operators.trends import (
    latest_vs_previous,
    period_change,
    rolling_deviation,
    rolling_mean,
    rolling_mean_of_aggregate,
    with_neighbours,
)

__all__ = [
    "distinct_profile",
    "first_n",
    "grouped_mean",
    "grouped_sum",
    "k_means",
    "latest_period",
    "latest_period_filter",
    "latest_period_join",
    "latest_vs_previous",
    "lookup_join",
    "mean_of_period_totals",
    "measure_stats",
    "multi_rank",
    "number_within",
    "parameter_lookup",
    "period_change",
    "period_entity_grid",
    "preceding_totals",
    "rank_within",
    "ratio_of_sums",
    "rolling_deviation",
    "rolling_mean",
    "rolling_mean_of_aggregate",
    "sort_rows",
    "sum_over_mean",
    "top_one",
    "top_per_group",
    "variance",
    "with_neighbours",
    "with_season_factor",
    "without_keys",
]

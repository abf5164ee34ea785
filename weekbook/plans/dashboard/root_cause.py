"""Root cause analysis: attribute each failing KPI in the commentary to its top contributing slices.

A slice is a region, category, week, region-category pair or region-week pair. Its score is its gap minus
the gap expected for its volume, so large regions do not rank highly on size alone. The search greedily
selects the top slice, excludes its rows and rescores (sequential covering), which avoids double counting.
Each iteration scores every slice and collects only the top slice per KPI to the driver.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    grouping,
    lit,
    rint,
    row_number,
    struct,
    when,
    zeroifnull,
)

from weekbook.config import DEFAULT_LIMITS, Limits
from weekbook.functions import (
    format_count,
    format_money,
    format_percent,
    round_half_up,
    safe_ratio,
    text_template,
)
from weekbook.operators.aggregates import sum_columns
from weekbook.operators.ranking import top_per_group
from weekbook.plans.dashboard.commentary import (
    COST,
    EBITDA,
    GROSS_MARGIN,
    RETURNS,
    REVENUE,
    kpi_commentary,
)
from weekbook.plans.dashboard.gaps import compute_kpi_gaps
from weekbook.plans.dashboard.summaries import category_summary, weekly_master
from weekbook.sources.workspace import cached, materialize

CAUSES_PER_KPI = 5

_DIMENSIONS = ["region", "category", "week_num"]
_SLICE_GROUPING_SETS = [
    ["region"],
    ["category"],
    ["week_num"],
    ["region", "category"],
    ["region", "week_num"],
]
_GAP_TEMPLATES = {
    REVENUE: "{money} short of budget",
    GROSS_MARGIN: "{money} of gross profit outside the margin band",
    COST: "{money} over the logistics cost limit",
    EBITDA: "{money} short of the EBITDA floor",
    RETURNS: "{count} returns over the limit",
}
# Each KPI's numerator and denominator columns, mapped to a label for the inputs that regions must report.
_OPERAND_LABELS = {
    REVENUE: {"revenue": "revenue", "budget": "budget"},
    GROSS_MARGIN: {
        "gross_profit": "cost of goods beside a revenue",
        "revenue": "revenue",
    },
    COST: {"fulfillment_cost": "fulfilment cost", "total_orders": "orders"},
    EBITDA: {
        "ebitda": "cost of goods and operating expense beside a revenue",
        "revenue": "revenue",
    },
}
_CAUSES_SCHEMA = (
    "kpi string, position int, is_remainder boolean, region string, category string, first_week bigint, "
    "last_week bigint, weeks_running bigint, gap double, share_pct double, size_pct double, "
    "target_gap double, missing_data_gap double, explanation string"
)


def kpi_root_cause_search(
    ops: DataFrame,
    product: DataFrame,
    targets: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    max_causes: int = CAUSES_PER_KPI,
) -> DataFrame:
    """Return up to ``max_causes`` slices per failing KPI, plus a remainder row so gaps sum to the total miss.

    ``share_pct`` is the slice's share of the total gap and ``size_pct`` its share of the total volume.
    ``weeks_running`` counts the consecutive weeks with a positive gap, ending at ``last_week``.
    ``target_gap`` is positive if the slice also misses its regions' agreed targets.
    ``missing_data_gap`` is the portion of the gap from rows with an unreported measure.

    A KPI with a null metric has no gap to attribute, so it gets a single row naming the missing input.
    """
    with cached(weekly_master(ops)) as weekly_summary:
        failed_verdicts = (
            kpi_commentary(weekly_summary, category_summary(product), limits)
            .filter(~col("good"))
            .collect()
        )
        missing_metric_rows = [
            _build_missing_metric_row(verdict, weekly_summary)
            for verdict in failed_verdicts
            if verdict.metric is None
        ]
    result = ops.sparkSession.createDataFrame(missing_metric_rows, _CAUSES_SCHEMA)
    if missed_verdicts := [
        verdict for verdict in failed_verdicts if verdict.metric is not None
    ]:
        gaps_per_kpi = [
            compute_kpi_gaps(verdict, ops, product, targets, limits)
            for verdict in missed_verdicts
        ]
        gaps = materialize(reduce(DataFrame.unionByName, gaps_per_kpi))
        with cached(gaps.filter("judged")) as evaluated_gaps:
            causes = _aggregate_gaps_by_cause(
                gaps, _find_top_slices(evaluated_gaps, max_causes)
            )
        # The returns verdict covers a single category, so all of its slices belong to that category.
        worst_category = next(
            (verdict.category for verdict in missed_verdicts if verdict.kpi == RETURNS),
            None,
        )
        category = when(col("kpi") == RETURNS, worst_category).otherwise(
            col("category")
        )
        result = result.unionByName(
            _add_explanations(causes.withColumn("category", category))
        )
    return result.orderBy("kpi", "position")


def _build_missing_metric_row(verdict: Row, weekly_summary: DataFrame) -> dict:
    week = verdict.week_num
    if verdict.kpi == RETURNS:
        reason = "No named category has both orders and returns"
    else:
        totals = weekly_summary.filter(col("week_num") == week).first()
        (numerator, numerator_label), (denominator, denominator_label) = (
            _OPERAND_LABELS[verdict.kpi].items()
        )
        missing_labels = [numerator_label] * (totals[numerator] is None) + [
            denominator_label
        ] * (not totals[denominator])
        reason = f"Week {week} has no {' and no '.join(missing_labels)}"
    explanation = f"{reason}, so this KPI cannot be worked out. Ask for the missing figures first."
    return {
        "kpi": verdict.kpi,
        "position": 1,
        "is_remainder": True,
        "first_week": week,
        "last_week": week,
        "explanation": explanation,
    }


def _build_slice_predicate(cause: Row) -> Column:
    conditions = [
        col(name) == cause[name]
        for name in ["kpi", *_DIMENSIONS]
        if cause[name] is not None
    ]
    return reduce(operator.and_, conditions)


def _assign_cause(selected_slices: list[Row]) -> Column:
    """Return the first slice that matches each gap row as a struct, or null if none matches."""
    cases = [
        when(
            _build_slice_predicate(cause),
            struct(lit(index), lit(cause.region), lit(cause.category)),
        )
        for index, cause in enumerate(selected_slices)
    ]
    return coalesce(*cases, lit(None)).cast(
        "struct<order:int,region:string,category:string>"
    )


def _find_top_slices(gaps: DataFrame, max_causes: int) -> list[Row]:
    """Greedily select the top slices, best first. A KPI's search stops early once its gap is fully explained."""
    kpi_totals = gaps.groupBy("kpi").agg(*sum_columns("gap", "base")).collect()
    remaining_gaps = {row.kpi: row.gap for row in kpi_totals if row.base > 0}
    gap_rate_entries = [
        lit(item)
        for row in kpi_totals
        if row.base > 0
        for item in (row.kpi, row.gap / row.base)
    ]
    # Round scores to whole units so that slices covering the same rows tie and the one with fewer dimensions wins.
    score = rint(col("gap") - col("base") * create_map(*gap_rate_entries)[col("kpi")])
    num_dimensions = sum(col(name).isNotNull().cast("int") for name in _DIMENSIONS)

    selected_slices: list[Row] = []
    for _ in range(max_causes):
        unexplained_kpis = [kpi for kpi, gap in remaining_gaps.items() if gap > 0]
        if not unexplained_kpis:
            break
        candidates = (
            gaps.filter(
                col("kpi").isin(unexplained_kpis)
                & _assign_cause(selected_slices).isNull()
            )
            .groupingSets(
                [["kpi", *grouping_set] for grouping_set in _SLICE_GROUPING_SETS],
                "kpi",
                *_DIMENSIONS,
            )
            .agg(
                *sum_columns("gap", "base"),
                (grouping("category") == 1).alias("any_category"),
            )
            .filter(
                (col("any_category") | col("category").isNotNull())
                & (col("gap") > 0)
                & (score > 0)
            )
        )
        top_slices = top_per_group(
            candidates, ["kpi"], [score.desc(), num_dimensions, *_DIMENSIONS], 1
        ).collect()
        remaining_gaps = {
            row.kpi: remaining_gaps[row.kpi] - row.gap for row in top_slices
        }
        selected_slices += top_slices
    return selected_slices


def _aggregate_gaps_by_cause(gaps: DataFrame, selected_slices: list[Row]) -> DataFrame:
    """Aggregate gaps to one row per selected slice, plus one remainder row per KPI for unmatched rows."""
    week = col("week_num")
    is_evaluated = col("judged")
    latest_first_window = Window.partitionBy("kpi", "cause").orderBy(week.desc())
    weeks_back = F.max(week).over(latest_first_window) - week + 1
    kpi_window = Window.partitionBy("kpi")
    return (
        gaps.groupBy(
            "kpi", _assign_cause(selected_slices).alias("cause"), "week_num", "judged"
        )
        .agg(
            *sum_columns("gap", "base", "target_gap"),
            F.sum(when(col("incomplete"), col("gap"))).alias("missing"),
        )
        .withColumn(
            "unbroken", count_if(col("gap") > 0).over(latest_first_window) == weeks_back
        )
        .groupBy("kpi", "cause")
        .agg(
            F.min(when(is_evaluated, week)).alias("first_week"),
            F.max(when(is_evaluated, week)).alias("last_week"),
            count_if("unbroken").alias("weeks_running"),
            *[
                F.sum(when(is_evaluated, col(name))).alias(name)
                for name in ("gap", "base", "target_gap", "missing")
            ],
        )
        .filter(col("last_week").isNotNull())
        .select(
            "kpi",
            row_number()
            .over(kpi_window.orderBy(asc_nulls_last("cause.order")))
            .alias("position"),
            col("cause").isNull().alias("is_remainder"),
            "cause.region",
            "cause.category",
            "first_week",
            "last_week",
            "weeks_running",
            round_half_up("gap").alias("gap"),
            round_half_up(safe_ratio("gap", F.sum("gap").over(kpi_window), 100)).alias(
                "share_pct"
            ),
            round_half_up(
                safe_ratio("base", F.sum("base").over(kpi_window), 100)
            ).alias("size_pct"),
            round_half_up("target_gap").alias("target_gap"),
            round_half_up(zeroifnull("missing")).alias("missing_data_gap"),
        )
    )


def _add_explanations(causes: DataFrame) -> DataFrame:
    """Add a human-readable ``explanation`` column for management reporting."""
    gap = col("gap")
    formatted_amounts = {
        "money": format_money(gap, 0, grouped=True),
        "count": format_count(gap),
    }
    template_args = {
        "who": coalesce(
            text_template("{category} in {region}"),
            col("region"),
            text_template("{category} across regions"),
            lit("The company"),
        ),
        "miss": coalesce(
            *[
                when(col("kpi") == kpi, text_template(template, **formatted_amounts))
                for kpi, template in _GAP_TEMPLATES.items()
            ]
        ),
        "when": when(
            col("first_week") == col("last_week"), text_template("week {last_week}")
        ).otherwise(text_template("weeks {first_week} to {last_week}")),
        "share": format_percent("share_pct"),
        "size": format_percent("size_pct"),
    }
    cause_text = concat_ws(
        " ",
        text_template(
            "{who} was {miss} in {when}: {share} of the miss on {size} of the volume.",
            **template_args,
        ),
        when(
            col("weeks_running") > 1,
            text_template("That makes {weeks_running} weeks in a row."),
        ),
        when(
            col("missing_data_gap") > gap / 2,
            "This is mostly a figure that was not reported; ask for it first.",
        )
        .when(col("target_gap") > 0, "It also misses its agreed target.")
        .when(
            col("target_gap") <= 0,
            "It does meet its agreed target, so the plan itself allows for this.",
        ),
    )
    remainder_text = when(
        gap > 0,
        text_template(
            "The rest was {miss}: {share} of the miss, spread over {size} of the volume.",
            **template_args,
        ),
    ).otherwise("Taken together, the rest of the business met the mark.")
    return causes.withColumn(
        "explanation", when(col("is_remainder"), remainder_text).otherwise(cause_text)
    )

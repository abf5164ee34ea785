"""Schema definitions for the input tables and stored fact tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_REGION_WEEK_FIELDS = {"week_num": LONG, "week_start": DATE, "region": STRING}
_OPS_MEASURE_FIELDS = {
    "revenue": DOUBLE,
    "discount": DOUBLE,
    "budget_revenue": DOUBLE,
    "cogs": DOUBLE,
    "opex": DOUBLE,
    "marketing_spend": DOUBLE,
    "fulfillment_cost": DOUBLE,
    "orders": LONG,
    "budget_orders": LONG,
    "headcount": LONG,
}
_PRODUCT_MEASURE_FIELDS = {"revenue": DOUBLE, "orders": LONG, "returns": LONG}

# Business key of a region's weekly report. It is not necessarily unique in the fact tables.
REPORT_KEY = ["week_num", "region"]
OPS_MEASURES = list(_OPS_MEASURE_FIELDS)
PRODUCT_MEASURES = list(_PRODUCT_MEASURE_FIELDS)

WEEKLY_OPS = _build_schema(**_REGION_WEEK_FIELDS, **_OPS_MEASURE_FIELDS)
PRODUCT_DATA = _build_schema(
    **_REGION_WEEK_FIELDS, category=STRING, **_PRODUCT_MEASURE_FIELDS
)
# update_id and received_at identify the source update of a stored fact; both are null for an original report.
VERSIONED_OPS = _build_schema(
    **_REGION_WEEK_FIELDS, **_OPS_MEASURE_FIELDS, update_id=LONG, received_at=TIMESTAMP
)

# Storage and export schemas of the derived fact tables.
OPS_FACTS = _build_schema(
    **_REGION_WEEK_FIELDS,
    revenue=DOUBLE,
    net_revenue=DOUBLE,
    budget_revenue=DOUBLE,
    cogs=DOUBLE,
    gross_profit=DOUBLE,
    opex=DOUBLE,
    marketing_spend=DOUBLE,
    fulfillment_cost=DOUBLE,
    ebitda=DOUBLE,
    orders=LONG,
    budget_orders=LONG,
    headcount=LONG,
    avg_order_value=DOUBLE,
    cost_per_order=DOUBLE,
    gpm_pct=DOUBLE,
    ebitda_margin_pct=DOUBLE,
    opex_pct=DOUBLE,
    budget_var_pct=DOUBLE,
    rev_per_headcount=DOUBLE,
)
CATEGORY_FACTS = _build_schema(
    **_REGION_WEEK_FIELDS,
    category=STRING,
    **_PRODUCT_MEASURE_FIELDS,
    net_orders=LONG,
    return_rate_pct=DOUBLE,
    avg_order_value=DOUBLE,
)

SCHEMAS = {
    "weekly_ops": WEEKLY_OPS,
    "product_data": PRODUCT_DATA,
    "region_targets": _build_schema(
        **_REGION_WEEK_FIELDS,
        revenue_target=DOUBLE,
        orders_target=LONG,
        gpm_target_pct=DOUBLE,
        cpo_target=DOUBLE,
        ebitda_target_pct=DOUBLE,
    ),
    "ops_updates": _build_schema(
        update_id=LONG,
        received_at=TIMESTAMP,
        **_REGION_WEEK_FIELDS,
        **_OPS_MEASURE_FIELDS,
        note=STRING,
    ),
    "ops_csv_lines": _build_schema(line_id=LONG, file_name=STRING, line_text=STRING),
    "region_params": _build_schema(
        region=STRING,
        base_rev=DOUBLE,
        base_orders=LONG,
        cost_factor=DOUBLE,
        base_headcount=LONG,
    ),
    "category_params": _build_schema(
        category=STRING, weight=DOUBLE, return_rate=DOUBLE
    ),
    "sale_calendar": _build_schema(
        sale_name=STRING, first_week=LONG, last_week=LONG, uplift=DOUBLE
    ),
}

# Schemas of the reporting store's tables, also used for their CSV exports.
STORE_SCHEMAS = {
    "ops": OPS_FACTS,
    "categories": CATEGORY_FACTS,
    "targets": SCHEMAS["region_targets"],
}

# The subset of the order system's columns that the weekly rollup reads.
ORDER_SYSTEM_SCHEMAS = {
    "lineitem": _build_schema(
        l_orderkey=LONG,
        l_partkey=LONG,
        l_extendedprice=DOUBLE,
        l_discount=DOUBLE,
        l_returnflag=STRING,
    ),
    "orders": _build_schema(o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIMESTAMP),
    "customer": _build_schema(c_custkey=LONG, c_nationkey=LONG),
    "nation": _build_schema(n_nationkey=LONG, n_regionkey=LONG),
    "region": _build_schema(r_regionkey=LONG, r_name=STRING),
    "part": _build_schema(p_partkey=LONG, p_type=STRING),
}


def get_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    input_schemas = SCHEMAS | ORDER_SYSTEM_SCHEMAS
    if table not in input_schemas:
        raise ValueError(
            f"unknown table {table!r}; the input tables are {', '.join(input_schemas)}"
        )
    return input_schemas[table]

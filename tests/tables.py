"""Builders for small test input tables. All names and values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from weekbook.config import FIRST_MONDAY
from weekbook.sources.schemas import OPS_MEASURES, WEEKLY_OPS, get_schema

CSV_HEADER = ",".join(WEEKLY_OPS.names)


def get_week_start(week: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week - 1)


def report(week: int, region: str = "North", **values) -> dict:
    """Build a row for any table keyed by week and region. Unspecified columns are null."""
    return {
        "week_num": week,
        "week_start": get_week_start(week),
        "region": region,
        **values,
    }


def update(
    update_id: int, received_at: str, week: int, region: str = "North", **values
) -> dict:
    return report(
        week,
        region,
        update_id=update_id,
        received_at=datetime.fromisoformat(received_at),
        **values,
    )


def region(name: str, base_rev: float = 1000, **values) -> dict:
    return {
        "region": name,
        "base_rev": base_rev,
        "base_orders": 10,
        "cost_factor": 1,
        "base_headcount": 5,
    } | values


def make_sale_event(
    name: str, first_week: int, last_week: int, uplift: float = 0.1
) -> dict:
    return {
        "sale_name": name,
        "first_week": first_week,
        "last_week": last_week,
        "uplift": uplift,
    }


def make_csv_line_rows(lines: list[str | None]) -> list[dict]:
    return [
        {"line_id": n, "file_name": f"desk_{n % 3}.csv", "line_text": text}
        for n, text in enumerate(lines)
    ]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(get_schema(table_name)))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's declared schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), get_schema(table_name)
    )


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Append rows to the tables in `data_dir`, writing `files` new Parquet files per table."""
    for table_name, rows in tables.items():
        path = data_dir / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        num_existing = len(list(path.iterdir()))
        for part in range(files):
            pq.write_table(
                _to_arrow_table(table_name, rows[part::files]),
                path / f"part-{num_existing + part:03}.parquet",
            )
    return str(data_dir)


# The last two names are in code point order; UTF-16 ordering would swap them.
_REGIONS = [
    "Hub",
    "hub",
    " Hub ",
    'Old "Port", East',
    "Süd 東区",
    "back\\slash",
    "Long " * 90,
    "Ｗide",
    "😀 Bay",
]
_CATEGORIES = ["Toys", "toys ", "Mats, Rugs", 'The "Best"', "Café", None]
_WEEKS = [
    1,
    2,
    3,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    12,
    13,
    14,
    15,
    16,
    19,
    20,
    21,
    22,
    24,
    25,
    26,
    27,
    28,
]
_BLANK_WEEK, _HOT_WEEK = 7, 28


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, zeros, ties, duplicates, gaps and a hot key holding a third of the rows."""
    rng = random.Random(seed)
    keys = [(week, name) for week in _WEEKS for name in _REGIONS if rng.random() < 0.85]
    ops = _with_duplicates(
        rng, [_generate_ops_row(rng, *key) for key in keys + [(_HOT_WEEK, "Hub")] * 120]
    )
    product = [
        _generate_product_row(rng, *key, category)
        for key in keys[5:]
        for category in rng.sample(_CATEGORIES, 3)
    ]
    product += [
        _generate_product_row(rng, _HOT_WEEK, "Hub", "Toys") for _ in range(300)
    ]
    product += [report(4, "Gone", category="Retired", revenue=90, orders=9, returns=1)]
    return {
        "weekly_ops": ops,
        "product_data": _with_duplicates(rng, product),
        "region_targets": _with_duplicates(rng, _generate_targets(rng)),
        "ops_updates": _with_duplicates(rng, _generate_updates(rng, keys)),
        "ops_csv_lines": make_csv_line_rows(_generate_csv_lines(rng)),
        "region_params": [
            region(name, rng.randint(7, 12) * 1000, cost_factor=rng.uniform(0.9, 1.1))
            for name in ["Hub", "Silent", *_REGIONS[3:]]
        ],
        "category_params": [
            {"category": "Toys", "weight": 3, "return_rate": 0.14},
            {"category": "Café", "weight": 1, "return_rate": 0},
            {"category": "Unsold", "weight": 4, "return_rate": 1},
            {"category": "Mats, Rugs", "weight": None, "return_rate": 0.03},
        ],
        "sale_calendar": [
            make_sale_event("opening", 1, 2),
            make_sale_event("spring", 6, 9, 0.2),
            make_sale_event("overlapping", 8, 11),
            make_sale_event("flash", 14, 14),
            make_sale_event("unfinished", 27, 90),
        ],
        **_generate_order_tables(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[-2]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _inject_nulls_and_zeros(rng: random.Random, week: int, values: dict) -> dict:
    """Randomly replace some values with null or zero. All values are null in `_BLANK_WEEK`."""
    return {
        name: (
            None
            if week == _BLANK_WEEK
            else rng.choices([value, None, 0], [88, 7, 5])[0]
        )
        for name, value in values.items()
    }


def _generate_ops_row(rng: random.Random, week: int, region_name: str) -> dict:
    revenue = rng.choice([8000, 8000, -400, *rng.sample(range(7000, 12000), 7)])
    orders = rng.choice([8, 40, 47])
    costs = [
        46 * orders,
        52 * orders,
        900 * orders,
        *[rng.randint(40, 55) * orders + 1] * 9,
    ]
    values = {measure: rng.randint(1, 600) for measure in OPS_MEASURES} | {
        "revenue": revenue,
        "budget_revenue": rng.choice([9000, 10000]),
        "cogs": int(revenue * rng.uniform(0.55, 0.66)),
        "opex": rng.randint(1500, 2400),
        "fulfillment_cost": rng.choice(costs),
        "orders": orders,
        "budget_orders": 40,
    }
    return report(week, region_name, **_inject_nulls_and_zeros(rng, week, values))


def _generate_product_row(
    rng: random.Random, week: int, region_name: str, category: str | None
) -> dict:
    revenue = rng.choice([-50, 3000, rng.randint(1, 4000)])
    values = {
        "revenue": revenue,
        "orders": rng.choice([8, 16, 40]),
        "returns": rng.randint(0, 3),
    }
    return report(
        week,
        region_name,
        category=category,
        **_inject_nulls_and_zeros(rng, week, values),
    )


def _generate_targets(rng: random.Random) -> list[dict]:
    values = {"revenue_target": 9000, "orders_target": 40, "cpo_target": 46}
    values |= {"gpm_target_pct": 38.5, "ebitda_target_pct": 15}
    keys = [
        (week, name)
        for week in range(1, 34)
        for name in [*_REGIONS[:-1], "Gone"]
        if rng.random() < 0.9
    ]
    return [
        report(week, name, **_inject_nulls_and_zeros(rng, week, values))
        for week, name in keys
    ]


def _generate_updates(rng: random.Random, keys: list[tuple[int, str]]) -> list[dict]:
    timestamps = [
        "2024-03-31 23:59:59.999999",
        "2024-04-01",
        "2024-07-22 08:00",
        "2024-07-22 08:00:00.000001",
    ]
    updated_keys = (
        rng.sample(keys, 25) + [(29, "Hub"), (30, "Stranger")] + [(9, "Hub")] * 60
    )
    update_ids = rng.sample(range(10**10, 10**10 + 999), len(updated_keys))
    rows = [
        _generate_ops_row(rng, *key)
        | update(
            update_id,
            rng.choice(timestamps),
            *key,
            note=rng.choice([None, "", "two\nlines"]),
        )
        for update_id, key in zip(update_ids, updated_keys, strict=True)
    ]
    noop_update = rows[0] | {"update_id": 1}
    return [noop_update, *rows]


def _generate_csv_lines(rng: random.Random) -> list[str | None]:
    """Generate valid CSV lines and malformed variants, corrupting one field at a time."""
    valid_fields = [
        "2",
        "2024-01-08",
        '"Old ""Port"", East"',
        "100.0",
        "",
        "-5",
        "1.25",
        "0",
        "7",
        "8",
        "9",
        "10",
        "11",
    ]
    bad_values = [
        "",
        '""',
        '"7"',
        "1e3",
        " 1",
        "-1",
        "1.",
        "1,2",
        '"1,2"',
        'a"b',
        '"',
        "9" * 19,
        "2024-02-30",
        "٣",
        "7\n",
    ]
    lines = [
        None,
        "",
        CSV_HEADER,
        ";".join(valid_fields),
        ",".join(valid_fields[:-1]),
        *[",".join(valid_fields)] * 3,
    ]
    lines += [
        ",".join([*valid_fields[:i], bad_value, *valid_fields[i + 1 :]])
        for i in range(len(valid_fields))
        for bad_value in bad_values
    ]
    return rng.sample(lines, len(lines))


def _generate_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_foreign_key(num_keys: int) -> int | None:
        """Return a foreign key that is skewed toward 0 and sometimes null or unmatched."""
        return rng.choice([0, 0, None, 999, *rng.choices(range(num_keys), k=4)])

    def generate_line_item() -> dict:
        amounts = _inject_nulls_and_zeros(
            rng, 0, {"l_extendedprice": rng.randint(1, 9999) / 4, "l_discount": 0.05}
        )
        return_flag = rng.choice(["R", "r", "N", None])
        return {
            "l_orderkey": generate_foreign_key(90) or 0,
            "l_partkey": generate_foreign_key(6),
            "l_returnflag": return_flag,
            **amounts,
        }

    order_dates = [
        datetime(1995, 1, 1, 23, 59),
        datetime(1995, 1, 2),
        datetime(1995, 3, 8),
        None,
    ]
    order_without_items = {
        "o_orderkey": 500,
        "o_custkey": 1,
        "o_orderdate": datetime(1990, 1, 1),
    }
    return {
        "lineitem": _with_duplicates(rng, [generate_line_item() for _ in range(300)]),
        "orders": [
            order_without_items,
            *[
                {
                    "o_orderkey": n,
                    "o_custkey": generate_foreign_key(9),
                    "o_orderdate": order_dates[n % 4],
                }
                for n in range(90)
            ],
        ],
        "customer": [
            {"c_custkey": n, "c_nationkey": generate_foreign_key(4)} for n in range(9)
        ],
        "nation": [{"n_nationkey": n, "n_regionkey": n} for n in range(4)],
        "region": [
            {"r_regionkey": n, "r_name": name} for n, name in enumerate(_REGIONS[:3])
        ],
        "part": [
            {"p_partkey": n, "p_type": name} for n, name in enumerate(_CATEGORIES)
        ],
    }

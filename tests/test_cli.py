import pytest

from tests.support import collect_column
from tests.tables import region, report, write_tables
from weekbook.cli import build_parser, main
from weekbook.operators.joins import UnknownKeyError
from weekbook.registry import get_queries


@pytest.fixture
def data_dir(spark, tmp_path):
    reports = [
        report(1, "A", revenue=5, fulfillment_cost=54, orders=1),
        report(1, "B", revenue=7),
    ]
    return write_tables(
        tmp_path / "in", weekly_ops=reports, product_data=[], region_params=[]
    )


def test_help_lists_all_registered_queries():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_queries())


def test_sorts_and_prints_result(data_dir, capsys):
    main(["region_revenue_ranking", data_dir, "--sort=-position", "--show", "1"])
    output = capsys.readouterr().out
    assert "|A " in output and "|B " not in output


def test_saves_result_under_query_name(data_dir, tmp_path):
    statement = "SELECT sum(revenue) AS total FROM weekly_ops"
    main(
        [
            "run_sql_report",
            data_dir,
            "--statement",
            statement,
            "--save",
            str(tmp_path),
            "--save-as",
            "csv",
        ]
    )
    assert [
        file.read_text() for file in (tmp_path / "run_sql_report").glob("*.csv")
    ] == ["total\n12.0\n"]


def test_passes_options_to_job(spark, data_dir, tmp_path):
    main(
        [
            "publish_dashboard_datasets",
            data_dir,
            "--output-dir",
            str(tmp_path),
            "--limits",
            '{"high_cost": 55}',
        ]
    )
    assert collect_column(
        spark.read.parquet(str(tmp_path / "sheet_1" / "weekly_kpi_table")), "cost_flag"
    ) == ["good"]
    with pytest.raises(UnknownKeyError):
        main(["region_parameter_lookup", data_dir, "--strict"])


def test_plan_targets_runs_without_weekly_reports(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", region_params=[region("A", 1000)])
    plan_json = '{"weekly_growth": 0.5, "budget_factor": 1}'
    main(
        [
            "plan_targets",
            data_dir,
            "--weeks",
            "2",
            "--plan",
            plan_json,
            "--save",
            str(tmp_path),
        ]
    )
    assert collect_column(
        spark.read.parquet(str(tmp_path / "plan_targets")), "revenue_target"
    ) == [1000, 1500]


def test_rejects_unknown_config_key(capsys):
    with pytest.raises(SystemExit):
        main(["weekly_close", "anywhere", "--limits", '{"hihg_cost": 55}'])
    assert "high_cost=52" in capsys.readouterr().err

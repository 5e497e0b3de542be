"""Tests for the command-line interface."""

from datetime import date

import pytest

from tillsight import cli
from tillsight.jobs import JOBS
from tillsight.plans.retraining import RetrainSettings


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main(list(map(str, args)))


def parse_cli_args(*args):
    return cli.build_parser().parse_args(args)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert "--save" in capsys.readouterr().out
    assert all(job.__name__ in parser.format_help() for job in JOBS)


def test_options_are_parsed_by_type():
    assert parse_cli_args(
        "customer_rfm", "in", "--reference-date", "2019-01-31"
    ).reference_date == date(2019, 1, 31)
    assert parse_cli_args(
        "exported_segment_sample", "in", "--chosen", "0", "3"
    ).chosen == [0, 3]
    assert (
        parse_cli_args(
            "satisfaction_model_comparison", "in", "--reviewed-only"
        ).reviewed_only
        is True
    )
    assert parse_cli_args(
        "load_source_csvs", "in", "--file-names", '{"sellers": "s.csv"}'
    ).file_names == {"sellers": "s.csv"}
    assert parse_cli_args(
        "retrain_models", "in", "--settings", '{"test_share": 0.3}'
    ).settings == RetrainSettings(0.3)
    assert parse_cli_args("order_master", "in", "--conf", "a=b=c").conf == [
        ("a", "b=c")
    ]


def test_invalid_setting_prints_validation_error(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("retrain_models", "in", "--settings", '{"forest_trees": 5}')
    assert "forest_trees must be from 50 to 300" in capsys.readouterr().err


def test_missing_table_error_includes_file_name(run, tmp_path, reports):
    assert run("order_status_counts", tmp_path) == 1
    assert "shop_orders.parquet" in reports.text


def test_result_is_shown_or_saved_but_never_overwritten(
    run, spark, odd_dir, tmp_path, capsys, reports
):
    assert run("order_status_counts", odd_dir) == 0
    assert "cancelled" in capsys.readouterr().out

    args = (
        "customer_rfm",
        odd_dir,
        "--reference-date",
        "2018-10-21",
        "--save",
        tmp_path / "rfm",
    )
    assert run(*args) == 0
    assert (
        spark.read.parquet(str(tmp_path / "rfm"))
        .filter("customer_unique_id = 'bruno'")
        .first()
        .recency
        == 1
    )
    assert run(*args) == 1
    assert "already exists" in reports.text

"""Test that the CLI exposes every job and forwards its options."""

import pytest

from tallystick import cli
from tests.support import read_parquet_rows


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_forwards_options_to_report(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "top_customers",
            "--input",
            awkward_dir,
            "--places",
            "2",
            "--save-result",
            str(tmp_path),
        ]
    )
    assert {row["place"] for row in read_parquet_rows(tmp_path)} == {1, 2}


def test_service_writes_to_output_directory(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "order_validator_job",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert {
        row["validation_status"]
        for row in read_parquet_rows(tmp_path / "approved.trade_orders")
    } == {"APPROVED"}
    assert "out_topic" in capsys.readouterr().out

"""End-to-end CLI tests."""

import json

import pytest

from quintal import cli
from quintal.outputs import Output
from quintal.sources import tables
from tests.support import assert_matches_sql


@pytest.fixture
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_cli_lists_and_runs_queries_and_saves_results(
    spark, small_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert "season_prices" in capsys.readouterr().out
    assert cli.main(["query", "season_prices", small_dir, f"--output={tmp_path}"]) == 0
    assert "Kharif" in capsys.readouterr().out
    saved_df = Output(spark, str(tmp_path)).read("season_prices")
    assert_matches_sql(saved_df, small_dir, "season_prices")


def test_missing_table_is_reported_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["query", "analysis_exports", str(tmp_path)]) == 1
    assert "There is no table at" in capsys.readouterr().err

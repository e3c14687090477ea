"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import assert_results_equal
from tillwise.cli import main
from tillwise.operators.offers import RewardLimits
from tillwise.plans import discover_jobs, offers
from tillwise.sources.scratch import get_checkpoint_root


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "rewards")
    options = [
        "--limits-churn",
        "4",
        "--limits-margin-share",
        "7",
        "--save",
        output_path,
    ]
    main(["reward_group", awkward_dir, *options])
    expected_df = offers.reward_group(spark, awkward_dir, limits=RewardLimits(4, 50, 7))
    assert_results_equal(spark.read.parquet(output_path), expected_df)


def test_prints_results_and_cleans_up_scratch_dirs(spark, awkward_dir, capsys):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_root.glob("tillwise-*"))
    main(["price_history", awkward_dir])
    assert "valid_from" in capsys.readouterr().out
    assert set(checkpoint_root.glob("tillwise-*")) == existing_dirs


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["check_offer_period", "--method", "2"], "goes with method 1"),
        (["export_table", "--table", "tills"], "unknown table"),
        (["load_dataset", "--delivery-dir", "inbox"], "no data folder"),
    ],
)
def test_invalid_arguments_are_reported_as_usage_errors(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        main([*arguments, str(tmp_path / "absent")])
    assert message in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in discover_jobs())

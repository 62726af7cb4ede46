"""Tests for the command-line interface."""

import pytest

from keepbook import cli
from tests.comparing import assert_same_rows, records, run_named_query


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job_name in cli.discover_jobs():
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_result_is_printed_or_saved_as_parquet(spark, tiny_dir, tmp_path, capsys):
    cli.main(["risk_bands", tiny_dir])
    assert "Critical" in capsys.readouterr().out
    cli.main(["risk_bands", tiny_dir, "--save", str(tmp_path / "bands")])
    saved_rows = records(spark.read.parquet(str(tmp_path / "bands")))
    assert_same_rows(saved_rows, run_named_query(tiny_dir, "risk_bands"))


def test_action_list_page_filters_sorts_and_paginates(spark, small_dir, tmp_path):
    options = "--segment SMB --search a --sort mrr --offset 2 --limit 3 --save".split()
    cli.main(["action_list_page", small_dir, *options, str(tmp_path / "page")])
    at_risk = sorted(
        run_named_query(small_dir, "action_list"),
        key=lambda r: (-r["mrr"], r["customer_id"]),
    )
    matches = [
        r for r in at_risk if r["segment"] == "SMB" and "a" in r["company_name"].lower()
    ]
    page = spark.read.parquet(str(tmp_path / "page")).collect()
    assert sorted(row[:3] for row in page) == [
        (rank, len(matches), matches[rank - 1]["customer_id"]) for rank in (3, 4, 5)
    ]


def test_account_record_prints_account_or_exits_if_unscored(spark, tiny_dir, capsys):
    account = run_named_query(tiny_dir, "action_list")[0]
    cli.main(["account_record", tiny_dir, str(account["customer_id"])])
    assert str(account["revenue_at_risk"]) in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Account 7 is not scored"):
        cli.main(["account_record", tiny_dir, "7"])

"""Tests for the command-line interface."""

from __future__ import annotations

import csv
from datetime import date, timedelta

import pytest

from brandledger import cli
from brandledger.jobs import JOBS
from tests.support import make_plan_row, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(JOBS)


def test_run_applies_settings_and_exports_csv(tmp_path):
    partners = ['Acme "Pro"', ' The "odd", one']
    plans = [
        make_plan_row(name, label, 5)
        for name in partners
        for label in ("2026-03", "2030-03")
    ]
    data_dir = write_tables(tmp_path / "feed", finance_plans=plans)
    (tmp_path / "settings.toml").write_text('brand_rules = ["Acme"]')
    options = ["--as-of", "2030-02-13", "--settings", str(tmp_path / "settings.toml")]
    export_options = ["--export", str(tmp_path / "export"), "--format", "csv"]
    cli.main(["run", "monthly_plan", "--input", data_dir, *options, *export_options])
    (part_file,) = (tmp_path / "export").glob("*.csv")
    rows = list(csv.DictReader(part_file.read_text().splitlines()))
    actual = sorted((row["catalog_brand"], row["month_start"]) for row in rows)
    assert actual == [(partners[1], "2030-03-01"), ("Acme", "2030-03-01")]


def test_as_of_date_defaults_to_today(tmp_path, capsys):
    future_month = (date.today() + timedelta(days=45)).replace(day=1)
    data_dir = write_tables(
        tmp_path, finance_plans=[make_plan_row("Acme", str(future_month), 5)]
    )
    cli.main(["run", "monthly_plan", "--input", data_dir])
    assert str(future_month) in capsys.readouterr().out


def test_run_passes_option_to_job(tmp_path, capsys):
    order_items = [{"order_id": n, "created_at": "2026-01-05"} for n in range(9)]
    data_dir = write_tables(tmp_path, order_items=order_items)
    cli.main(
        [
            "run",
            "sample_order_items_for_audit",
            "--input",
            data_dir,
            "--option",
            "size=2",
        ]
    )
    assert capsys.readouterr().out.count("\n|2026-01-05") == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["publish_reports"], "needs an --output folder"),
        (["sales_cube", "--output", "somewhere"], "takes no --output folder"),
        (
            ["top_listing_movers", "--option", "size=3"],
            "no option size; it takes ['count']",
        ),
        (["sales_cube", "--settings", "absent.toml"], "absent.toml"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--input", "anywhere"])
    assert complaint in capsys.readouterr().err

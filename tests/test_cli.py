"""Test that the CLI dispatches to each job with the correct arguments."""

from __future__ import annotations

import pytest

from kiosklens.cli import main
from kiosklens.queries.warehouse import DAILY_ETL_RUN_SQL
from kiosklens.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run(spark, awkward_tables, tmp_path, capsys):
    def run_command(line):
        main([arg.format(tables=awkward_tables, tmp=tmp_path) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


def test_daily_job_loads_from_landing_zone(spark, run, awkward_tables, tmp_path):
    run("land --tables {tables} --zone {tmp}/zone")
    stdout = run(
        "daily --zone {tmp}/zone --run-date 2024-11-10 --lag-days 2"
        " --warehouse {tmp}/warehouse --output {tmp}/runs"
    )
    assert "2024-11-08" in stdout
    sessions_df = Warehouse(spark, f"{tmp_path}/warehouse").sessions()
    assert_same_rows(sessions_df, run_sql(awkward_tables, DAILY_ETL_RUN_SQL))


def test_open_ended_backfill_skips_loaded_days(run):
    # Paid sessions start on each of 15, 16, 17 and 18 November.
    line = "backfill --tables {tables} --store {tmp} --start 2024-11-15"
    assert [run(line), run(line)] == ["days loaded: 4\n", "days loaded: 0\n"]


def test_first_refresh_inserts_every_date(run):
    stdout = run("refresh --tables {tables} --store {tmp}")
    assert "inserted" in stdout and "kept" not in stdout


def test_point_in_time_lookup_reads_recorded_history(run):
    run("record-history --tables {tables} --store {tmp}")
    before, after = (
        run(f"state-at --store {{tmp}} --instant {y}-01-01") for y in (2020, 2030)
    )
    assert "Result" in after and "Result" not in before


def test_query_writes_result_to_parquet(spark, run, tmp_path):
    run("query --name sales_summary --tables {tables} --output {tmp}/sales")
    assert "total_discount" in spark.read.parquet(f"{tmp_path}/sales").columns


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("star --start 2024-11-04 --end 2024-11-17 --output {tmp}", "dim_sessions"),
        ("backtest --output {tmp}", "errors"),
        (
            "select-model --weeks 2024-11-11 --candidates 3:1 2:5 --output {tmp}",
            "model",
        ),
        ("backfill-weekly --mondays 2024-11-11 --store {tmp}", "run_date=2024-11-11"),
        ("upsert --landed-since 2024-11-08 --store {tmp}", "warehouse"),
        ("extract-pulls --output {tmp}", "images"),
        ("load-pulls --warehouse {tmp}/shared --output {tmp}", "shared"),
        ("load-files --warehouse {tmp}/shared --output {tmp}", "shared"),
        ("envelopes --step weekly --output {tmp}", "metrics"),
        ("check-feeds --output {tmp}", "images/quarantine"),
        ("check-responses --output {tmp}/unusable", "unusable"),
        ("check-lines --output {tmp}/refused", "refused"),
    ],
)
def test_commands_write_to_specified_path(run, tmp_path, line, written):
    run(line + " --tables {tables}")
    assert list((tmp_path / written).rglob("part-*"))


@pytest.mark.parametrize(
    "line", ["", "daily --output x", "weekly --output x", "query --name x"]
)
def test_rejects_incomplete_commands(run, line):
    with pytest.raises(SystemExit):
        run(line)

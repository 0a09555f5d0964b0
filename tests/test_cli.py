"""Tests for the command-line interface. All CSV records are synthetic."""

import pytest

from martwright import cli
from martwright.registry import all_jobs
from tests.shop import change, order, rows, write_sources


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr(cli, "create_session", lambda master, options: spark)

    def run_command(*args: object) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_job_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == sorted(
        all_jobs()
    )


def test_run_accepts_parameters_and_writes_output(spark, run, awkward, tmp_path):
    output = tmp_path / "result"
    run(
        "run",
        "top_customers_by_region",
        "--source",
        awkward,
        "--set=top=1",
        "--output",
        output,
    )
    assert set(rows(spark.read.parquet(str(output)), "region_rank")) == {(1,)}


def test_run_rejects_unknown_parameter(run, awkward, capsys):
    with pytest.raises(SystemExit):
        run("run", "customers_as_of", "--source", awkward, "--set=week=3")
    assert "takes ['day']" in capsys.readouterr().err


def test_build_csv_creates_queryable_warehouse(run, tmp_path, warehouse_dir):
    records = {
        "raw_customers": "C1,Ann@example.com,Ann,2024-01-01,North,search",
        "raw_tier_history": "C1,Gold,2024-01-01",
        "raw_orders": "O1,ann@example.com,2025-03-08T12:00:00,12.50,0,12.50,web,completed",
    }
    csv_dir = tmp_path / "exports"
    csv_dir.mkdir()
    for table, record in records.items():
        (csv_dir / f"{table}.csv").write_text(f"header\n{record}\n")

    assert (
        run("build-csv", "--source", csv_dir, "--warehouse", warehouse_dir).count(
            "true"
        )
        == 6
    )
    query = "SELECT region || ': ' || net_revenue FROM marts.agg_revenue_daily"
    assert "North: 12.5" in run("sql", query, "--warehouse", warehouse_dir)
    assert warehouse_dir not in run("compact", "--warehouse", warehouse_dir)


def test_watch_csv_loads_each_file_exactly_once(spark, run, tmp_path, warehouse_dir):
    watch_dir = tmp_path / "watched"
    watch_dir.mkdir()
    for file_no in (1, 2):
        (watch_dir / f"{file_no}.csv").write_text(
            f"header\nE{file_no},b,,search,,,/\ncut,short\n"
        )
        run("watch-csv", "--source", watch_dir, "--warehouse", warehouse_dir)
    assert rows(spark.table("live.raw_web_events"), "event_id") == [("E1",), ("E2",)]
    assert (
        rows(spark.table("quarantine.event_lines"), "line_text") == [("cut,short",)] * 2
    )


def test_load_apply_changes_and_build_run_as_separate_commands(
    run, tmp_path, warehouse_dir
):
    source = write_sources(
        tmp_path / "source",
        raw_orders=[order("O1", "ann@example.com")],
        cdc_orders=[
            change(n, "insert", order(f"O{n}", "ann@example.com")) for n in (2, 900)
        ],
    )
    path_args = "--source", source, "--warehouse", warehouse_dir
    run("load-parquet", *path_args)
    run("apply-changes", *path_args, "--before", "2026-05-02")
    stdout = run(
        "run", "fct_orders", "--source", warehouse_dir, "--warehouse", warehouse_dir
    )
    assert "O2" in stdout and "O900" not in stdout

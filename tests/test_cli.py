"""Tests for the CLI, from argument parsing to output tables."""

import inspect
import uuid
from unittest.mock import create_autospec

import pytest

from dutyfree import cli
from dutyfree.cli import commands
from dutyfree.cli.options import OPTIONS
from dutyfree.schemas import PAGE_REQUEST
from tests.compare import assert_same_rows
from tests.records import (
    DAY,
    NOON,
    day,
    make_flight_line,
    visit,
    write_daily_file,
    write_parquet,
)


@pytest.fixture
def database():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, database, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(name, *args, **options):
        if "warehouse" in commands.COMMANDS[name][1]:
            options |= {"warehouse": tmp_path / "warehouse", "database": database}
        cli.main(
            [
                name,
                *args,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )

    return run_command


def test_pipeline_aggregates_page_requests_into_daily_counts(
    spark, run, database, tmp_path
):
    topic = tmp_path / "topic"
    archive = tmp_path / "archive"
    uris = ["/city/list/hats/", "/city/list/hats/", "/products/men/bags/cart.jsp?pid=4"]
    write_parquet(
        tmp_path / "log.parquet",
        [visit(request_id=1, uri=uri) for uri in uris],
        PAGE_REQUEST,
    )
    run("publish-visits", files=tmp_path / "log.parquet", topic=topic)
    run(
        "stream-archive",
        topic=topic,
        archive=archive,
        checkpoint=tmp_path / "checkpoint",
        trigger="available-now",
    )
    run("rollup-visits", archive=archive, snapshots=tmp_path / "snapshots")
    assert_same_rows(
        spark.table(f"{database}.daily_browse_visits"),
        [("hats", "North", "city", 2, NOON.date())],
    )


def test_invalid_file_fails_load_and_check_reports_line_number(
    spark, run, database, tmp_path
):
    write_daily_file(tmp_path / "files", DAY, [make_flight_line()])
    write_daily_file(
        tmp_path / "files",
        day(1),
        [make_flight_line(), "", make_flight_line(id="seven")],
    )
    with pytest.raises(SystemExit, match=str(day(1))):
        run("load-flights", files=tmp_path / "files")
    run("check-flights", files=tmp_path / "files", dates=day(1))
    assert spark.table(f"{database}.flight_delays").count() == 1
    assert_same_rows(
        spark.table(f"{database}.quarantined_lines").select("line_id", "field_name"),
        [(3, "id")],
    )


def test_custom_sql_supports_nested_views(spark, run, odd_dir, tmp_path):
    view_args = [
        "--view=hub=SELECT * FROM flights WHERE source_airport = 'HUB'",
        "--view=codes=SELECT source_airport FROM hub",
    ]
    run(
        "sql",
        "SELECT DISTINCT * FROM codes",
        *view_args,
        data=odd_dir,
        output=tmp_path / "result",
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [("HUB",)])


def test_named_query_prints_results(run, odd_dir, capsys):
    run("query", "delay_by_airline", data=odd_dir)
    assert "avg_arrival_delay" in capsys.readouterr().out


COMMANDS_TESTED_END_TO_END = {"publish-visits", "load-flights", "sql", "query"}


@pytest.mark.parametrize(
    "name",
    sorted(set(commands.COMMANDS) - COMMANDS_TESTED_END_TO_END - {"query-source"}),
)
def test_command_arguments_match_job_signature(
    run, odd_dir, tmp_path, monkeypatch, name
):
    for _, module in inspect.getmembers(commands, inspect.ismodule):
        for job_name, job in inspect.getmembers(module, inspect.isfunction):
            monkeypatch.setattr(module, job_name, create_autospec(job))
    for job_name in ("daily_delay_job", "stream_console_sink"):
        monkeypatch.setattr(
            commands, job_name, create_autospec(getattr(commands, job_name))
        )
    write_daily_file(tmp_path / "files", DAY, [make_flight_line()])

    flags = {
        flag[2:]: spec
        for group in commands.COMMANDS[name][1]
        for flag, spec in OPTIONS[group].items()
    }
    overrides = {
        "source": odd_dir,
        "check-column": "id",
        "last-value": 10**9,
        "first-day": DAY,
        "last-day": DAY,
    }
    overrides["day"] = DAY
    options = {
        flag: overrides.get(flag, tmp_path / flag)
        for flag, spec in flags.items()
        if spec.get("required")
    }
    if name == "dedup-flights":
        options["table"] = f"parquet.`{odd_dir}/flights.parquet`"
    run(name, **options)

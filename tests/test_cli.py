"""Test the CLI using the shared test Spark session."""

import os
import signal
from threading import Timer

import pytest

from skytally.cli.commands import COMMANDS
from skytally.cli.live import RESULTS
from skytally.cli.main import main
from skytally.jobs.dashboard import Dashboard
from tests.support import NOON, make_event, make_flight, make_message, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory of small test tables."""
    write_tables(
        tmp_path,
        flights=[make_flight(1), make_flight(2)],
        flight_events=[make_event(1, flight_id="QA3")],
        flight_messages=[make_message(1, flight_id="QA4"), make_message(2, value=None)],
        flight_entries=[make_flight(5) | {"entry_id": 1, "entered_at": NOON}],
        flight_removals=[{"flight_id": "QA2"}],
        flight_lookups=[{"flight_id": "QA3", "requested_at": NOON}],
    )
    return lambda line, *extra_args: main(
        [*line.replace("@", f"{tmp_path}/").split(), *extra_args], spark
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"skytally {command}" in capsys.readouterr().out


def test_table_lifecycle_end_to_end(spark, tmp_path, run, capsys):
    run("load --flights @flights.parquet --table @t")
    run("publish --events @flight_events.parquet --topic @flight_messages.parquet")
    run(
        "ingest --topic @flight_messages.parquet --table @t --progress @p --dashboard @d --once"
    )
    assert Dashboard(spark, f"{tmp_path}/d").headline().first().total_flights == 4
    run("panels --dashboard @d")
    run("merge --events @flight_events.parquet --table @t --dry-run")
    run("insert --entries @flight_entries.parquet --table @t")
    run("correct --entries @flight_entries.parquet --table @t")
    run("delete --removals @flight_removals.parquet --table @t")
    run("repair --table @t")
    run("maintenance --table @t --log @log --as-of 2025-03-04")
    run("health --topic @flight_messages.parquet --table @t --log @health")
    run(
        "sql --table @t --statement",
        "SELECT array_sort(collect_list(flight_id)) FROM flights",
    )
    stdout = capsys.readouterr().out
    assert "top_delayed_airports" in stdout and "erased" in stdout
    for text in (
        "INSERTED",
        "Quill Air: 22.0 min",
        "Health check OK",
        "[QA1, QA3, QA4, QA5]",
    ):
        assert text in stdout
    with pytest.raises(SystemExit, match="exists already"):
        run("load --flights @flights.parquet --table @t")


@pytest.mark.parametrize(
    "line",
    [
        "query --name kpi_summary --data @ --output @out",
        "dashboard --table @t --dashboard @out",
        "rebuild --events @flight_events.parquet --table @out",
        "archive --events @flight_events.parquet --output @out",
        "quarantine --topic @flight_messages.parquet --output @out",
        "backfill --events @flight_events.parquet --log @out --first 2025-03-04 --last 2025-03-05",
        "expire --table @t --output @out --before 2025-04-01",
        "recover --quarantine @flight_messages.parquet --carriers @carriers.parquet --output @out",
        "lookup --lookups @flight_lookups.parquet --table @t --output @out",
        "ingest --topic @flight_messages.parquet --table @new --progress @p --ledger @out --once",
        "relay --events @flight_events.parquet --topic @out --progress @p --once",
        "consume --topic @flight_messages.parquet --output @out --progress @p --once",
        "trend STREAM",
        "sliding STREAM --late-events @late",
        "resends STREAM",
        "alerts STREAM --table @t",
        "ranking STREAM --table @t",
        "trips STREAM",
        "sessions STREAM",
        "silences STREAM",
        "watched STREAM --lookups @flight_lookups.parquet",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_to_output_path(tmp_path, run, line):
    if "@t" in line:
        run("load --flights @flights.parquet --table @t")
    stream_args = "--events @flight_events.parquet --output @out --progress @p --once"
    run(line.replace("STREAM", stream_args))
    assert list((tmp_path / "out").rglob("*.parquet"))
    if (command := line.split()[0]) in RESULTS:
        run(f"result --kind {command} --folder @out --output @copy")
        assert (tmp_path / "copy" / "_SUCCESS").exists()


def test_trained_model_scores_stream(spark, tmp_path, run):
    run("train --events @flight_events.parquet --cutoff 2025-03-04 --model @model")
    run(
        "risks --events @flight_events.parquet --model @model --output @out --progress @p --once"
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().risk == 0


def test_named_query_accepts_time_overrides(run, capsys):
    run("query --name delay_trend --data @ --times as_of=2025-03-03T13:00")
    assert "2025-03-03 12:30:00" in capsys.readouterr().out


def test_sigterm_stops_active_stream(spark, run):
    Timer(2, os.kill, (os.getpid(), signal.SIGTERM)).start()
    run("ingest --topic @flight_messages.parquet --table @t --progress @p --every 0.2")
    assert not spark.streams.active

"""Helpers for building small tables and comparing results. All test flights are synthetic."""

import json
import math
import os
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.operators.events import parse_messages
from skytally.operators.state import reduce_changes, message_changes
from skytally.schema import MUTABLE_COLUMNS, EVENT_FIELDS, PAYLOAD_NAMES
from skytally.sources.datasets import SCHEMAS

NOON = datetime(2025, 3, 3, 12)

_file_numbers = count()


def minutes(number):
    return timedelta(minutes=number)


def make_event(seq=1, **overrides):
    """Build a self-consistent flight event with a default delay of 22 minutes."""
    return {
        "event_seq": seq,
        "flight_id": "QA1",
        "flight_number": "QA1",
        "airline": "Quill Air",
        "origin": "AAA",
        "destination": "BBB",
        "airport": "AAA",
        "scheduled_departure": NOON,
        "actual_departure": NOON + minutes(22),
        "scheduled_arrival": NOON + minutes(120),
        "actual_arrival": NOON + minutes(142),
        "status": "DELAYED",
        "delay_minutes": 22,
        "weather_condition": "Mist",
        "event_timestamp": NOON + minutes(30),
        "received_at": NOON + minutes(30 + seq),
    } | overrides


def make_flight(number=1, **overrides):
    """Build a record for the flights table."""
    event_fields = {name: make_event()[name] for name in EVENT_FIELDS}
    table_fields = {
        "id": number,
        "delay_category": "MODERATE_DELAY",
        "created_at": NOON,
    }
    return (
        event_fields
        | table_fields
        | {"flight_id": f"QA{number}", "flight_number": f"QA{number}"}
        | overrides
    )


def make_payload(fields):
    body = {PAYLOAD_NAMES[name]: fields[name] for name in EVENT_FIELDS}
    return json.dumps(body, default=datetime.isoformat).encode()


def make_message(offset=1, partition=0, value=..., **overrides):
    """Build a message whose payload is ``make_event(**overrides)``, or the raw ``value`` if given."""
    fields = make_event(**overrides)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_key": fields["flight_id"],
        "msg_value": make_payload(fields) if value is ... else value,
        "ingest_time": NOON + minutes(offset),
    }


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, records):
    """Create a DataFrame from records using the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def make_changes_df(spark, *messages):
    """Return the rows the ingest job would upsert for one batch of messages."""
    return reduce_changes(
        message_changes(parse_messages(make_df(spark, "flight_messages", messages)))
    )


def add_file(folder, table_name, records):
    """Write a Parquet file to ``folder`` with a later mtime than any previously added file."""
    file_number = next(_file_numbers)
    path = Path(folder) / f"part-{file_number:05d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, records), path)
    os.utime(path, (1_700_000_000 + file_number,) * 2)
    return str(folder)


def write_tables(folder, files=1, **tables):
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        for index in range(files):
            add_file(
                Path(folder) / f"{name}.parquet",
                name,
                tables.get(name, [])[index::files],
            )
    return str(folder)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(statement))


def to_records(result):
    """Return the rows of a DataFrame or an Arrow table as dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(result, *key_cols):
    rows = to_records(result)
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} repeats"
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order, comparing floats to nine significant digits."""

    def sort_key(row):
        return repr(
            [None if isinstance(v, float) else v for _, v in sorted(row.items())]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(actual_row[name], value, abs_tol=1e-12), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def assert_matches_sql(result, data_dir, statement):
    """Assert that columns, types and rows match the SQL. If the SQL omits ``id``, it must be unique."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    if "id" in actual.column_names and "id" not in expected.column_names:
        ids = actual["id"].drop_null().to_pylist()
        assert len(ids) == len(set(ids)) == len(actual["created_at"].drop_null())
        actual = actual.drop_columns("id")
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_records(actual), to_records(expected))


def reference_upsert(existing_rows, changes):
    """Upsert ``changes`` by flight ID using plain dicts, as a reference implementation."""
    table = {row["flight_id"]: dict(row) for row in existing_rows}
    for change in changes:
        row = table.setdefault(change["flight_id"], dict(change))
        row.update({name: change[name] for name in MUTABLE_COLUMNS})
    return table


def get_physical_plan(result, capsys):
    result.explain("formatted")
    return capsys.readouterr().out

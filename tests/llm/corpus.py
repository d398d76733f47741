"""Small corpora and helpers for testing the text operators. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, to_records

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc_key row salt words spans kept stratum fingerprint component block host rule".split()

_SYLLABLES = "ka lo mi tra ve su né or din ß Qu 七".split()


def generate_words(seed, length):
    """Generate random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(length)
    ]


def generate_text(seed, length):
    return " ".join(generate_words(seed, length))


def replace_words(words, *positions):
    """Join the words into a string, replacing those at ``positions``."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(words)
    )


def edge_case_documents():
    """Return (doc_id, text) rows with nulls, blanks, duplicates, unusual characters and long text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\v\f "),
        (9003, "one"),
        (None, generate_text("no id", 70)),
        (None, None),
        (9004, generate_text("twice", 70)),
        (9004, generate_text("twice", 70)),
        (9004, generate_text("same id", 70)),
        (
            -(2**63),
            "İstanbul ΟΔΟΣ \u212a \x00 a\x1cb\x85c\xa0 d e \U0001f6eb it's  'LL\n\n x \r\n",
        ),
        (2**63 - 1, generate_text("long", 30_000)),
    ]


def table(spark, schema, rows, partitions=3):
    """Build a DataFrame with extra columns named after the operators' internal columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(arrow_table, schema).repartition(partitions)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def make_documents_df(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def row_counts(result, *columns):
    """Return the rows as a multiset of tuples, converting nested lists and structs to tuples."""

    def to_hashable(value):
        if isinstance(value, dict):
            value = list(value.values())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    return Counter(
        map(to_hashable, to_records(result.select(*columns or result.columns)))
    )


def get_executed_plan(df, capsys):
    """Return the final adaptive execution plan. ``df`` must already have been collected."""
    df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan
    return plan.partition("== Initial Plan ==")[0]


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def brute_force_components(num_nodes, is_linked):
    """Return each node's connected component, found by checking all pairs."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def assert_matches_sql(result, statement, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = pa.table(connection.sql(statement))
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(to_records(actual), to_records(expected))

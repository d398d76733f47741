"""Run a text query on a data directory: ``python -m skytally.llm NAME DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skytally.llm import queries
from skytally.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.deduplicate_substrings,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.url_verdicts,
    queries.bpe_round_trip,
    queries.token_file_index,
    queries.format_conversations,
    queries.archive_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="skytally.llm", description="Text preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data", help="folder that holds the tables as NAME.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(f"skytally {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Hourly health check that the ingestion source and sink are both readable."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import timestamp_lit, utc_now
from skytally.sources.logs import append_run
from skytally.sources.topics import Topic


def report_health(
    topic: Topic, flights: DataFrame, report_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Append a timestamped status entry to ``report_path`` and return it.

    If the topic or the table cannot be read, the error propagates and nothing is written.
    """
    as_of = as_of or utc_now()
    spark = flights.sparkSession
    topic.check(spark)
    row_count = flights.count()
    line = f"[{as_of.isoformat()}] Health check OK: messages readable, {row_count} flights stored"
    entry = spark.range(1, numPartitions=1).select(
        timestamp_lit(as_of).alias("as_of"),
        F.lit(row_count).cast("long").alias("row_count"),
        F.lit(line).alias("line"),
    )
    return append_run(entry, report_path)

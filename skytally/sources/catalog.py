"""Register stored tables as Spark catalog views for SQL users and tools without this library."""

import re
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skytally.sources.files import Folder


def register_parquet_view(
    spark: SparkSession,
    name: str,
    root: Folder,
    subdirs: Collection[str],
    schema: StructType,
) -> None:
    """Create or update the view ``name`` over the Parquet files in ``subdirs`` of ``root``.

    Unlike a table's file listing, a view is never cached, so every session that shares the catalog
    sees the new files on its next query.
    """
    if subdirs:
        pattern = f"{root.absolute()}/{{{','.join(subdirs)}}}".replace("`", "``")
        create_or_alter_view(
            spark, name, f"SELECT {', '.join(schema.names)} FROM parquet.`{pattern}`"
        )
    else:
        null_columns = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
        )
        create_or_alter_view(
            spark, name, f"SELECT {', '.join(null_columns)} WHERE false"
        )


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter an existing one atomically so it stays available to readers."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )

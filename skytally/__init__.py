"""Flight punctuality on Spark: ingest status events, maintain current state and build reports."""

__version__ = "0.1.0"

"""Headline metrics, split into additive sums and ratios computed after aggregation."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.delays import is_cancelled, is_delayed, is_on_time, is_operated

HEADLINE_COUNTS = (
    "total_flights",
    "delayed_flights",
    "cancelled_flights",
    "on_time_flights",
)
HEADLINE_SUMS = (*HEADLINE_COUNTS, "delay_sum")
HEADLINE_FIGURES = (*HEADLINE_COUNTS, "on_time_pct", "avg_delay")


def round_one_decimal(value: Column) -> Column:
    """Round to one decimal place, with ties rounded away from zero."""
    return F.round(value, 1)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def percentage_where(condition: Column) -> Column:
    """Return an aggregate for the percentage of a group's rows that satisfy ``condition``."""
    return percentage(F.count_if(condition), F.count("*"))


def operated_delay() -> Column:
    """Return the delay for operated flights, and null for cancelled ones so aggregates skip it."""
    return F.when(is_operated(), F.col("delay_minutes"))


@cache
def headline_sums(weight: str | None = None) -> tuple[Column, ...]:
    """Build the ``HEADLINE_SUMS`` aggregates. A -1 in the ``weight`` column retracts a flight."""
    row_weight = (F.lit(1) if weight is None else F.col(weight)).cast("long")
    terms = (
        row_weight,
        F.when(is_delayed(), row_weight),
        F.when(is_cancelled(), row_weight),
        F.when(is_on_time(), row_weight),
        row_weight * operated_delay(),
    )
    sums = (F.coalesce(F.sum(term), F.lit(0)) for term in terms)
    return tuple(total.alias(name) for name, total in zip(HEADLINE_SUMS, sums))


@cache
def headline_figures() -> tuple[Column, ...]:
    """Derive the ``HEADLINE_FIGURES`` columns from the ``HEADLINE_SUMS`` columns.

    Cancelled flights lower the on-time percentage but are excluded from the mean delay.
    """
    total_count = F.col("total_flights")
    operated_count = total_count - F.col("cancelled_flights")
    return (
        *map(F.col, HEADLINE_COUNTS),
        round_one_decimal(percentage(F.col("on_time_flights"), total_count)).alias(
            "on_time_pct"
        ),
        round_one_decimal(F.try_divide(F.col("delay_sum"), operated_count)).alias(
            "avg_delay"
        ),
    )

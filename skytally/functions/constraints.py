"""Event validation rules and the additional constraints of the flights table.

Parquet enforces neither NOT NULL nor length limits, so every writer applies these checks.
"""

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.schema import (
    EVENT_FIELDS,
    LENGTH_LIMITS,
    NOT_NULL_FIELDS,
    PAYLOAD_NAMES,
    REQUIRED_FIELDS,
)

MALFORMED = "MALFORMED"
MISSING_FIELD = "MISSING_FIELD"
NULL_NOT_ALLOWED = "NULL_NOT_ALLOWED"
TOO_LONG = "TOO_LONG"


@cache
def is_valid() -> Column:
    """Check that an event has all required fields. An empty string counts as present."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in REQUIRED_FIELDS))


@cache
def fits_table() -> Column:
    """Check that an event satisfies all flights table constraints. Never null."""
    return ~reduce(
        operator.or_, (is_violated for _, _, is_violated in _constraint_checks())
    )


def is_category_storable() -> Column:
    """Check that a manually entered delay category is non-null and within the length limit."""
    return F.col("delay_category").isNotNull() & ~exceeds_max_length("delay_category")


def exceeds_max_length(col_name: str) -> Column:
    """Check whether a string exceeds its column's length limit, in code points. Never null."""
    return F.col(col_name).isNotNull() & (F.length(col_name) > LENGTH_LIMITS[col_name])


@cache
def refusal() -> Column:
    """Return a parsed message's first validation error (``reason``, ``bad_field``), or null."""

    def build_error(reason: str, field_name: str | None) -> Column:
        bad_field = F.lit(field_name).cast("string")
        return F.struct(F.lit(reason).alias("reason"), bad_field.alias("bad_field"))

    first_error = F.when(~F.col("well_formed"), build_error(MALFORMED, None))
    for reason, name, is_violated in _constraint_checks():
        first_error = first_error.when(
            is_violated, build_error(reason, PAYLOAD_NAMES[name])
        )
    return first_error


def _constraint_checks() -> list[tuple[str, str, Column]]:
    """Return each constraint as (reason, field, violation condition), in reporting order."""
    return [
        *((MISSING_FIELD, name, F.col(name).isNull()) for name in REQUIRED_FIELDS),
        *((NULL_NOT_ALLOWED, name, F.col(name).isNull()) for name in NOT_NULL_FIELDS),
        *(
            (TOO_LONG, name, exceeds_max_length(name))
            for name in EVENT_FIELDS
            if name in LENGTH_LIMITS
        ),
    ]

"""Flight status predicates and delay classification. All string comparisons are exact."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses and delay categories.
CANCELLED = "CANCELLED"
DELAYED = "DELAYED"
ON_TIME = "ON_TIME"
MINOR_DELAY = "MINOR_DELAY"
MODERATE_DELAY = "MODERATE_DELAY"
MAJOR_DELAY = "MAJOR_DELAY"
UNKNOWN = "UNKNOWN"

DELAY_CATEGORIES = (MINOR_DELAY, MODERATE_DELAY, MAJOR_DELAY)
DISRUPTED_CATEGORIES = (MAJOR_DELAY, CANCELLED)

# Inclusive upper bounds for minor and moderate delays, in minutes.
DELAY_BOUNDS = (15, 30)


def is_cancelled() -> Column:
    """Check whether the status is exactly ``CANCELLED``."""
    return F.col("status") == CANCELLED


def is_operated() -> Column:
    """Check whether the status is not ``CANCELLED``; only these flights count in a mean delay."""
    return F.col("status") != CANCELLED


def has_flown() -> Column:
    """Check whether an operated flight has actual times, with departure before arrival."""
    return is_operated() & (F.col("actual_departure") < F.col("actual_arrival"))


def is_delayed() -> Column:
    """Check whether the category is a minor, moderate or major delay, regardless of status."""
    return F.col("delay_category").isin(*DELAY_CATEGORIES)


def is_on_time() -> Column:
    """Check whether the category is ``ON_TIME``, regardless of status."""
    return F.col("delay_category") == ON_TIME


def is_disrupted() -> Column:
    """Check whether the category is a cancellation or a major delay."""
    return F.col("delay_category").isin(*DISRUPTED_CATEGORIES)


def clamped_delay() -> Column:
    """Return the delay, with null or negative values replaced by 0. There is no upper bound."""
    return F.greatest(F.col("delay_minutes"), F.lit(0))


@cache
def delay_category(bounds: tuple[int, int] = DELAY_BOUNDS) -> Column:
    """Derive the category from status and delay, using ``UNKNOWN`` for a null or negative delay."""
    max_minor, max_moderate = bounds
    thresholds = {
        MAJOR_DELAY: max_moderate + 1,
        MODERATE_DELAY: max_minor + 1,
        MINOR_DELAY: 1,
        ON_TIME: 0,
    }
    category = F.when(is_cancelled(), CANCELLED)
    for name, min_delay in thresholds.items():
        category = category.when(F.col("delay_minutes") >= min_delay, name)
    return category.otherwise(UNKNOWN)

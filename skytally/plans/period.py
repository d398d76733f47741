"""Default time range for the named queries."""

from datetime import datetime, timedelta

# The flights table is a snapshot as of the start of the week; the feeds cover the full week.
WEEK_START = datetime(2025, 3, 3)
WEEK_END = WEEK_START + timedelta(days=7)

# Models are trained on the first five days and evaluated on the rest.
TRAINING_END = WEEK_START + timedelta(days=5)

"""Forward events for flights that were looked up within the preceding day.

A stream-stream join would compare each event with every lookup of its flight, and could not wait
indefinitely for late lookups. Lookups are instead aggregated to one row per flight and calendar
day: an event is covered if that day's first lookup precedes it, or the previous day's last lookup
has not expired. All state is partitioned by day, and a batch reads only the days it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import DAY, in_range, interval_lit
from skytally.operators.events import filter_valid_events
from skytally.operators.skew import salted_join
from skytally.schema import TIME
from skytally.session import cached
from skytally.sources.outputs import Batch, BatchLog, Output
from skytally.sources.stored import KeyedTable, Version, epoch_day
from skytally.streaming.running import AVAILABLE_NOW, RunPolicy, run_stream

_FLIGHT_DAY = ("flight_id", "day")


class WatchedEvents(BatchLog):
    """Deduplicated log of events covered by a lookup."""

    schema = """
        event_seq bigint, flight_id string, status string, delay_minutes int,
        received_at timestamp_ntz
    """


class _PendingEvents(Output):
    """Events that were not covered on arrival but may still match a late-arriving lookup.

    May contain duplicates, because a replayed batch appends its events again.
    """

    schema = WatchedEvents.schema

    def add(self, events: DataFrame) -> None:
        """Append events, partitioned by day."""
        events_by_day = _with_day(self._conform(events)).hint("rebalance", "day")
        events_by_day.write.partitionBy("day").parquet(self.folder.location, "append")

    def within_reach(self, new_coverage: DataFrame) -> DataFrame:
        """Read pending events in the day partitions and time range spanned by ``new_coverage``."""
        partition_names = F.collect_set(
            F.concat(F.lit("day="), F.col("day").cast("string"))
        )
        earliest, latest, partitions = new_coverage.agg(
            F.min("since"), F.max("until"), partition_names
        ).first()
        # On-time lookups overlap few pending events, so this filter skips most files.
        time_filter = (
            in_range(F.col("received_at"), earliest, latest)
            if partitions
            else F.lit(False)
        )
        return _with_day(
            self._scan(filter(self.folder.exists, partitions)).filter(time_filter)
        )


class _Coverage(KeyedTable):
    """Lookup coverage per flight and day: times up to ``until`` and from ``since`` onward."""

    schema = "flight_id string, day date, since timestamp_ntz, until timestamp_ntz"
    key = _FLIGHT_DAY

    def bucket(self, version: Version) -> Column:
        return epoch_day("day")

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.key)
            .agg(_aggregate_coverage().alias("cover"))
            .select(*self.key, "cover.*")
        )


def run_watched_flights(
    events: DataFrame,
    lookups: DataFrame,
    output: WatchedEvents,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Append each event to ``output`` as soon as both it and a covering lookup have arrived."""
    pending = _PendingEvents(output.spark, output.folder / "_waiting")
    coverage = _Coverage(output.spark, output.folder / "_coverage")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Coverage is written last, so a replay evaluates events against the same state.
        if coverage.holds(batch):
            return
        with cached(batch_df):
            new_coverage = _lookups_to_coverage(
                batch_df.filter(F.col("requested_at").isNotNull())
            )
            new_events = _with_day(
                batch_df.filter("event_seq IS NOT NULL").select(*output.schema.names)
            )
            stored_coverage = coverage.rows_for(
                new_coverage.select(*_FLIGHT_DAY).union(new_events.select(*_FLIGHT_DAY))
            )
            with cached(
                _evaluate_coverage(
                    new_events,
                    pending.within_reach(new_coverage),
                    stored_coverage,
                    new_coverage,
                )
            ) as evaluated:
                output.add(evaluated.filter("covered").distinct(), batch)
                pending.add(evaluated.filter(~F.col("covered")))
            coverage.add(coverage.combine(new_coverage), batch)

    output.ensure()
    coverage.ensure()
    valid_events = filter_valid_events(events).select(*output.schema.names)
    combined_stream = valid_events.unionByName(
        lookups.dropna(), allowMissingColumns=True
    )
    run_stream(
        combined_stream, write_batch, checkpoint_dir, policy.reclaiming(coverage)
    )


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", F.col("received_at").cast("date"))


def _lookups_to_coverage(lookups: DataFrame) -> DataFrame:
    """Expand each lookup into coverage rows for its request day and the following day."""
    requested_at = F.col("requested_at")
    null_time = F.lit(None).cast(TIME)

    def build_interval(since: Column, until: Column) -> Column:
        day = F.coalesce(since, until).cast("date")
        return F.struct(day.alias("day"), since.alias("since"), until.alias("until"))

    intervals = F.array(
        build_interval(requested_at, null_time),
        build_interval(null_time, requested_at + interval_lit(DAY)),
    )
    return lookups.select("flight_id", F.inline(intervals))


def _evaluate_coverage(
    new_events: DataFrame,
    pending_events: DataFrame,
    stored_coverage: DataFrame,
    new_coverage: DataFrame,
) -> DataFrame:
    """Return all new events and any newly covered pending events, with a ``covered`` flag."""
    coverage = (
        stored_coverage.withColumn("is_known", F.lit(True))
        .unionByName(new_coverage, allowMissingColumns=True)
        .groupBy(*_FLIGHT_DAY)
        .agg(
            _aggregate_coverage().alias("now"),
            _aggregate_coverage(F.col("is_known")).alias("before"),
        )
    )
    candidates = new_events.withColumn("is_fresh", F.lit(True))
    candidates = candidates.unionByName(pending_events, allowMissingColumns=True)
    return (
        salted_join(candidates, coverage, _FLIGHT_DAY, by="event_seq")
        .filter(F.col("is_fresh") | (_is_covered("now") & ~_is_covered("before")))
        .select(*new_events.columns, _is_covered("now").alias("covered"))
    )


def _aggregate_coverage(condition: Column | bool = True) -> Column:
    """Aggregate rows matching ``condition`` into the earliest ``since`` and latest ``until``."""
    return F.struct(
        F.min(F.when(F.lit(condition), F.col("since"))).alias("since"),
        F.max(F.when(F.lit(condition), F.col("until"))).alias("until"),
    )


def _is_covered(coverage_col: str) -> Column:
    received_at = F.col("received_at")
    in_coverage = (received_at >= F.col(coverage_col).since) | (
        received_at <= F.col(coverage_col).until
    )
    return F.coalesce(in_coverage, F.lit(False))

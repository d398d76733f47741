"""Refresh all twelve dashboard panels from a single snapshot of the flights table."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.analytics.panels import (
    RECENT_COLUMNS,
    RECENT_FLIGHTS,
    TOP_AIRPORTS,
    TREND_RANGE,
    is_current,
    recent_flights,
)
from skytally.functions.measures import (
    HEADLINE_FIGURES,
    HEADLINE_SUMS,
    headline_figures,
    headline_sums,
)
from skytally.functions.times import (
    MINUTE,
    timestamp_lit,
    floor_time,
    to_naive_utc,
    interval_lit,
    minute_label,
    utc_now,
)
from skytally.operators.ranking import top_per_group
from skytally.sources.catalog import create_or_alter_view
from skytally.sources.flights import FlightTable
from skytally.sources.outputs import SnapshotOutput
from skytally.sources.stored import Version

# Output columns of each panel, as SQL expressions over the stored rows.
PANELS = {
    "total_flights": ["bigint(amount) AS total_flights"],
    "delayed_flights": ["bigint(amount) AS delayed_flights"],
    "cancelled_flights": ["bigint(amount) AS cancelled_flights"],
    "on_time_flights": ["bigint(amount) AS on_time_flights"],
    "on_time_pct": ["amount AS on_time_pct"],
    "avg_delay": ["amount AS avg_delay"],
    "avg_delay_by_airline": ["label AS airline", "amount AS avg_delay"],
    "avg_delay_by_airport": ["label AS airport", "amount AS avg_delay"],
    "category_distribution": ["label AS delay_category", "bigint(amount) AS flights"],
    "delay_trend": ["minute_start", "amount AS avg_delay"],
    "recent_flights": list(RECENT_COLUMNS),
    "top_delayed_airports": [
        "label AS airport",
        "amount AS avg_delay",
        "operated AS flights",
    ],
}

_GROUP_COLUMNS = ("airline", "airport", "delay_category", "minute_start")
_MICROSECOND = timedelta(microseconds=1)


class _BucketAggregates(SnapshotOutput):
    """Per-group partial sums and the most recent flights for each bucket of the flights table."""

    schema = f"""
        bucket bigint, is_overall boolean, {" bigint, ".join(HEADLINE_SUMS)} bigint,
        airline string, airport string, delay_category string, event_timestamp timestamp_ntz,
        flight_id string, flight_number string, origin string, destination string, status string,
        delay_minutes int
    """

    def catch_up(
        self, table: FlightTable, version: Version, since: datetime
    ) -> DataFrame:
        """Recompute changed buckets and return the partial aggregates for ``version``.

        Per-minute sums are available from ``since`` onwards.
        """
        metadata, start = self.notes(), since.isoformat()
        cached = (
            metadata["folders"] if metadata and metadata["since"] <= start else None
        )
        if cached != version.folders:
            unchanged = [
                b
                for b, name in version.folders.items()
                if cached and cached.get(b) == name
            ]
            changed_df = table.rows(version, version.folders.keys() - unchanged)
            partials = _compute_partial_aggregates(
                changed_df.withColumn("bucket", table.bucket(version)), since
            )
            if unchanged:
                cached_partials = self.read().filter(
                    F.col("bucket").isin(*map(int, unchanged))
                )
                partials = (
                    self._conform(partials).union(cached_partials).hint("rebalance")
                )
            self.replace(partials, {"folders": version.folders, "since": start})
        return self.read()


class Dashboard(SnapshotOutput):
    """A single table holding all panels, so that a refresh replaces them atomically.

    The table is plain Parquet: any tool can read the latest refresh by selecting the highest
    ``version``. If ``catalog_name`` is set, each panel is also registered as a Spark catalog view,
    e.g. ``NAME_delay_trend``, which any SQL client or charting tool can poll.
    """

    schema = """
        panel string, place int, label string, amount double,
        operated bigint, minute_start timestamp_ntz,
        flight_number string, airline string, origin string, destination string, status string,
        delay_minutes int, delay_category string, event_timestamp timestamp_ntz
    """

    def __init__(
        self, spark: SparkSession, location: str, catalog_name: str | None = None
    ):
        super().__init__(spark, location)
        self._catalog_name = catalog_name
        self._has_views = False
        self._tallies = _BucketAggregates(spark, self.folder / "_tallies")

    def refresh(self, flights: DataFrame, as_of: datetime | None = None) -> None:
        """Recompute all panels. The trend covers the six hours up to ``as_of`` (default: now)."""
        self.replace(build_panel_rows(flights, as_of or utc_now()))
        self._offer_views()

    def follow(self, table: FlightTable, as_of: datetime | None = None) -> None:
        """Refresh the panels incrementally from stored aggregates, reading only changed buckets.

        The trend ends at ``as_of``, which defaults to the end of the current minute. Aggregates
        have minute granularity, so an ``as_of`` that is not minute-aligned forces a full refresh.
        """
        end = to_naive_utc(
            as_of or (utc_now() + MINUTE).replace(second=0, microsecond=0)
        )
        version = table.existing_version()
        metadata = {"folders": version.folders, "as_of": end.isoformat()}
        if self.notes() == metadata and (self._has_views or self._catalog_name is None):
            return
        if end.second or end.microsecond:
            rows = build_panel_rows(table.rows(version), end)
        else:
            partials = self._tallies.catch_up(table, version, end - TREND_RANGE)
            is_flight = F.col("flight_id").isNotNull()
            rows = _build_all_panels(
                _merge_partial_aggregates(partials.filter(~is_flight), end),
                partials.filter(is_flight),
            )
        self.replace(rows, metadata)
        self._offer_views()

    def reclaim(self, retention: timedelta) -> None:
        super().reclaim(retention)
        self._tallies.reclaim(retention)

    def overview(self) -> DataFrame:
        """Return ``panel``, ``place``, ``label`` and ``amount`` for every panel row."""
        return self.read().select("panel", "place", "label", "amount")

    def panels(self) -> dict[str, DataFrame]:
        """Return each panel with its own columns and sort order, all from the same refresh."""
        snapshot = self.read()
        return {
            name: snapshot.filter(F.col("panel") == name)
            .orderBy("place")
            .selectExpr(*columns)
            for name, columns in PANELS.items()
        }

    def headline(self) -> DataFrame:
        """Pivot the six single-metric panels into one row."""
        metrics = self.read().selectExpr(
            "panel", *(PANELS[name][0] for name in HEADLINE_FIGURES)
        )
        return metrics.agg(
            *(
                F.max(F.when(F.col("panel") == name, F.col(name))).alias(name)
                for name in HEADLINE_FIGURES
            )
        )

    def _offer_views(self) -> None:
        if (name := self._catalog_name) is None:
            return
        self.offer(name)
        for panel, columns in () if self._has_views else PANELS.items():
            query = f"SELECT {', '.join(columns)} FROM {name} WHERE panel = '{panel}'"
            create_or_alter_view(
                self.spark, f"{name}_{panel}", f"{query} ORDER BY place"
            )
        self._has_views = True


def build_panel_rows(flights: DataFrame, as_of: datetime) -> DataFrame:
    """Build the ``Dashboard`` rows in two scans: one for recent flights, one for other panels."""
    minute = F.when(is_current(as_of), floor_time(F.col("event_timestamp"), MINUTE))
    weighted = flights.withColumns({"minute_start": minute, "weight": F.lit(1)})
    return _build_all_panels(
        _compute_group_sums(_with_placeholder_row(weighted, weight=0), _GROUP_COLUMNS),
        flights,
    )


def _with_placeholder_row(rows: DataFrame, **values: object) -> DataFrame:
    """Append a zero-weight row so that empty input still produces overall metrics."""
    placeholder = rows.sparkSession.range(1, numPartitions=1)
    placeholder = placeholder.select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    return rows.unionByName(placeholder, allowMissingColumns=True)


def _compute_group_sums(
    flights: DataFrame, dimensions: tuple[str, ...], *keys: str
) -> DataFrame:
    """Group by ``keys`` and compute the headline sums overall and by each of ``dimensions``."""
    sets = [list(keys), *([*keys, name] for name in dimensions)]
    is_overall = (F.grouping_id() == 2 ** len(dimensions) - 1).alias("is_overall")
    return flights.groupingSets(sets, *keys, *dimensions).agg(
        is_overall, *headline_sums("weight")
    )


def _compute_partial_aggregates(flights: DataFrame, since: datetime) -> DataFrame:
    # Ranges are end-inclusive, so events exactly on a minute boundary are aggregated separately.
    ts = F.col("event_timestamp")
    time_bin = F.when(
        ts >= timestamp_lit(since),
        F.least(ts, floor_time(ts, MINUTE) + interval_lit(_MICROSECOND)),
    )
    weighted = flights.withColumns({"event_timestamp": time_bin, "weight": F.lit(1)})
    sums = _compute_group_sums(
        weighted, (*_GROUP_COLUMNS[:-1], "event_timestamp"), "bucket"
    )
    recent = top_per_group(flights, "bucket", RECENT_FLIGHTS, ts.desc(), "flight_id")
    return sums.unionByName(recent, allowMissingColumns=True)


def _merge_partial_aggregates(partials: DataFrame, as_of: datetime) -> DataFrame:
    minute = F.when(is_current(as_of), floor_time(F.col("event_timestamp"), MINUTE))
    partials = _with_placeholder_row(
        partials, is_overall=True, **dict.fromkeys(HEADLINE_SUMS, 0)
    )
    grouped = partials.withColumn("minute_start", minute).groupBy(
        *_GROUP_COLUMNS, "is_overall"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in HEADLINE_SUMS))


def _build_all_panels(sums: DataFrame, flights: DataFrame) -> DataFrame:
    """Build all panels from per-group sums. ``flights`` must include the most recent flights."""
    recent = recent_flights(flights).withColumns(
        {
            "panel": F.lit("recent_flights"),
            "label": F.col("flight_number"),
            "amount": F.col("delay_minutes").cast("double"),
        }
    )
    operated = (F.col("total_flights") - F.col("cancelled_flights")).alias("operated")
    metrics = sums.select(
        *_GROUP_COLUMNS, "is_overall", "delay_sum", operated, *headline_figures()
    )
    return _build_grouped_panels(metrics).unionByName(recent, allowMissingColumns=True)


def _build_grouped_panels(metrics: DataFrame) -> DataFrame:
    """Explode each group's metrics into panel rows and rank the rows within each panel."""
    panel_window = Window.partitionBy("panel").orderBy(
        "minute_start", F.desc("amount"), "label"
    )
    return (
        metrics.select(F.inline(_group_panel_rows()), "operated", "minute_start")
        .filter(F.col("panel").isNotNull())
        .withColumn("place", F.row_number().over(panel_window))
        .filter(
            (F.col("panel") != "top_delayed_airports")
            | (F.col("place") <= TOP_AIRPORTS)
        )
    )


@cache
def _group_panel_rows() -> Column:
    """Return an array with one struct per panel, or null where the panel excludes the group."""

    def build_row(panel: str, label: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(panel).alias("panel"),
            label.cast("string").alias("label"),
            amount.cast("double").alias("amount"),
        )

    def build_group_row(panel: str, label: Column, amount: Column) -> Column:
        return F.when(
            label.isNotNull() & amount.isNotNull(), build_row(panel, label, amount)
        )

    minute = F.col("minute_start")
    avg_delay = F.col("avg_delay")
    return F.array(
        *(
            F.when(F.col("is_overall"), build_row(n, F.lit(None), F.col(n)))
            for n in HEADLINE_FIGURES
        ),
        build_group_row("avg_delay_by_airline", F.col("airline"), avg_delay),
        build_group_row("avg_delay_by_airport", F.col("airport"), avg_delay),
        build_group_row("top_delayed_airports", F.col("airport"), avg_delay),
        build_group_row(
            "category_distribution", F.col("delay_category"), F.col("total_flights")
        ),
        build_group_row(
            "delay_trend", minute_label(minute), F.try_divide("delay_sum", "operated")
        ),
    )

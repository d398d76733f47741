"""Command registry. Each command opens its sources and sinks and passes them to a job."""

from collections.abc import Callable

from skytally.cli import feed, live, reports, table

COMMANDS: dict[str, Callable[..., None]] = {
    "ingest": feed.ingest_command,
    "publish": feed.publish_command,
    "relay": feed.relay_command,
    "consume": feed.consume_command,
    "shorten": feed.shorten_command,
    "archive": feed.archive_command,
    "quarantine": feed.quarantine_command,
    "recover": feed.recover_command,
    "load": table.load_command,
    "rebuild": table.rebuild_command,
    "merge": table.merge_command,
    "insert": table.insert_command,
    "correct": table.correct_command,
    "delete": table.delete_command,
    "repair": table.repair_command,
    "expire": table.expire_command,
    "compact": table.compact_command,
    "share": table.share_command,
    "unused": table.unused_command,
    "export": table.export_command,
    "maintenance": table.maintenance_command,
    "backfill": table.backfill_command,
    "health": table.health_command,
    "dashboard": reports.dashboard_command,
    "panels": reports.panels_command,
    "lookup": reports.lookup_command,
    "query": reports.query_command,
    "sql": reports.sql_command,
    "trend": live.trend_command,
    "sliding": live.sliding_command,
    "resends": live.resends_command,
    "alerts": live.alerts_command,
    "ranking": live.ranking_command,
    "trips": live.trips_command,
    "sessions": live.sessions_command,
    "silences": live.silences_command,
    "watched": live.watched_command,
    "train": live.train_command,
    "risks": live.risks_command,
    "result": live.result_command,
}

"""Streaming inference on flight events with a pretrained model."""

from pyspark.sql import DataFrame

from skytally.models.outcomes import score_cancellation_risk
from skytally.models.rates import RateModel
from skytally.streaming.running import AVAILABLE_NOW, RunPolicy, run_parquet_sink

RISK_SCHEMA = (
    "event_seq bigint, flight_id string, scheduled_departure timestamp_ntz, risk double"
)


def run_cancellation_scoring(
    events: DataFrame,
    model_path: str,
    output_path: str,
    checkpoint_dir: str,
    policy: RunPolicy = AVAILABLE_NOW,
) -> None:
    """Append each event's cancellation risk to Parquet at ``output_path``, exactly once.

    The query is stateless and has no shuffle, so it can be restarted with a newer model.
    """
    model = RateModel.load(events.sparkSession, model_path)
    run_parquet_sink(
        score_cancellation_risk(events, model), output_path, checkpoint_dir, policy
    )

"""Models for prediction, forecasting, peer group clustering and anomaly detection."""

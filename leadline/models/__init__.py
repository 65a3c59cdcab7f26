"""Spark ML models trained on historical orders and shipments."""

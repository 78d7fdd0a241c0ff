"""Structured Streaming jobs: live features, scores, alerts, baselines and file ingestion."""

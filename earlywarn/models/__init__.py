"""Gradient-boosted trees: fleet-wide and per-series training, and model bundle storage."""

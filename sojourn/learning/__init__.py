"""Thresholds, clusters and models learned from the data rather than configured manually."""

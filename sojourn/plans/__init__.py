"""End-to-end jobs that read sources, apply operators and write tables."""

"""End-to-end jobs that load source data into stored tables."""

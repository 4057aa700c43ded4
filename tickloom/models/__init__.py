"""Models fitted to trades and load logs, for planning loads and tuning synthetic data."""

"""Column statistics and summary tables for exploratory plots."""

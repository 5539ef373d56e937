"""Test helpers, synthetic tables and simple, unoptimized reference implementations of the jobs."""

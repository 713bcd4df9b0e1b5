"""Batch jobs that compose operators and write tables."""

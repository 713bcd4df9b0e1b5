"""Profiling reports for the raw inputs: trends, distributions, coverage and validation."""

"""Baselines, demand models and their evaluation."""

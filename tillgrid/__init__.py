"""Retail sales analytics and demand-forecasting features on Apache Spark."""

__version__ = "0.1.0"

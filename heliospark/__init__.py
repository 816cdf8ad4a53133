"""Spark ETL and analytics for solar readings and weather forecasts across a fleet of sites."""

__version__ = "0.1.0"

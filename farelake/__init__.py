"""Cab trip analytics on Spark: landing, bronze, silver and gold tables, reports and map layers."""

__version__ = "0.1.0"

"""Demand forecasting per geohash cell and 15-minute slot, on Apache Spark."""

__version__ = "0.1.0"

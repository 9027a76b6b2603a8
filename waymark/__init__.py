"""Waymark: location analytics for geotagged social events, on Apache Spark."""

__version__ = "0.1.0"

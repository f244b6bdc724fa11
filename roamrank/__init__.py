"""Spark analytics for places, bike trips and ratings."""

__version__ = "0.1.0"

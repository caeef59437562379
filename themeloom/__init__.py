"""Spark jobs for stock-market themes: membership history, return indexes and attention signals."""

__version__ = "0.1.0"

"""Weirhouse turns feeds of JSON records into query-ready tables with PySpark."""

__version__ = "0.1.0"

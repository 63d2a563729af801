"""Spark-native engine for panel statistics delivered as wide cube files.

The library turns delivered statistical cubes (one text line per row, tab
separated, dimensions packed in the first cell) into a validated dimensional
warehouse, analyses the resulting entity-by-year panel and forecasts every
migration series in parallel. Every operator takes and returns Spark
DataFrames; nothing is collected to the driver except tiny summaries.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

"""Spark-native analytics for trade and transaction data.

Cleaning and integration of a trade star schema, outlier treatment,
profiling and quality checks, category encoding shared by batch and stream,
Structured Streaming ingestion, reporting marts, dashboard measures and
named business questions — all as DataFrame-in, DataFrame-out functions.
"""

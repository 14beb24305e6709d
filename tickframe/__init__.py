"""Spark-native analytics for market price bars: ingestion, indicators, models, daily-series analysis, serving and streams."""

"""DataFrame to DataFrame operators: clean bars, chunked series windows, indicators, analytics, quality, models."""

"""Structured Streaming jobs over the bar topic, landed file folders and the segmented dataset."""

"""Readers that turn stored tables, CSV text, JSON pages and messages into typed rows."""
